"""Strict date parsing and calendar helpers that don't depend on the session's time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    datediff,
    floor,
    isnull,
    lit,
    regexp_extract,
    timestamp_seconds,
    unix_seconds,
    when,
)

from trustlake.functions.reuse import built_once

# Date formats used by the source systems, in the order they are tried.
ISO_FORMAT = "yyyy-MM-dd"
DAY_FIRST_FORMAT = "dd/MM/yyyy"
SOURCE_FORMATS = (ISO_FORMAT, DAY_FIRST_FORMAT)

# Age bands for reporting, as (label, exclusive upper bound).
AGE_BANDS = (("Under 30", 30), ("30–49", 50))
OLDEST_BAND = "50+"
UNKNOWN_BAND = "Unknown"
DAYS_PER_YEAR = 365.25

_DATE_PART_PATTERNS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_TIMESTAMP_PATTERN = r"\A *((?!0000)\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
_TIMESTAMP_WITH_SECONDS_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
)
_SECONDS_PER_DAY = 86_400


def matches_date_format(text: Column, date_format: str) -> Column:
    """Check that the text matches the format's digit and separator layout, without validating the date itself."""
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    if sorted(token for token in tokens if token.isalpha()) != sorted(
        _DATE_PART_PATTERNS
    ):
        raise ValueError(
            f"a date format is made of yyyy, MM, dd and separators, unlike {date_format!r}"
        )
    return text.rlike(
        r"\A"
        + "".join(_DATE_PART_PATTERNS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )


def parse_date(
    text: Column, formats: Sequence[str] = SOURCE_FORMATS, *, trim: bool = False
) -> Column:
    """Parse the text using the first format that matches exactly and yields a valid date.

    Date parts are extracted by position and cast. Spark's pattern parser would throw and catch an exception
    for every value in a different format, which is a fifth of all values.
    """
    text = F.trim(text) if trim else text
    return coalesce(
        *[
            when(matches_date_format(text, fmt), _parse_fixed_width_date(text, fmt))
            for fmt in formats
        ]
    )


def _parse_fixed_width_date(text: Column, date_format: str) -> Column:
    year, month, day = (
        text.substr(date_format.index(part) + 1, len(part))
        for part in _DATE_PART_PATTERNS
    )
    return when(year != "0000", concat_ws("-", year, month, day).try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO date with an optional time after a space or a T. Assumes UTC if no offset is given."""

    def extract_group(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _TIMESTAMP_PATTERN, group)
        return when(extracted != "", extracted).otherwise(default)

    normalized = concat(
        extract_group(1, ""),
        lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    # Fast path: nearly all values are full timestamps and can skip regex extraction.
    return (
        when(
            text.rlike(_TIMESTAMP_WITH_SECONDS_PATTERN + r"\z"), concat(text, lit("Z"))
        )
        .when(
            text.rlike(_TIMESTAMP_WITH_SECONDS_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"), text
        )
        .when(text.rlike(_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp_ltz")
    )


@built_once
def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


@built_once
def utc_midnight(day: date) -> Column:
    """Return the timestamp for the start of ``day`` in UTC."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * _SECONDS_PER_DAY))


@built_once
def age_band(dob: Column | str, as_of: date) -> Column:
    """Return the age band on the ``as_of`` date, so that reports don't depend on the run date."""
    age = datediff(lit(as_of), dob) / DAYS_PER_YEAR
    band = when(isnull(dob), UNKNOWN_BAND)
    for label, upper_bound in AGE_BANDS:
        band = band.when(age < upper_bound, label)
    return band.otherwise(OLDEST_BAND)
