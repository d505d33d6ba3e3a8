"""Normalise person names for matching. A null name stays null."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    soundex,
    transform,
    upper,
)

from trustlake.functions.reuse import built_once


@built_once
def words(name: Column | str) -> Column:
    return regexp_extract_all(name, lit("[^ ]+"), 0)


def sorted_words(tokens: Column) -> Column:
    return array_join(sort_array(tokens), " ")


@built_once
def standard_name(raw: Column | str) -> Column:
    """Normalise a name to sorted tokens of uppercase ASCII letters, so that 'Smith, John' equals 'john smith'."""
    return sorted_words(_ascii_words(raw))


@built_once
def written_name(raw: Column | str) -> Column:
    """Normalise like ``standard_name``, but preserve token order."""
    return array_join(_ascii_words(raw), " ")


def _ascii_words(raw: Column | str) -> Column:
    return words(upper(regexp_replace(raw, "[^A-Za-z ]", "")))


def normalize_unicode_name(raw: Column | str) -> Column:
    """Normalise like ``standard_name``, but strip accents, split on hyphens and keep letters from any script."""

    @pandas_udf("string")
    def normalize_nfkd(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFKD")

    space_delimited = regexp_replace(
        normalize_nfkd(raw), r"[\p{IsWhite_Space}\p{Pd}]", " "
    )
    return sorted_words(words(upper(regexp_replace(space_delimited, r"[^\p{L} ]", ""))))


@built_once
def sound_codes(name_std: Column | str) -> Column:
    """Return the distinct Soundex codes of a standardised name's tokens. Null and empty names give an empty array."""
    return array_distinct(transform(words(coalesce(name_std, lit(""))), soundex))
