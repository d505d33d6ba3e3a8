"""Build a unified person table from all source systems. To add a system, define a new ``PersonSource``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit

from trustlake.functions.dates import SOURCE_FORMATS, parse_date
from trustlake.functions.names import standard_name
from trustlake.functions.reuse import built_once
from trustlake.functions.text import lower_code, trimmed, upper_code, valid_email
from trustlake.operators.groups import union_all
from trustlake.sources.scratch import materialize

RECORD_ID_COLUMNS = ["source", "source_id"]
PAIR_ID_COLUMNS = ["crm_id", "case_id"]
NAME_COLUMNS = ["crm_name", "case_name"]

# Columns that the match rules use to compare two records.
COMPARISON_COLUMNS = ["name_std", "dob", "email"]


@dataclass(frozen=True)
class PersonSource:
    """Column mapping for a source system. ``dob_formats`` is required if the date of birth is an unparsed string."""

    tag: str
    id: str
    name: tuple[str, ...]
    dob: str = "dob"
    email: str = "email"
    state: str = "state"
    dob_formats: tuple[str, ...] = ()
    validate_email: bool = True

    @property
    @built_once
    def owns_record(self) -> Column:
        return col("source") == self.tag

    @property
    @built_once
    def person_columns(self) -> list[Column]:
        """Column expressions that map the source table to the common person schema."""
        name_parts = [trimmed(part) for part in self.name]
        email = lower_code(self.email)
        columns = {
            "source": lit(self.tag),
            "source_id": col(self.id),
            "raw_name": (
                concat_ws(" ", *name_parts) if len(name_parts) > 1 else name_parts[0]
            ),
            "dob": (
                parse_date(col(self.dob), self.dob_formats)
                if self.dob_formats
                else col(self.dob)
            ),
            "email": valid_email(email) if self.validate_email else email,
            "state": upper_code(self.state),
        }
        return [expr.alias(name) for name, expr in columns.items()]


CRM = PersonSource("CRM", id="customer_id", name=("first_name", "last_name"))
CASE = PersonSource("CASE", id="contact_id", name=("full_name",), validate_email=False)
PORTAL = PersonSource(
    "PORTAL",
    id="member_id",
    name=("member_name",),
    dob="birth_date",
    dob_formats=SOURCE_FORMATS,
)


def build_person_table(source_tables: Mapping[PersonSource, DataFrame]) -> DataFrame:
    """Union the source tables into a common schema with both raw and standardized names."""
    records = union_all(
        df.select(source.person_columns) for source, df in source_tables.items()
    )
    return records.withColumn("name_std", standard_name("raw_name"))


def record_key(
    source: Column | str = "source", source_id: Column | str = "source_id"
) -> Column:
    """Build a record key that is unique across source systems."""
    return concat(source, lit(":"), source_id)


def split_by_source(
    persons: DataFrame, *extra_cols: str, on: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split persons into customers (``crm_id``, ``crm_name``, ``crm_dob``, ``crm_email``) and contacts (``case_*``).

    Columns in ``extra_cols`` are included with the same prefixes. The join keys in ``on`` keep their names,
    and records with a null in any join key are dropped.
    """
    aliases = {
        "source_id": "id",
        "name_std": "name",
        "dob": "dob",
        "email": "email",
    } | dict(zip(extra_cols, extra_cols))
    joinable = persons.dropna(subset=list(on)) if on else persons

    def select_source(source: PersonSource) -> DataFrame:
        prefixed_cols = [
            f"{column} AS {source.tag.lower()}_{alias}"
            for column, alias in aliases.items()
        ]
        return joinable.filter(source.owns_record).selectExpr(*prefixed_cols, *on)

    return select_source(CRM), select_source(CASE)


def deduplicate_persons(persons: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Deduplicate each source on the comparison columns, keeping the lowest ID and the record count in ``copies``.

    Jobs that only count pairs can weight each pair by ``copies``, processing a large duplicate group as one record.
    """
    groups = persons.groupBy("source", *COMPARISON_COLUMNS, *extra_group_cols)
    return materialize(
        groups.agg(F.min("source_id").alias("source_id"), count("*").alias("copies"))
    )
