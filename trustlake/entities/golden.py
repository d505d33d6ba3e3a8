"""Build one golden record per entity from person records that have an ``entity_id``.

Every attribute is selected with an aggregate that supports partial aggregation before the shuffle. Only the
output's array columns are collected, and Spark prunes those too when a query doesn't select them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    initcap,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from trustlake.functions.text import capitalised, valid_email
from trustlake.matching.persons import CASE, CRM, PORTAL


def build_master_records(records: DataFrame) -> DataFrame:
    """Build golden records that retain each source's name, all emails and states, and the source record ids."""
    name = initcap("raw_name")
    names_by_source = {
        f"{source.tag.lower()}_name": F.max(when(source.owns_record, name))
        for source in (CRM, CASE)
    }
    aggregations = {
        **names_by_source,
        "dob": F.max("dob"),
        **{
            f"{column}s": sort_array(collect_set(column))
            for column in ("email", "state")
        },
        "source_records": sort_array(
            collect_list(struct("source", col("source_id").alias("id")))
        ),
        "record_count": count("*"),
        "display_name": coalesce(*names_by_source.values()),
    }
    return records.groupBy("entity_id").agg(
        *[expr.alias(attribute) for attribute, expr in aggregations.items()]
    )


@dataclass(frozen=True)
class SurvivorshipRule:
    """Rule for selecting the golden record attribute ``name`` from the source values in ``column``.

    Selects the non-null value from the highest-priority record, or the most frequent value if ``by_vote`` is set.
    ``usable`` cleans or nulls each value first. ``origin`` names an output column for the selected record's key.
    """

    name: str
    column: str
    usable: Callable[[Column], Column] = lambda value: value
    by_vote: bool = False
    origin: str | None = None


SOURCE_PRIORITY = (CRM.tag, CASE.tag, PORTAL.tag)
SURVIVORSHIP_RULES = (
    SurvivorshipRule(
        "display_name", "raw_name", usable=capitalised, origin="name_from"
    ),
    SurvivorshipRule("dob", "dob", by_vote=True),
    SurvivorshipRule("email", "email", usable=valid_email),
    SurvivorshipRule("state", "state"),
)


def apply_survivorship(
    records: DataFrame,
    priority: Sequence[str] = SOURCE_PRIORITY,
    rules: Sequence[SurvivorshipRule] = SURVIVORSHIP_RULES,
) -> DataFrame:
    """Apply survivorship rules to build golden records with one value per attribute.

    Records are ranked by their source's position in ``priority``, with unlisted sources last, and then by id.
    """
    source_rank = array_position(lit(list(priority)), col("source"))
    ranked = records.select(
        "entity_id",
        struct(source_rank == 0, source_rank, "record_key").alias("rank"),
        *[rule.usable(col(rule.column)).alias(rule.name) for rule in rules],
    )

    def pick_top_ranked(rule: SurvivorshipRule, *leading_sort_keys: Column) -> Column:
        return F.min(
            when(isnotnull(rule.name), struct(*leading_sort_keys, "rank", rule.name))
        ).alias(rule.name)

    def pick_most_frequent(rule: SurvivorshipRule) -> DataFrame:
        value_counts = ranked.groupBy("entity_id", rule.name).agg(
            count("*").alias("votes"), F.min("rank").alias("rank")
        )
        return value_counts.groupBy("entity_id").agg(
            pick_top_ranked(rule, -col("votes"))
        )

    golden = ranked.groupBy("entity_id").agg(
        sort_array(collect_list("rank.record_key")).alias("record_keys"),
        count("*").alias("record_count"),
        *[pick_top_ranked(rule) for rule in rules if not rule.by_vote],
    )
    output_columns = []
    for rule in rules:
        golden = (
            golden.join(pick_most_frequent(rule), "entity_id")
            if rule.by_vote
            else golden
        )
        output_columns.append(col(rule.name)[rule.name].alias(rule.name))
        if rule.origin:
            output_columns.append(
                col(rule.name)["rank"]["record_key"].alias(rule.origin)
            )
    return golden.select("entity_id", *output_columns, "record_keys", "record_count")
