"""Evaluate data quality rules and report or quarantine the failing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trustlake import tables
from trustlake.layers import feeds
from trustlake.layers.feeds import CUSTOMERS, LINEAGE_COLUMNS, TRANSACTIONS, Feed
from trustlake.layers.silver import (
    cleaned,
    with_quality_flags_low_shuffle,
    clean_keyed_rows,
    with_quality_flags,
)
from trustlake.operators.groups import repartition_if_small
from trustlake.operators.rules import Rule, failed_rule_labels, count_rule_failures
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize

# Rules reported for each silver table.
SILVER_RULES = {
    CUSTOMERS: CUSTOMERS.flags,
    TRANSACTIONS: (*TRANSACTIONS.flags, feeds.VALID_DATE),
}

# Incoming transactions that fail any of these rules are quarantined.
INTAKE_RULES = (
    feeds.HAS_ID,
    feeds.KNOWN_CUSTOMER,
    feeds.VALID_DATE,
    feeds.VALID_AMOUNT,
    feeds.ALLOWED_CHANNEL,
)


def compute_failure_rates(
    feed: Feed, silver: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compute the failure count and failure rate of each rule over a feed's silver rows."""
    failure_rate = try_divide("failed", "checked").alias("failed_share")
    return count_rule_failures(silver, rules).select(
        lit(feed.name).alias("feed"), "*", failure_rate
    )


def get_failures_with_raw_values(
    feed: Feed, raw: DataFrame, parents: DataFrame | None, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per silver record and failed rule, with the raw source value.

    Raw values are carried through deduplication, so the raw rows are scanned once and never joined back.
    """
    raw_aliases = {rule: f"sent_{rule.column}" for rule in rules}
    cleaned_rows = clean_keyed_rows(
        feed,
        raw,
        *[col(feed[rule.column].raw).alias(raw_aliases[rule]) for rule in rules],
    )
    # Rows that clean to the same version may have different raw values; report the maximum for each column.
    latest_aggs = [
        F.max(struct(*feed.version_order, raw_aliases[rule])).alias(f"for_{rule.name}")
        for rule in rules
    ]
    raw_value_columns = [f"for_{rule.name}.{raw_aliases[rule]}" for rule in rules[1:]]
    latest = cleaned_rows.groupBy(xxhash64(feed.key), feed.key).agg(*latest_aggs)
    deduplicated = latest.select(feed.key, f"for_{rules[0].name}.*", *raw_value_columns)

    def build_failure_struct(rule: Rule) -> Column:
        return when(
            ~rule.holds,
            struct(
                lit(rule.name).alias("rule"), col(raw_aliases[rule]).alias("raw_value")
            ),
        )

    id_columns = [lit(feed.name).alias("feed"), col(feed.key).alias("record_id")]
    flagged = with_quality_flags(feed, deduplicated, parents, like=cleaned_rows)
    return flagged.select(
        *id_columns, inline(array(*map(build_failure_struct, rules))), *LINEAGE_COLUMNS
    ).filter("rule IS NOT NULL")


def validate_raw_transactions(
    raw: DataFrame, customers: DataFrame, rules: Sequence[Rule] = INTAKE_RULES
) -> DataFrame:
    """Return all raw transactions unmodified, including duplicates, with failed rule names in ``failed_rules``."""
    cleaned_rows = cleaned(
        TRANSACTIONS,
        repartition_if_small(raw),
        struct(*TRANSACTIONS.raw_columns).alias("sent"),
    )
    failed_rules = failed_rule_labels({rule.name: rule for rule in rules}).alias(
        "failed_rules"
    )
    return with_quality_flags_low_shuffle(
        TRANSACTIONS, cleaned_rows, customers, like=cleaned_rows
    ).select("sent.*", *LINEAGE_COLUMNS, failed_rules)


def quarantine_transactions(
    lake: Lakehouse,
    raw: DataFrame,
    customers: DataFrame,
    rules: Sequence[Rule] = INTAKE_RULES,
) -> DataFrame:
    """Split raw transactions into quarantined and passed tables, and write the failure count for each rule.

    Returns the quarantined rows.
    """
    validated = materialize(validate_raw_transactions(raw, customers, rules))
    has_failures = size("failed_rules") > 0
    outcome_rules = [
        Rule(rule.name, f"NOT array_contains(failed_rules, '{rule.name}')", rule.column)
        for rule in rules
    ]
    quarantined, *_ = run_concurrently(
        lake.spark,
        lambda: lake.overwrite(
            tables.QUARANTINED_TRANSACTIONS, validated.filter(has_failures)
        ),
        lambda: lake.overwrite(
            tables.PASSED_TRANSACTIONS,
            validated.filter(~has_failures).drop("failed_rules"),
        ),
        lambda: lake.overwrite(
            tables.RULE_FAILURES, count_rule_failures(validated, outcome_rules)
        ),
    )
    return quarantined
