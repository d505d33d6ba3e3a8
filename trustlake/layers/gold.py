"""Gold layer: the customer dimension and the monthly spend fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    trunc,
    when,
)

from trustlake import tables
from trustlake.functions.dates import age_band
from trustlake.functions.money import total
from trustlake.functions.reuse import built_once
from trustlake.functions.text import valid_email
from trustlake.layers.feeds import CUSTOMERS, KNOWN_CUSTOMER, VALID_AMOUNT, VALID_DATE
from trustlake.layers.silver import clean_keyed_rows
from trustlake.operators.rules import failed_rule_labels
from trustlake.sources.lakehouse import Lakehouse, MergeResult

# Rules a transaction must pass to count as spend, keyed by rejection reason.
SPEND_VALIDATION_RULES = {
    "unknown customer": KNOWN_CUSTOMER,
    "invalid amount": VALID_AMOUNT,
    "missing date": VALID_DATE,
}

SPEND_GRAIN = tables.MONTHLY_SPEND.key


@built_once
def _dimension_attributes() -> tuple[Column, ...]:
    name = concat_ws(" ", "first_name", "last_name").alias("customer_name")
    return name, col("dob"), col("state"), valid_email(col("email")).alias("email")


def build_customer_dimension(customers: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension from all silver customers, replacing invalid emails with null."""
    name, dob, *other_columns = _dimension_attributes()
    return customers.select(
        "customer_id",
        name,
        dob,
        age_band("dob", as_of).alias("age_band"),
        *other_columns,
    )


def build_customer_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer dimension attributes from the raw customer rows.

    Rows are first deduplicated per customer and load, which bounds each window partition by the number of loads.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    snapshots = (
        clean_keyed_rows(CUSTOMERS, raw)
        .groupBy("customer_id", col("ingested_at").alias("valid_from"))
        .agg(F.max(struct(*CUSTOMERS.version_order)).alias("delivered"))
        .withColumn("current", F.max("delivered").over(customer_window))
        .select("customer_id", "valid_from", "current.*")
        .withColumn("reported", struct(*_dimension_attributes()))
    )
    changes = snapshots.withColumn(
        "before", lag("reported").over(customer_window)
    ).filter("NOT reported <=> before")
    valid_to = lead("valid_from").over(customer_window)
    return changes.select(
        "customer_id",
        row_number().over(customer_window).alias("version"),
        "reported.*",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


@built_once
def is_trusted() -> Column:
    """Combine all ``SPEND_VALIDATION_RULES`` into a predicate that Spark can push down to the scan."""
    return expr(
        " AND ".join(f"({rule.condition})" for rule in SPEND_VALIDATION_RULES.values())
    )


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Keep valid silver transactions and add ``txn_month``. This is the only step that filters out transactions."""
    return transactions.filter(is_trusted()).withColumn(
        "txn_month", trunc("txn_date", "month")
    )


def filter_rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Return the silver transactions that fail validation, with all rejection reasons."""
    reasons = failed_rule_labels(SPEND_VALIDATION_RULES).alias("reasons")
    with_reasons = transactions.select(
        "txn_id", "customer_id", "txn_date", "amount", "channel", "source_file", reasons
    )
    return with_reasons.filter(size("reasons") > 0)


def to_spend_fact_rows(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Convert each valid transaction to an unaggregated fact row.

    Reports at a coarser grain get the same totals from these rows and avoid the shuffle that builds the fact table.
    """
    return filter_valid_transactions(transactions).selectExpr(
        *SPEND_GRAIN, *extra_keys, "1L AS txn_count", "amount AS total_spend"
    )


def aggregate_monthly_spend(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate valid transactions by customer, month, channel and any ``extra_keys``."""
    return (
        to_spend_fact_rows(transactions, *extra_keys)
        .groupBy(*SPEND_GRAIN, *extra_keys)
        .agg(*spend_totals())
    )


@built_once
def spend_totals() -> tuple[Column, Column]:
    """Return the aggregate expressions that roll fact rows up to a coarser grain."""
    return F.sum("txn_count").alias("txn_count"), total("total_spend").alias(
        "total_spend"
    )


def diff_spend(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the groups that differ between two fact tables, with old and new measures (0 for a missing group)."""
    combined = old.withColumn("side", lit("old")).unionByName(
        new.withColumn("side", lit("new"))
    )
    measures = []
    for side in ("old", "new"):
        is_side = col("side") == side
        measures.append(
            F.sum(when(is_side, col("txn_count")).otherwise(0)).alias(
                f"{side}_txn_count"
            )
        )
        measures.append(
            total(when(is_side, col("total_spend"))).alias(f"{side}_total_spend")
        )
    has_changed = "old_txn_count != new_txn_count OR old_total_spend != new_total_spend"
    return combined.groupBy(*SPEND_GRAIN).agg(*measures).filter(has_changed)


def refresh_spend(lake: Lakehouse, batch: str, txn_changes: MergeResult) -> DataFrame:
    """Incrementally apply silver transaction changes to the fact table, updating only the affected groups.

    New versions are added and replaced versions are subtracted, so a hot account's history is never rescanned.
    Returns the inserted, updated and deleted rows with their old and new measures.
    """
    retractions = to_spend_fact_rows(txn_changes.replaced).selectExpr(
        *SPEND_GRAIN, "-txn_count", "-total_spend"
    )
    deltas = to_spend_fact_rows(txn_changes.added).union(retractions)
    net_deltas = (
        deltas.groupBy(*SPEND_GRAIN)
        .agg(*spend_totals())
        .filter("txn_count != 0 OR total_spend != 0")
    )
    measures = ("txn_count", "total_spend")
    update_exprs = {measure: f"stored.{measure} + {measure}" for measure in measures}
    result = lake.merge(
        tables.MONTHLY_SPEND,
        batch,
        net_deltas,
        update=update_exprs,
        delete="txn_count = 0",
        keys=deltas,
    )
    return result.changes.selectExpr(
        *SPEND_GRAIN,
        "CASE WHEN stored IS NULL THEN 'insert' WHEN _deleted THEN 'delete' ELSE 'update' END AS action",
        *[f"stored.{measure} AS old_{measure}" for measure in measures],
        *[f"if(_deleted, NULL, {measure}) AS new_{measure}" for measure in measures],
    )
