"""Track orphan transactions, which arrive before their customer record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from trustlake import tables
from trustlake.layers.feeds import CUSTOMERS, TRANSACTIONS
from trustlake.layers.silver import ids, is_newer, get_latest_records, clean_keyed_rows
from trustlake.operators.joins import build_key_filter, salted_join
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse
from trustlake.streaming.runner import start_batches

_HELD_COLUMNS = ("txn_id", "customer_id", "amount")


def hold_orphans(
    lake: Lakehouse, raw: DataFrame, raw_customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Hold transactions ingested before their customer, and release them when the customer record arrives.

    The result depends only on ingestion timestamps, not on the order in which the two streams are read.
    """
    customers_df = raw_customers.select(
        "customer_id", "ingested_at", lit(True).alias("is_customer")
    )
    combined_df = raw.withColumn("is_customer", lit(False)).unionByName(
        customers_df, allowMissingColumns=True
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        changed_df, arrivals_df = run_concurrently(
            lake.spark,
            lambda: _upsert_latest_transactions(
                lake, batch_name, batch_df.filter("NOT is_customer")
            ),
            lambda: _upsert_customer_arrivals(
                lake, batch_name, batch_df.filter("is_customer")
            ),
        )
        _update_held_transactions(lake, batch_name, changed_df, arrivals_df)

    return start_batches(lake, "orphans", combined_df, process_batch, every)


def _upsert_latest_transactions(
    lake: Lakehouse, batch_name: str, raw: DataFrame
) -> DataFrame:
    """Upsert the latest version of each transaction and return the transactions that this batch changed."""
    latest_df = get_latest_records(TRANSACTIONS, clean_keyed_rows(TRANSACTIONS, raw))
    keys = ids(TRANSACTIONS, raw)
    result = lake.merge(
        tables.LATEST_TRANSACTIONS,
        batch_name,
        latest_df,
        when=is_newer(TRANSACTIONS),
        keys=keys,
    )
    return result.changes.selectExpr(
        *_HELD_COLUMNS, "ingested_at AS held_since", "stored IS NOT NULL AS seen_before"
    )


def _upsert_customer_arrivals(
    lake: Lakehouse, batch_name: str, raw_customers: DataFrame
) -> DataFrame:
    """Upsert each customer's earliest ingestion time and return the rows that this batch inserted or updated."""
    customers_df = raw_customers.select(
        CUSTOMERS["customer_id"].cleaned, "ingested_at"
    ).dropna()
    arrivals_df = customers_df.groupBy("customer_id").agg(
        expr("min(ingested_at) AS known_at")
    )
    return lake.merge(
        tables.CUSTOMER_ARRIVALS,
        batch_name,
        arrivals_df,
        when="known_at < stored.known_at",
    ).added


def _update_held_transactions(
    lake: Lakehouse, batch_name: str, changed_df: DataFrame, arrivals_df: DataFrame
) -> None:
    """Update the hold status of changed transactions, and of held ones whose customer is in ``arrivals_df``.

    A customer's ``known_at`` can only move earlier, so no other transaction can become held.
    """
    table = tables.HELD_TRANSACTIONS
    candidates_df = changed_df
    if lake.exists(table, before=batch_name):
        held_df = lake.read(table, before=batch_name).selectExpr(
            *_HELD_COLUMNS, "held_since", "true AS seen_before"
        )
        candidates_df = changed_df.union(
            build_key_filter(arrivals_df, ["customer_id"])(held_df).join(
                changed_df, "txn_id", "anti"
            )
        )

    status_sql = """CASE WHEN known_at > held_since THEN 'released'
                     WHEN known_at IS NULL AND customer_id IS NOT NULL THEN 'waiting' END"""
    updates_df = (
        salted_join(
            candidates_df, lake.read(tables.CUSTOMER_ARRIVALS), ["customer_id"], "left"
        )
        .filter(f"seen_before OR {status_sql} IS NOT NULL")
        .selectExpr(
            *_HELD_COLUMNS,
            "held_since",
            "known_at AS released_at",
            f"{status_sql} AS status",
        )
    )
    lake.upsert(table, batch_name, updates_df, delete="status IS NULL")
