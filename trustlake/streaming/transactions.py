"""Streaming jobs for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    count_if,
    current_timestamp,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from trustlake import tables
from trustlake.functions.dates import utc_day
from trustlake.layers import feeds
from trustlake.layers.feeds import LINEAGE_COLUMNS, TRANSACTIONS
from trustlake.layers.gold import refresh_spend
from trustlake.layers.silver import (
    cleaned,
    filter_keyed_rows,
    filter_keyless_rows,
    upsert_silver,
)
from trustlake.quality.checks import validate_raw_transactions
from trustlake.session import run_concurrently, small_splits, with_settings
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize
from trustlake.streaming.runner import start_batches

# Ingestion validation rules, keyed by the column that holds their daily failure count.
DAILY_COUNT_RULES = {
    "no_id": feeds.HAS_ID,
    "unknown_customer": feeds.KNOWN_CUSTOMER,
    "bad_date": feeds.VALID_DATE,
    "bad_amount": feeds.VALID_AMOUNT,
    "bad_channel": feeds.ALLOWED_CHANNEL,
}

# Keep state off-heap and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drop_resends(
    lake: Lakehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate transactions, appending each distinct version once: resends are dropped and corrections kept.

    Seen versions are tracked in a stateful aggregation. Unlike ``dropDuplicates``, it partially aggregates within
    each task, so a heavily duplicated row doesn't skew one state partition. A duplicate may arrive at any time, so
    the state is unbounded and kept in RocksDB. Rows without an id bypass deduplication and go to the keyless table.
    """
    dedup_columns = [TRANSACTIONS.key, *TRANSACTIONS.content]
    source_columns = [*TRANSACTIONS.raw_columns, *LINEAGE_COLUMNS]
    # Spark evaluates current_timestamp() once per micro-batch and reuses the value if the batch is retried.
    new_versions_df = (
        cleaned(
            TRANSACTIONS,
            filter_keyed_rows(TRANSACTIONS, raw),
            current_timestamp().alias("seen_at"),
        )
        .groupBy(*dedup_columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
    )
    keyless_df = filter_keyless_rows(TRANSACTIONS, raw).select(
        struct(*source_columns).alias("keyless")
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Consuming the batch commits the state, so it must happen even if the tables already contain this batch.
        batch_df = materialize(batch_df)
        run_concurrently(
            lake.spark,
            lambda: lake.append(
                tables.TRANSACTION_VERSIONS,
                batch_name,
                batch_df.filter("is_new").select(*dedup_columns),
            ),
            lambda: lake.append(
                TRANSACTIONS.keyless_table,
                batch_name,
                batch_df.dropna(subset="keyless").select("keyless.*"),
            ),
        )

    output_df = new_versions_df.unionByName(keyless_df, allowMissingColumns=True)
    # Use small input splits: partial aggregation holds every version that a task reads in memory.
    with with_settings(lake.spark, _ROCKSDB_STATE_SETTINGS), small_splits(lake.spark):
        return start_batches(
            lake, "transaction_versions", output_df, process_batch, every
        )


def maintain_spend(
    lake: Lakehouse, raw: DataFrame, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the silver transactions and the spend fact table. A correction retracts the old amount."""

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        refresh_spend(
            lake,
            batch_name,
            upsert_silver(lake, TRANSACTIONS, batch_name, batch_df, parents=customers),
        )

    return start_batches(lake, "spend", raw, process_batch, every)


def screen_transactions(
    lake: Lakehouse, raw: DataFrame, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Quarantine transactions that fail validation, and count the failures per rule and ingestion day."""
    has_failures = size("failed_rules") > 0
    count_conditions = {
        "row_count": lit(True),
        **{
            name: array_contains("failed_rules", rule.name)
            for name, rule in DAILY_COUNT_RULES.items()
        },
        "quarantined": has_failures,
    }

    def update_daily_counts(batch_name: str, validated_df: DataFrame) -> None:
        daily_counts = validated_df.groupBy(utc_day("ingested_at").alias("load_day"))
        daily_counts = daily_counts.agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        update_exprs = {name: f"stored.{name} + {name}" for name in count_conditions}
        lake.merge(
            tables.DAILY_RULE_FAILURES, batch_name, daily_counts, update=update_exprs
        )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        validated_df = materialize(
            validate_raw_transactions(
                batch_df, customers, list(DAILY_COUNT_RULES.values())
            )
        )
        run_concurrently(
            lake.spark,
            lambda: lake.append(
                tables.QUARANTINED_TRANSACTIONS,
                batch_name,
                validated_df.filter(has_failures),
            ),
            lambda: update_daily_counts(batch_name, validated_df),
        )

    # Use small input splits: the unknown-customer check holds every customer id that a task reads in memory.
    with small_splits(lake.spark):
        return start_batches(lake, "screening", raw, process_batch, every)
