"""Incremental loads: write each table as of a cutoff date, then apply later batches incrementally.

Each job returns the changes made by the later batches in a directory of raw exports.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, struct, when

from trustlake import tables
from trustlake.entities.anchors import XREF_COLUMNS, resolve_entities
from trustlake.exports import Exports
from trustlake.layers.feeds import CONTACTS, CUSTOMERS, TRANSACTIONS, Feed
from trustlake.layers.gold import aggregate_monthly_spend, refresh_spend
from trustlake.layers.silver import write_silver, upsert_silver
from trustlake.matching.best import find_best_matches
from trustlake.matching.persons import CASE, CRM, RECORD_ID_COLUMNS, build_person_table
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize

SINCE = date(2025, 10, 1)

# Start date of each incremental batch. The last batch is open-ended.
BATCH_STARTS = (SINCE, date(2025, 11, 15))

HALF_YEARLY_RUNS = (
    date(2024, 7, 1),
    date(2025, 1, 1),
    date(2025, 7, 1),
    date(2026, 1, 1),
)


def _split_into_batches(
    exports: Exports, starts: Sequence[date]
) -> Iterator[tuple[str, Exports]]:
    return (
        (start.isoformat(), exports.between(start, end))
        for start, end in pairwise([*starts, None])
    )


def _store_crm(lake: Lakehouse, exports: Exports) -> DataFrame:
    customers = write_silver(lake, CUSTOMERS, exports.raw(CUSTOMERS))
    return write_silver(lake, TRANSACTIONS, exports.raw(TRANSACTIONS), customers)


def _with_change_type(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Return the stored silver rows with each row's change type since the table was last overwritten."""
    original_content = struct(*[f"stored.{name}" for name in feed.content])
    recovered_condition = (
        f"{feed.parent.flag} AND NOT stored.{feed.parent.flag}"
        if feed.parent
        else "false"
    )
    change_type = (
        when(isnull("stored"), "inserted")
        .when(original_content != struct(*feed.content), "updated")
        .when(expr(recovered_condition), "recovered")
        .otherwise("unchanged")
    )
    return (
        lake.read_beside_original(feed.silver_table)
        .withColumn("change", change_type)
        .drop("stored")
    )


def silver_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_starts: Sequence[date] = BATCH_STARTS,
) -> DataFrame:
    """Upsert new batches into the silver customers table. A stale version never overwrites a newer one."""
    lake = Lakehouse(spark, target)
    exports = Exports(spark, data_dir)
    write_silver(lake, CUSTOMERS, exports.between(None, batch_starts[0]).raw(CUSTOMERS))
    for batch_id, batch_exports in _split_into_batches(exports, batch_starts):
        upsert_silver(lake, CUSTOMERS, batch_id, batch_exports.raw(CUSTOMERS))
    return _with_change_type(lake, CUSTOMERS)
