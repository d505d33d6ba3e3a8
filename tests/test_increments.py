"""Tables kept by increments and streams must end as a full build would leave them, whatever happens on the way."""

import os
from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.samples import at
from tests.support import assert_same_rows, run_sql, started_together
from trustlake import tables
from trustlake.entities.sql import CROSS_REFERENCE, GOLDEN_RECORDS
from trustlake.exports import EXPORT_NAMES, Exports
from trustlake.layers import sql as layers_sql
from trustlake.layers.feeds import CONTACTS, CUSTOMERS, TRANSACTIONS, Feed
from trustlake.layers.silver import filter_keyless_rows
from trustlake.matching.sql import SCORED_PAIRS
from trustlake.quality.sql import QUARANTINED_TRANSACTIONS
from trustlake.sources.lakehouse import Lakehouse, Table
from trustlake.sources.scratch import materialize
from trustlake.streaming import orphans, people, sql, transactions


class Crash(Exception):
    pass


class FailOnceLakehouse(Lakehouse):
    """Crashes once, just before one table gets its second batch."""

    def __init__(self, spark, root: Path, victim: Table):
        super().__init__(spark, str(root / "lake"))
        self.victim, self.attempts = victim, 0

    def _write_batch(self, table, *arguments):
        self.attempts += table == self.victim
        if table == self.victim and self.attempts == 2:
            raise Crash
        return super()._write_batch(table, *arguments)


def land_in_batches(exports: Exports, folder: Path, *feeds: Feed) -> Iterator[list]:
    """Land one half of each feed's rows and then the other, giving the feeds' streams after each."""
    for half in (1, 0):
        for feed in feeds:
            rows = pq.read_table(f"{exports.folder}/{EXPORT_NAMES[feed.name]}.parquet")
            (folder / feed.name).mkdir(exist_ok=True)
            pq.write_table(rows[half::2], folder / feed.name / f"{half}.parquet")
        yield [
            exports.spark.readStream.schema(exports.raw(f).schema).parquet(
                str(folder / f.name)
            )
            for f in feeds
        ]


def run_with_crash_recovery(
    job, lake: Lakehouse, landed: Iterator[list], *static
) -> StreamingQuery:
    job(lake, *next(landed), *static).awaitTermination()
    streams = next(landed)
    with pytest.raises(StreamingQueryException, match="Crash"):
        job(lake, *streams, *static).awaitTermination()
    resumed = job(lake, *streams, *static)
    resumed.awaitTermination()
    return resumed


def apply_out_of_order_with_crash(apply, exports: Exports) -> None:
    older = exports.between(None, date(2025, 1, 1))
    newer = exports.between(date(2025, 1, 1), None)
    apply("newer", newer)
    with pytest.raises(Crash):
        apply("older", older)
    apply("older", older)
    apply("newer", newer)


def assert_tables_match_sql(
    lake: Lakehouse, exports: Exports, expected: dict[Table, str]
) -> None:
    for table, statement in expected.items():
        assert_same_rows(lake.read(table), run_sql(statement, exports.folder))


def check_contact_stream(exports: Exports, folder: Path) -> None:
    lake = FailOnceLakehouse(exports.spark, folder, tables.ENTITY_XREF)
    landed = land_in_batches(exports, folder, CONTACTS)
    run_with_crash_recovery(
        people.match_contacts, lake, landed, materialize(exports.customers)
    )
    expected = {
        tables.ENTITY_XREF: CROSS_REFERENCE,
        tables.CONTACT_ASSIGNMENTS: sql.CONTACT_ASSIGNMENTS,
    }
    assert_tables_match_sql(lake, exports, expected)


def check_orphan_stream(exports: Exports, folder: Path) -> None:
    lake = FailOnceLakehouse(exports.spark, folder, tables.HELD_TRANSACTIONS)
    run_with_crash_recovery(
        orphans.hold_orphans,
        lake,
        land_in_batches(exports, folder, TRANSACTIONS, CUSTOMERS),
    )
    assert_tables_match_sql(
        lake, exports, {tables.HELD_TRANSACTIONS: sql.HELD_TRANSACTIONS}
    )


def check_spend_stream(exports: Exports, folder: Path) -> None:
    lake = FailOnceLakehouse(exports.spark, folder, tables.MONTHLY_SPEND)
    landed = land_in_batches(exports, folder, TRANSACTIONS)
    run_with_crash_recovery(
        transactions.maintain_spend, lake, landed, exports.customer_ids
    )
    assert_tables_match_sql(
        lake, exports, {tables.MONTHLY_SPEND: layers_sql.MONTHLY_SPEND}
    )


def check_quarantine_stream(exports: Exports, folder: Path) -> None:
    lake = FailOnceLakehouse(exports.spark, folder, tables.QUARANTINED_TRANSACTIONS)
    landed = land_in_batches(exports, folder, TRANSACTIONS)
    run_with_crash_recovery(
        transactions.screen_transactions, lake, landed, exports.customer_ids
    )
    assert_tables_match_sql(
        lake, exports, {tables.DAILY_RULE_FAILURES: sql.DAILY_RULE_FAILURES}
    )
    assert_tables_match_sql(
        lake, exports, {tables.QUARANTINED_TRANSACTIONS: QUARANTINED_TRANSACTIONS}
    )


def check_redelivery_stream(exports: Exports, folder: Path) -> None:
    lake = FailOnceLakehouse(exports.spark, folder, tables.TRANSACTION_VERSIONS)
    resumed = run_with_crash_recovery(
        transactions.drop_resends, lake, land_in_batches(exports, folder, TRANSACTIONS)
    )
    [state] = resumed.lastProgress.stateOperators
    assert state.numRowsTotal == lake.read(tables.TRANSACTION_VERSIONS).count()
    assert "rocksdbPutCount" in state.customMetrics
    assert_tables_match_sql(
        lake, exports, {tables.TRANSACTION_VERSIONS: sql.TRANSACTION_VERSIONS}
    )
    assert_same_rows(
        lake.read(TRANSACTIONS.keyless_table),
        filter_keyless_rows(TRANSACTIONS, exports.raw(TRANSACTIONS)),
    )


def check_customer_stream(exports: Exports, folder: Path) -> None:
    lake = FailOnceLakehouse(exports.spark, folder, CUSTOMERS.silver_table)
    run_with_crash_recovery(
        people.maintain_customers, lake, land_in_batches(exports, folder, CUSTOMERS)
    )
    assert_tables_match_sql(
        lake, exports, {CUSTOMERS.silver_table: layers_sql.SILVER_CUSTOMERS}
    )
    assert_same_rows(
        lake.read(CUSTOMERS.keyless_table),
        filter_keyless_rows(CUSTOMERS, exports.raw(CUSTOMERS)),
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, messy_dir, tmp_path_factory):
    def play(scenario):
        scenario(Exports(spark, messy_dir), tmp_path_factory.mktemp(scenario.__name__))

    with started_together(request, play) as started:
        yield started


def test_a_stream_as_planned_for_large_tables(cramped, messy_dir, tmp_path):
    check_spend_stream(Exports(cramped, messy_dir), tmp_path)
