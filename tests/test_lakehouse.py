from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, tuples
from trustlake.operators.groups import create_literal_df
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse, Table
from trustlake.sources.scratch import materialize, scratch_scope

BALANCES = Table("gold", "balances", key=("account",))
LOG = Table("bronze", "log")
ADDITIVE_MERGE_OPTIONS = {
    "update": {"balance": "stored.balance + balance"},
    "delete": "balance = 0",
}


def make_balances_df(spark, *rows):
    return create_literal_df(spark, rows, "account string, balance int")


def test_merge_inserts_updates_and_deletes_idempotently(session, tmp_path):
    lake = Lakehouse(session, str(tmp_path))
    lake.overwrite(
        BALANCES, make_balances_df(session, ("kept", 1), ("emptied", 2), (None, 3))
    )
    for _ in range(2):
        revision = lake.merge(
            BALANCES,
            "may",
            make_balances_df(session, ("emptied", -2), (None, 4), ("new", 5)),
            **ADDITIVE_MERGE_OPTIONS
        )
    assert_same_rows(tuples(revision.added), [(None, 7), ("new", 5)])
    assert_same_rows(tuples(revision.replaced), [(None, 3), ("emptied", 2)])
    assert_same_rows(tuples(lake.read(BALANCES)), [("kept", 1), (None, 7), ("new", 5)])
    assert_same_rows(
        tuples(lake.read(BALANCES, before="may")),
        [("kept", 1), ("emptied", 2), (None, 3)],
    )


def test_snapshots_do_not_change_read_results(spark, tmp_path):
    root = str(tmp_path / "our lake")
    lake = Lakehouse(spark, root, snapshot_every=2)
    for batch, rows in {
        "a": [("x", 1), ("y", 1)],
        "b": [("x", -1), ("z", 1)],
        "c": [("x", 5), ("y", 1)],
    }.items():
        lake.merge(
            BALANCES, batch, make_balances_df(spark, *rows), **ADDITIVE_MERGE_OPTIONS
        )
    reopened = Lakehouse(spark, root)
    assert any("/3.all/" in file for file in reopened.read(BALANCES).inputFiles())
    assert_same_rows(
        tuples(spark.table(reopened.publish(BALANCES, "test_"))),
        [("x", 5), ("y", 2), ("z", 1)],
    )
    assert_same_rows(tuples(reopened.read(BALANCES, before="b")), [("x", 1), ("y", 1)])


def test_failed_batch_is_not_visible_and_can_be_retried(spark, lake):
    lake.append(LOG, "first", make_balances_df(spark, ("x", 1)))
    with pytest.raises(Exception, match="disk full"):
        lake.append(
            LOG,
            "second",
            spark.range(1).selectExpr(
                "'x' AS account", "int(raise_error('disk full')) balance"
            ),
        )
    assert tuples(lake.read(LOG)) == [("x", 1)]
    lake.append(LOG, "second", make_balances_df(spark, ("x", 1)))
    assert tuples(lake.read(LOG)) == [("x", 1), ("x", 1)]


def test_overwrite_replaces_earlier_batches(spark, lake):
    lake.append(LOG, "first", make_balances_df(spark, ("x", 1)))
    lake.overwrite(LOG, make_balances_df(spark, ("y", 2)))
    assert tuples(lake.read(LOG)) == [("y", 2)]


def test_failed_overwrite_leaves_table_and_catalog_entry_unchanged(spark, lake):
    lake.overwrite(BALANCES, make_balances_df(spark, ("x", 1)))
    lake.upsert(BALANCES, "may", make_balances_df(spark, ("y", 2)))
    table_name = lake.publish(BALANCES, "failing_")
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'z' account", "if(id < 3, 1, raise_error('disk full')) balance"
    )
    with pytest.raises(Exception, match="disk full"):
        lake.overwrite(BALANCES, failing_df)
    assert sorted(tuples(Lakehouse(spark, lake.root).read(BALANCES))) == [
        ("x", 1),
        ("y", 2),
    ]
    assert sorted(tuples(spark.table(table_name))) == [("x", 1), ("y", 2)]
    Lakehouse(spark, lake.root).overwrite(BALANCES, make_balances_df(spark, ("new", 3)))
    assert tuples(spark.table(table_name)) == [("new", 3)]


def test_run_deletes_own_superseded_directories_and_lists_others(spark, lake):
    Lakehouse(spark, lake.root).overwrite(
        LOG, make_balances_df(spark, ("earlier run", 0))
    )
    *_, previous_df, _ = [
        lake.overwrite(LOG, make_balances_df(spark, ("x", i))) for i in range(4)
    ]
    assert sorted(folder.name for folder in Path(lake.path(LOG)).iterdir()) == [
        "1",
        "4",
        "5",
    ]
    assert [Path(folder).name for folder in lake.superseded(LOG)] == ["1"]
    assert tuples(previous_df) == [("x", 2)]


def test_partitioned_table_preserves_schema_when_empty(cramped, tmp_path):
    lake = Lakehouse(cramped, str(tmp_path))
    table = Table("gold", "by_flag", ("flag", "id"), partition="flag")
    lake.overwrite(
        table, create_literal_df(cramped, [], "flag boolean, id int, value int")
    )
    table_name = lake.publish(table, "parted_")
    assert cramped.table(table_name).dtypes == lake.read(table).dtypes and not tuples(
        cramped.table(table_name)
    )
    df = create_literal_df(
        cramped,
        [(True, 1, 1), (False, 1, 2), (None, 1, 3)],
        "flag boolean, id int, value int",
    )
    lake.overwrite(table, df)
    lake.merge(
        table, "more", df.filter("value > 1"), update={"value": "stored.value + value"}
    )
    assert_same_rows(
        tuples(cramped.table(table_name)), [(True, 1, 1), (False, 1, 4), (None, 1, 6)]
    )


def test_missing_table_and_invalid_batch_name_raise_descriptive_errors(spark, lake):
    with pytest.raises(FileNotFoundError, match="gold.balances"):
        lake.read(BALANCES)
    with pytest.raises(ValueError, match="batch name"):
        lake.append(LOG, "../elsewhere", make_balances_df(spark))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        [scoped_path] = run_concurrently(spark, write_scratch_file)
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_tables_and_batches_use_zstd_compression(spark, lake):
    lake.overwrite(BALANCES, make_balances_df(spark, ("kept", 1)))
    lake.upsert(BALANCES, "may", make_balances_df(spark, ("new", 2)))
    footers = [
        pq.read_metadata(file)
        for file in Path(lake.path(BALANCES)).rglob("part-*.parquet")
    ]
    assert [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ] == ["ZSTD", "ZSTD"]
