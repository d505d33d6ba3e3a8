"""Test that writes and merges on large tables shuffle only a small fraction of the rows."""

import re

import pytest

from tests.support import assert_same_rows, run_sql, tuples
from trustlake.exports import Exports
from trustlake.layers.feeds import TRANSACTIONS
from trustlake.layers.silver import deduplicate_and_flag, clean_keyed_rows
from trustlake.layers.sql import SILVER_TRANSACTIONS
from trustlake.limits import BROADCAST_BYTES
from trustlake.operators.groups import create_literal_df
from trustlake.operators.sieve import repeat_sieve
from trustlake.session import small_splits, with_settings
from trustlake.sources import lakehouse
from trustlake.sources.lakehouse import Lakehouse, Table
from trustlake.sources.scratch import materialize
from trustlake.streaming import transactions


def test_duplicate_filter_flags_all_duplicates_with_few_false_positives(cramped):
    keys = [*map(str, range(300)), "7", "7", "8", None, None]
    df = create_literal_df(cramped, list(enumerate(keys)), "number int, key string")
    unique_rows, possible_duplicates = map(tuples, repeat_sieve(df.select("key"))(df))
    assert_same_rows(unique_rows + possible_duplicates, list(enumerate(keys)))
    assert (
        all(keys.count(key) == 1 for _, key in unique_rows) and len(unique_rows) > 290
    )


def test_duplicate_filter_has_few_false_positives_at_high_load_factor(cramped):
    keys_df = cramped.range(20_000).union(cramped.range(4_000))
    with with_settings(cramped, {BROADCAST_BYTES.setting: "64000"}):
        _, possible_duplicates_df = repeat_sieve(keys_df)(keys_df)
    assert possible_duplicates_df.filter("id < 4000").count() == 8_000
    assert possible_duplicates_df.filter("id >= 4000").count() < 0.02 * 16_000


@pytest.mark.parametrize(("room", "salted"), [(10**6, False), (0, True)])
def test_customer_join_shuffles_only_when_unknown_ids_exceed_broadcast_limit(
    cramped, messy_dir, capsys, room, salted
):
    exports = Exports(cramped, messy_dir)
    with with_settings(cramped, {BROADCAST_BYTES.setting: str(room)}):
        result_df = deduplicate_and_flag(
            TRANSACTIONS,
            clean_keyed_rows(TRANSACTIONS, exports.raw(TRANSACTIONS)),
            exports.customer_ids,
        )
    result_df.explain()
    assert (
        bool(re.search(r"hashpartitioning\(customer_id", capsys.readouterr().out))
        == salted
    )
    assert_same_rows(result_df, run_sql(SILVER_TRANSACTIONS, messy_dir))


def test_small_splits_restores_config_only_after_last_context_exits(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, "1g")
    with small_splits(session):
        with small_splits(session):
            assert session.conf.get(config_key) == str(16 * 1024 * 1024)
        assert session.conf.get(config_key) == str(16 * 1024 * 1024)
    assert session.conf.get(config_key) == "1g"


def test_large_merge_joins_only_possible_key_matches(cramped, tmp_path, monkeypatch):
    def create_balances_df(accounts):
        return create_literal_df(
            cramped, [(account, 1) for account in accounts], "account long, balance int"
        )

    def duplicate_filter_spy(keys_df):
        duplicate_filters.append(repeat_sieve(keys_df))
        return duplicate_filters[-1]

    duplicate_filters = []
    lake = Lakehouse(cramped, str(tmp_path))
    monkeypatch.setattr(lakehouse, "repeat_sieve", duplicate_filter_spy)
    table = Table("gold", "balances", key=("account",), sorted_by="account")
    lake.overwrite(table, create_balances_df([None, *range(0, 600, 2)]))
    lake.upsert(table, "closed", create_balances_df([4]), delete="true")
    source_df = create_balances_df([None, 2, 4, *range(1, 600, 2)])
    revision = lake.merge(
        table, "may", source_df, update={"balance": "stored.balance + balance"}
    )

    assert_same_rows(tuples(revision.replaced), [(None, 1), (2, 1)])
    assert_same_rows(
        tuples(lake.read(table)),
        [(key, 2 if key in (None, 2) else 1) for key in [None, *range(600)]],
    )
    [split] = duplicate_filters
    assert split(source_df)[1].count() < 10


def test_large_merge_prefilters_target_keys_before_counting(
    cramped, tmp_path, monkeypatch
):
    def duplicate_filter_spy(keys_df):
        key_counts.append(keys_df.count())
        return repeat_sieve(keys_df)

    key_counts = []
    lake = Lakehouse(cramped, str(tmp_path))
    table = Table("gold", "balances", key=("id",))
    monkeypatch.setattr(lakehouse, "repeat_sieve", duplicate_filter_spy)
    lake.overwrite(table, cramped.range(10_000).selectExpr("id", "1 AS balance"))
    revision = lake.merge(
        table, "may", cramped.range(0, 20_000, 100).selectExpr("id", "2 AS balance")
    )

    assert_same_rows(
        tuples(revision.replaced), [(key, 1) for key in range(0, 10_000, 100)]
    )
    assert len(key_counts) == 1 and key_counts[0] < 1_000


@pytest.mark.parametrize("snapshot_every", [1, 32])
def test_only_rewritten_keys_are_joined_with_original_rows(
    cramped, tmp_path, monkeypatch, snapshot_every
):
    def create_balances_df(accounts, balance):
        return create_literal_df(
            cramped,
            [(account, balance) for account in accounts],
            "account long, balance int",
        )

    def join_spy(table, df, stored_df):
        join_input_counts.append(df.count() + stored_df.count())
        return original_join(table, df, stored_df)

    join_input_counts = []
    original_join = lakehouse._beside
    monkeypatch.setattr(lakehouse, "_beside", join_spy)
    lake = Lakehouse(cramped, str(tmp_path), snapshot_every)
    table = Table("gold", "balances", key=("account",))
    lake.overwrite(table, create_balances_df([None, *range(300)], 1))
    lake.upsert(table, "opened", create_balances_df([None, *range(299, 600)], 2))
    lake.upsert(table, "closed", create_balances_df([0, 599, 700], 0), delete="true")

    result_df = lake.read_beside_original(table).selectExpr(
        "account", "balance", "stored.balance AS was"
    )
    unchanged = [(key, 1, 1) for key in range(1, 299)]
    inserted = [(key, 2, None) for key in range(300, 599)]
    assert_same_rows(
        tuples(result_df), [(None, 2, 1), (299, 2, 1), *unchanged, *inserted]
    )
    assert len(join_input_counts) == 1 and join_input_counts[0] < 10


def test_redelivery_deduplication_uses_small_splits(
    spark, messy_dir, lake, tmp_path, monkeypatch
):
    def materialize_spy(df):
        split_sizes.append(
            df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )
        return materialize(df)

    split_sizes = []
    raw_df = Exports(spark, messy_dir).raw(TRANSACTIONS)
    landing_path = str(tmp_path / "landed")
    monkeypatch.setattr(transactions, "materialize", materialize_spy)
    raw_df.write.parquet(landing_path)
    transactions.drop_resends(
        lake, spark.readStream.schema(raw_df.schema).parquet(landing_path)
    ).awaitTermination()
    assert split_sizes == [str(16 * 1024 * 1024)]


def test_stream_validation_uses_small_splits_without_sort_or_shuffle(
    cramped, messy_dir, tmp_path, monkeypatch, capsys
):
    def materialize_spy(df):
        split_sizes.append(
            df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )
        df.explain()
        return materialize(df)

    split_sizes = []
    exports = Exports(cramped, messy_dir)
    landing_path = str(tmp_path / "landed")
    monkeypatch.setattr(transactions, "materialize", materialize_spy)
    exports.raw(TRANSACTIONS).write.parquet(landing_path)
    stream_df = cramped.readStream.schema(exports.raw(TRANSACTIONS).schema).parquet(
        landing_path
    )
    with with_settings(cramped, {BROADCAST_BYTES.setting: str(10**6)}):
        transactions.screen_transactions(
            Lakehouse(cramped), stream_df, exports.customer_ids
        ).awaitTermination()
    assert split_sizes == [str(16 * 1024 * 1024)]
    assert not re.search("Sort|hashpartitioning", capsys.readouterr().out)
