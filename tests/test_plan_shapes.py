"""Check the physical plan properties that keep the main jobs fast on large tables."""

import re

import pytest

from trustlake import tables
from trustlake.exports import Exports
from trustlake.layers.feeds import TRANSACTIONS
from trustlake.layers.gold import aggregate_monthly_spend
from trustlake.matching.scoring import build_audit_log
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_audit_log_uses_equi_join_without_shuffling_pairs(cramped, messy_dir, plan_of):
    plan = plan_of(build_audit_log(Exports(cramped, messy_dir).persons))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan)
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
    assert "_left_tile" in plan


def test_monthly_spend_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, plan_of
):
    plan = plan_of(
        aggregate_monthly_spend(materialize(Exports(spark, messy_dir).transactions))
    )
    assert "GreaterThan(amount,0.00)" in re.search("PushedFilters.*", plan)[0]
    assert not re.search("ReadSchema.*(txn_id|currency|source_file)", plan)


def test_customer_lookup_is_salted_for_large_customer_table(
    cramped, messy_dir, plan_of
):
    assert re.search(
        r"hashpartitioning\(customer_id#\d+, _salt",
        plan_of(Exports(cramped, messy_dir).transactions),
    )


def test_merge_reads_use_partition_pruning_and_key_pushdown(
    cramped, messy_dir, tmp_path, plan_of
):
    lake = Lakehouse(cramped, str(tmp_path))
    silver = TRANSACTIONS.silver_table
    transactions = lake.overwrite(silver, Exports(cramped, messy_dir).transactions)
    monthly_spend = lake.overwrite(
        tables.MONTHLY_SPEND, aggregate_monthly_spend(transactions)
    )
    upserted_txn = lake.upsert(silver, "one", transactions.limit(1))
    upserted_spend = lake.upsert(tables.MONTHLY_SPEND, "one", monthly_spend.limit(1))

    month = upserted_spend.first().txn_month
    txn_id = upserted_txn.first().txn_id
    affected_df = lake.read(tables.MONTHLY_SPEND, keys=upserted_spend)
    assert re.search(
        rf"PartitionFilters.*txn_month#\d+ = {month}", plan_of(affected_df)
    )
    assert re.search(
        "PartitionFilters.*NOT has_known",
        plan_of(lake.read(silver).filter("NOT has_known_customer")),
    )
    pushed_filters = re.findall(
        "PushedFilters.*", plan_of(lake.read(silver, keys=upserted_txn))
    )[0]
    assert (
        f"GreaterThanOrEqual(txn_id,{txn_id})" in pushed_filters
        and f"LessThanOrEqual(txn_id,{txn_id})" in pushed_filters
    )
    catalog_df = cramped.table(lake.publish(tables.MONTHLY_SPEND, "pruned_")).filter(
        f"txn_month = '{month}'"
    )
    assert re.search(f"PartitionFilters.*{month}", plan_of(catalog_df))
