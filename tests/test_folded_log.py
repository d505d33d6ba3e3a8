"""Test that the compact audit log stores far fewer rows than pairs and expands to every pair on read."""

import re

from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, run_sql, tuples
from trustlake import tables
from trustlake.exports import Exports
from trustlake.matching.blocking import generate_candidate_pairs
from trustlake.matching.queries import scored_pairs
from trustlake.matching.scoring import MatchRules, score_pairs
from trustlake.matching.sql import SCORED_PAIRS
from trustlake.session import with_settings
from trustlake.sources.lakehouse import Lakehouse


def count_rows_on_disk(lake: Lakehouse) -> int:
    return lake.spark.read.parquet(f"{lake.path(tables.SCORED_PAIRS)}/1").count()


def test_compact_log_matches_pairwise_scoring_with_custom_rules(
    cramped, messy_dir, tmp_path
):
    rules = MatchRules(with_dob=0.5, name_only=0.625)
    log_df = scored_pairs(cramped, messy_dir, str(tmp_path), rules)
    expected_df = score_pairs(
        generate_candidate_pairs(Exports(cramped, messy_dir).persons), rules
    )
    assert log_df.dtypes == expected_df.dtypes and sorted(
        tuples(log_df), key=str
    ) == sorted(tuples(expected_df), key=str)
    assert log_df.count() > 2 * count_rows_on_disk(Lakehouse(cramped, str(tmp_path)))


def test_tile_is_exploded_in_separate_codegen_stages(cramped, messy_dir, capsys):
    scored_pairs(cramped, messy_dir).explain()
    # Operators in the same whole-stage codegen stage share an ID. A single stage would buffer all of a tile's pairs.
    pair_stage_id, customer_stage_id = re.findall(
        r"(?:\*\((\d+)\) )?Generate ", capsys.readouterr().out
    )[:2]
    assert pair_stage_id and pair_stage_id != customer_stage_id


def test_small_compact_log_files_are_spread_across_partitions(
    cramped, messy_dir, tmp_path
):
    with with_settings(
        cramped,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.files.minPartitionNum": "2"},
    ):
        log_df = scored_pairs(cramped, messy_dir, str(tmp_path / "lake [1]"))
        partition_sizes = [
            num_pairs
            for _, num_pairs in tuples(log_df.groupBy(spark_partition_id()).count())
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert_same_rows(log_df, run_sql(SCORED_PAIRS, messy_dir))
