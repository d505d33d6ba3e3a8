"""Global ranking without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    max_by,
    min_by,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from trustlake.operators.groups import create_literal_df
from trustlake.sources.scratch import materialize


def with_rank(
    df: DataFrame,
    rank_col: str,
    descending: Sequence[str],
    ascending: Sequence[str] = (),
) -> DataFrame:
    """Add a global rank column with SQL ``RANK`` semantics, so ties share a rank.

    Rows are range-partitioned and ranked locally, then offset using one summary row per partition.
    A very frequent value can span several partitions, which avoids skew.
    """
    order_by = [*map(desc, descending), *map(asc, ascending)]
    local_ranks_df = materialize(
        df.repartitionByRange(*order_by, xxhash64(*df.columns))
        .withColumn("_range", spark_partition_id())
        .withColumn(
            "_rank", rank().over(Window.partitionBy("_range").orderBy(*order_by))
        )
    )
    sort_key = struct(*descending, *ascending)
    partition_stats_df = local_ranks_df.groupBy("_range").agg(
        count("*"), F.max("_rank"), min_by(sort_key, "_rank"), max_by(sort_key, "_rank")
    )

    offsets = []
    rows_before = 0
    prev_value = None
    prev_rank = 1
    for partition_id, num_rows, last_rank, first_value, last_value in sorted(
        partition_stats_df.collect()
    ):
        first_rank = prev_rank if first_value == prev_value else rows_before + 1
        offsets.append((partition_id, first_rank, rows_before))
        prev_value = last_value
        prev_rank = first_rank if last_rank == 1 else rows_before + last_rank
        rows_before += num_rows

    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _first_rank long, _rows_before long"
    )
    global_rank = when(col("_rank") == 1, col("_first_rank")).otherwise(
        col("_rows_before") + col("_rank")
    )
    return local_ranks_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, global_rank.alias(rank_col)
    )
