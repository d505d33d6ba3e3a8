"""Per-group deduplication and row selection, plus small helpers for building reports."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trustlake.limits import SHUFFLE_PARTITIONS, estimated_bytes, fits_broadcast

# Compressed input size at which cleaning time outweighs task startup overhead.
_MIN_BYTES_PER_TASK = 256 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it doesn't start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def repartition_if_small(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition an input that Spark would read in only a task or two, to parallelize expensive per-row work.

    Larger inputs are already split by the scan and are returned unchanged.
    """
    num_partitions = min(
        estimated_bytes(df) // _MIN_BYTES_PER_TASK, SHUFFLE_PARTITIONS.of(df)
    )
    return (
        df.repartition(num_partitions, *(cols or df.columns))
        if num_partitions > 1 and fits_broadcast(df)
        else df
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    The remaining columns break ties, so the result never depends on row order. Partial aggregation reduces
    a hot key to one row per task before the shuffle.
    """
    sort_cols_sql = ", ".join(
        [
            *order_by,
            *[name for name in df.columns if name not in (*key_cols, *order_by)],
        ]
    )
    # IDs often share a prefix. Leading with a hash lets the sort compare on its 8-byte prefix alone.
    latest_df = df.groupBy(xxhash64(*key_cols), *key_cols).agg(
        expr(f"max(struct({sort_cols_sql})) AS _latest")
    )
    return latest_df.selectExpr(
        *[name if name in key_cols else f"_latest.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit in each task before the shuffle, so few rows of a hot group are shuffled.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= count)


def map_small_groups(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    group_fn: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply a sequential ``group_fn`` to each group's sorted rows, passed without the group and sort columns.

    Groups are streamed through the task one at a time, avoiding the overhead of a DataFrame per group. The caller
    must ensure that every group fits in memory.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )
        groups = (
            [row[1:] for row in group_rows]
            for _, group_rows in groupby(input_rows, itemgetter(0))
        )
        for chunk in batched(
            (row for group_rows in groups for row in group_fn(group_rows)), 10_000
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    sorted_df = df.repartition(group_col).sortWithinPartitions(group_col, *order_by)
    value_cols = [name for name in df.columns if name not in (group_col, *order_by)]
    return sorted_df.select(group_col, *value_cols).mapInArrow(
        process_partition, output_schema
    )
