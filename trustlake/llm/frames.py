"""DataFrame helpers shared by the corpus operators."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from trustlake.session import with_settings
from trustlake.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope a multi-step job's temporary files, yielding a function that saves results beyond the block.

    Shuffle files are deleted as soon as their step is written, and materialised intermediates when the block exits.
    """
    output_dir = new_scratch_path(spark)
    counter = count()

    def save_result(df: DataFrame) -> DataFrame:
        path = f"{output_dir}/{next(counter)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with with_settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
        yield save_result


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the maximum ``row`` struct per ``key``. Maps and variants aren't orderable, so such rows compare as text."""
    unorderable = re.search("map<|variant", df.schema["row"].dataType.simpleString())
    max_row = max_by("row", col("row").cast("string")) if unorderable else F.max("row")
    return df.groupBy(key).agg(max_row.alias("row"))


def hash_range_bucket(hash_col: str, num_buckets: int) -> Column:
    """Map a 64-bit hash to one of about ``num_buckets`` equal-width buckets, preserving hash order."""
    return expr(f"shiftright({hash_col}, 32) * {num_buckets} >> 32")


def running_total(
    df: DataFrame,
    value_col: str,
    *,
    within: Sequence[str] = (),
    stretch: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the group's preceding rows, and ``tied``, the sum over tied rows.

    ``stretch`` must split the sort order into contiguous buckets. Each bucket is summed independently and then offset
    by the preceding buckets' totals, so a task processes at most one bucket of a group, or one row per bucket.
    """
    df = df.withColumn("_stretch", stretch)
    bucket_keys = [*within, "_stretch"]
    group_window = Window.partitionBy(*within).orderBy("_stretch")
    totals = df.groupBy(*bucket_keys).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        *bucket_keys,
        (F.sum("_total").over(group_window) - col("_total")).alias("_shift"),
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    tied = F.sum(value_col).over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    summed = df.withColumns(
        {"before": F.sum(value_col).over(bucket_window), "tied": tied}
    ).join(offsets, bucket_keys)
    return summed.withColumn("before", expr("before - tied + _shift")).drop(
        "_stretch", "_shift"
    )
