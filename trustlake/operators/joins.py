"""Joins between a large table and a lookup table with one or a few rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from trustlake.limits import (
    BROADCAST_BYTES,
    SHUFFLE_PARTITIONS,
    TASK_ROWS,
    fits_broadcast,
)

# Maximum number of keys to salt. Any further key has under 1/10,000 of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Run a many-to-one join, salting hot keys to spread their rows across tasks.

    Keys are counted first, and each hot key's lookup row is replicated once per salt. If ``df`` is expensive
    to compute twice, pass a cheaper DataFrame with a similar key distribution as ``like``. If the lookup
    already has a row count per key, pass that column's name as ``counted_in``.
    Salting is skipped if the lookup can be broadcast or the input is too small to overload a task.
    """
    distribution_df = df if like is None else like
    if fits_broadcast(lookup_df) or fits_broadcast(distribution_df):
        return df.join(lookup_df, list(on), how)

    key_hash = xxhash64(*on)
    max_rows = TASK_ROWS.of(df)
    if counted_in:
        distribution_df = lookup_df.filter(col(counted_in) > max_rows)
    num_salts_sql = f"least(ceil(sum({counted_in or 1}) / {max_rows}), {4 * SHUFFLE_PARTITIONS.of(df)}) AS _salts"
    hot_keys_df = (
        distribution_df.groupBy(key_hash.alias("_hot_key"))
        .agg(expr(num_salts_sql))
        .filter("_salts > 1")
    )
    hot_keys_df = broadcast(
        hot_keys_df.orderBy(desc("_salts"), "_hot_key").limit(_MAX_SALTED_KEYS)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, key_hash == col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    # The partition ID spreads exact duplicates across salts. Unlike a random salt, it is stable across task retries.
    row_salt = pmod(
        xxhash64(*df.columns, spark_partition_id()), expr("ifnull(_salts, 1)")
    )
    all_salts = expr("explode(sequence(0, ifnull(_salts, 1) - 1))")
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup_df, all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def build_key_filter(
    reference_df: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows whose key occurs in ``reference_df``, using a null-safe semi join.

    A small key set is broadcast so the large table is filtered during the scan; a larger one uses a shuffle
    join. The key set's size is measured unless its source files are already small enough to broadcast.
    """
    keys_df = reference_df.selectExpr(*[f"{name} AS _wanted_{name}" for name in on])
    if not fits_broadcast(keys_df):
        keys_df = keys_df.distinct()
        if estimate_broadcast_bytes(keys_df) <= BROADCAST_BYTES.of(reference_df):
            keys_df = broadcast(keys_df)
    join_condition = expr(" AND ".join(f"{name} <=> _wanted_{name}" for name in on))
    return lambda df: df.join(keys_df, join_condition, "semi")


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's broadcast size in bytes by scanning its rows."""
    row_bytes_sql = " + ".join(
        f"ifnull(octet_length(string({name})), 0) + 16" for name in df.columns
    )
    return df.selectExpr(f"ifnull(sum({row_bytes_sql}), 0)").first()[0]
