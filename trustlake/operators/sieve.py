"""Bloom filters that separate rows with unique keys from possible duplicates without shuffling the rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trustlake.limits import BROADCAST_BYTES
from trustlake.sources.scratch import materialize

# Number of key hash bits to shuffle. Extra bits would cost more than the collisions they prevent.
_HASH_BITS = 40

# Size of one 64-bit filter word in a broadcast table.
_BYTES_PER_WORD = 64

# The hash's low bits select a word and its high bits select three bits in it. One bit gives too many false positives.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {_HASH_BITS - bits}) % 64))"
    for bits in (6, 12, 18)
)

type Sieve = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def repeat_sieve(keys_df: DataFrame) -> Sieve:
    """Return a function splitting rows into those whose key is definitely not duplicated in ``keys_df``, and the rest.

    Only hashes are shuffled and counted. Duplicate hashes are added to a Bloom filter of bounded size, which is
    broadcast. False positives go to the second DataFrame, and rows with the same key always stay together.
    """
    hash_sql = _key_hash_sql(keys_df)
    return _build_bloom_filter(
        hash_sql,
        keys_df.selectExpr(hash_sql).groupBy("_hash").count().filter("count > 1"),
    )


def build_key_bloom_filter(keys_df: DataFrame) -> Sieve:
    """Like ``repeat_sieve``, but the first DataFrame holds rows whose key is definitely absent from ``keys_df``."""
    hash_sql = _key_hash_sql(keys_df)
    return _build_bloom_filter(hash_sql, keys_df.selectExpr(hash_sql))


def _key_hash_sql(keys_df: DataFrame) -> str:
    casts_sql = ", ".join(f"CAST({name} AS {dtype})" for name, dtype in keys_df.dtypes)
    return f"shiftrightunsigned(xxhash64({casts_sql}), {64 - _HASH_BITS}) AS _hash"


def _build_bloom_filter(hash_sql: str, hashes_df: DataFrame) -> Sieve:
    word_index = expr(
        f"_hash % {max(BROADCAST_BYTES.of(hashes_df) // _BYTES_PER_WORD, 1)} AS _word"
    )
    bitmap_df = materialize(
        hashes_df.groupBy(word_index).agg(expr(f"bit_or({_BLOOM_MASK_SQL}) AS _marks"))
    )
    might_contain = expr(f"(({_BLOOM_MASK_SQL}) & ~ifnull(_marks, 0L)) = 0")

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined_df = (
            df.selectExpr("*", hash_sql)
            .select("*", word_index)
            .join(broadcast(bitmap_df), "_word", "left")
        )
        return joined_df.filter(~might_contain).select(df.columns), joined_df.filter(
            might_contain
        ).select(df.columns)

    return split
