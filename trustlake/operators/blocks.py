"""Skew-aware many-to-many joins.

A block is the set of rows from both sides that share a join key; its pair count is quadratic in its size.
Join key columns must have the same names and types on both sides.
"""

from collections.abc import Callable, Iterable, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trustlake.limits import (
    BROADCAST_BYTES,
    DIRECT_PAIRS,
    SHUFFLE_PARTITIONS,
    TILE_ROWS,
    fits_broadcast,
)
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize_counted

# Growth factor for size estimates, since a stored record may have been exploded into one row per key.
_KEYS_PER_ROW = 5

# Size of a Spark row holding a block's hash and two row counts.
_BYTES_PER_BLOCK = 32

# A tiled join uses more tasks than the session's shuffle partitions if its pair count requires it.
_PAIRS_PER_TASK = 20_000_000
_MAX_TASKS = 200_000
_TILES_PER_TASK = 32


def compute_block_sizes(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for every join key on either side."""
    combined_df = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    count_exprs = (
        "count_if(_is_left) AS left_rows",
        "count_if(NOT _is_left) AS right_rows",
    )
    return combined_df.groupBy(*on).agg(*map(expr, count_exprs))


def block_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner equi-join that splits large blocks across tasks.

    If one side is small enough, it is broadcast and the other is repartitioned evenly. Otherwise blocks are tiled.
    """
    num_partitions = SHUFFLE_PARTITIONS.of(left)
    if fits_broadcast(right, growth=_KEYS_PER_ROW):
        return left.repartition(num_partitions).join(broadcast(right), list(on))
    if fits_broadcast(left, growth=_KEYS_PER_ROW):
        return broadcast(left).join(right.repartition(num_partitions), list(on))
    left, right, keys, num_partitions = _split_into_tiles(
        left, right, on, TILE_ROWS.of(left)
    )
    # Spark would size partitions and choose a broadcast based on the input, but here it is the output that is large.
    pairs_df = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )
    return pairs_df.drop("_left_tile", "_right_tile")


def select_pairs_in_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    select_fn: Callable[[pa.StructArray, pa.StructArray], Iterable[np.ndarray]],
) -> DataFrame:
    """Return the pairs selected by ``select_fn``.

    Given one tile's left and right rows, ``select_fn`` yields the matching left row indices for each right row.
    """

    def select_tile_pairs(tile: pa.Table) -> pa.Table:
        left_rows, right_rows = (
            tile[side].combine_chunks().drop_null() for side in ("_left", "_right")
        )
        if not len(left_rows) or not len(right_rows):
            return tile[:0]
        left_indices = list(select_fn(left_rows, right_rows))
        right_indices = np.repeat(
            np.arange(len(right_rows)), [len(matches) for matches in left_indices]
        )
        pairs = (
            tile.select(keys)
            .take(np.zeros_like(right_indices))
            .append_column("_left", left_rows.take(np.concatenate(left_indices)))
        )
        return pairs.append_column("_right", right_rows.take(right_indices))

    # Vectorized processing only pays off on larger tiles than a join uses.
    tiles, keys, tile_schema = _group_by_tile(left, right, on, 4 * TILE_ROWS.of(left))
    return tiles.applyInArrow(select_tile_pairs, tile_schema).selectExpr(
        *on, "_left.*", "_right.*"
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    compare_fn: Callable[[pa.StructArray, pa.StructArray], list[pa.Array]],
    schema: StructType,
) -> DataFrame:
    """Apply ``compare_fn`` to each tile's left and right rows, returning the join key and the ``schema`` columns."""
    output_schema = StructType(
        [*[left.schema[name] for name in on], *schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        left_rows, right_rows = (
            tile[side].combine_chunks().drop_null() for side in ("_left", "_right")
        )
        if not len(left_rows) or not len(right_rows):
            return arrow_schema.empty_table()
        columns = compare_fn(left_rows, right_rows)
        key_table = tile.select(list(on)).take(np.zeros(len(columns[0]), int))
        return pa.Table.from_arrays([*key_table.columns, *columns], schema=arrow_schema)

    return _group_by_tile(left, right, on, 2 * TILE_ROWS.of(left))[0].applyInArrow(
        compare_tile, output_schema
    )


def pruned_block_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    prune_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run a block join that prunes hot blocks, for callers that need only a few of the pairs.

    A block with a small side produces a bounded number of pairs per row and is joined in full. Rows of hot
    blocks, which are large on both sides, are passed to ``prune_fn``, which returns their candidate pairs.
    Pruning cuts the cost by a large factor, but it may still be quadratic in the size of a hot block.
    """
    regular_pairs_df, hot_dfs = join_and_split_hot_blocks(
        left, right, on, TILE_ROWS.of(left)
    )
    return (
        regular_pairs_df.unionByName(prune_fn(*hot_dfs))
        if hot_dfs
        else regular_pairs_df
    )


def join_and_split_hot_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], max_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the joined regular blocks, and each side's rows from hot blocks (over ``max_rows`` on both sides).

    If the hot blocks produce too few pairs to justify separate handling, they are joined too and the list is empty.
    """
    hot_blocks_df = _find_oversized_blocks(left, right, on, max_rows, side="least")
    if _count_pairs(hot_blocks_df) <= DIRECT_PAIRS.of(left):
        return block_join(left, right, on), []
    hot_blocks_df, count = materialize_counted(hot_blocks_df)
    regular_pairs_df = block_join(
        *[_join_blocks(df, on, hot_blocks_df, count, "anti") for df in (left, right)],
        on,
    )
    return regular_pairs_df, [
        _join_blocks(df, on, hot_blocks_df, count, "semi") for df in (left, right)
    ]


def _group_by_tile(
    left: DataFrame, right: DataFrame, on: Sequence[str], min_tile_size: int
) -> tuple[GroupedData, list[str], StructType]:
    """Group both sides by tile as ``_left`` and ``_right`` structs. Return the groups, tile keys and schema."""

    def to_struct(df: DataFrame, side: str) -> DataFrame:
        return df.dropna(subset=keys).selectExpr(
            *keys, f"struct(* EXCEPT ({', '.join(keys)})) AS {side}"
        )

    left, right, keys, num_partitions = _split_into_tiles(
        left, right, on, min_tile_size
    )
    combined_df = to_struct(left, "_left").unionByName(
        to_struct(right, "_right"), allowMissingColumns=True
    )
    return (
        combined_df.repartition(num_partitions, *keys).groupBy(*keys),
        keys,
        combined_df.schema,
    )


def _split_into_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], min_tile_size: int
) -> tuple[DataFrame, DataFrame, list[str], int]:
    """Split each large block into a grid of tiles. Return both sides, the tile keys and the partition count.

    A left row maps to one grid row and a right row to one grid column, so every pair occurs in exactly one tile.
    """
    num_partitions = SHUFFLE_PARTITIONS.of(left)
    large_blocks_df, count = materialize_counted(
        _find_oversized_blocks(left, right, on, TILE_ROWS.of(left), side="greatest")
    )
    if not count:
        return left, right, list(on), num_partitions
    num_pairs = _count_pairs(large_blocks_df)
    num_partitions = max(num_partitions, min(num_pairs // _PAIRS_PER_TASK, _MAX_TASKS))
    # A row is replicated to each of its tiles, so keep tiles as large as load balancing allows.
    tile_size = max(
        min_tile_size, isqrt(num_pairs // (num_partitions * _TILES_PER_TASK))
    )
    left = _assign_tiles(
        _join_blocks(left, on, large_blocks_df, count, "left"),
        tile_size,
        own="left",
        other="right",
    )
    right = _assign_tiles(
        _join_blocks(right, on, large_blocks_df, count, "left"),
        tile_size,
        own="right",
        other="left",
    )
    return left, right, [*on, "_left_tile", "_right_tile"], num_partitions


def _find_oversized_blocks(
    left: DataFrame, right: DataFrame, on: Sequence[str], max_rows: int, side: str
) -> DataFrame:
    """Return the sizes of blocks whose 'least' or 'greatest' side exceeds ``max_rows``.

    Blocks are identified by join key hash. Collisions are harmless because both sides handle them the same way.
    """
    hashed_dfs = [
        df.dropna(subset=list(on)).select(xxhash64(*on).alias("_block"))
        for df in (left, right)
    ]
    sizes_df = compute_block_sizes(*hashed_dfs, ["_block"]).toDF(
        "_block", "_left_rows", "_right_rows"
    )
    return sizes_df.where(f"{side}(_left_rows, _right_rows) > {max_rows}")


def _count_pairs(blocks_df: DataFrame) -> int:
    return int(
        blocks_df.selectExpr(
            "ifnull(sum(double(_left_rows) * _right_rows), 0)"
        ).first()[0]
    )


def _join_blocks(
    df: DataFrame, on: Sequence[str], blocks_df: DataFrame, count: int, how: str
) -> DataFrame:
    hashed_df = df.withColumn("_block", xxhash64(*on))
    if count * _BYTES_PER_BLOCK <= BROADCAST_BYTES.of(df):
        return hashed_df.join(broadcast(blocks_df), "_block", how).drop("_block")
    return salted_join(hashed_df, blocks_df, ["_block"], how).drop("_block")


def _assign_tiles(df: DataFrame, tile_size: int, own: str, other: str) -> DataFrame:
    """Assign tiles by row hash, so a retried task sends each row to the same tiles."""
    num_tiles_sql = {
        side: f"ifnull(ceil(_{side}_rows / {tile_size}), 1)" for side in (own, other)
    }
    return df.where(f"{num_tiles_sql[own]} * {num_tiles_sql[other]} > 0").selectExpr(
        "* EXCEPT (_left_rows, _right_rows)",
        f"pmod(xxhash64(*), {num_tiles_sql[own]}) AS _{own}_tile",
        f"explode(sequence(0, {num_tiles_sql[other]} - 1)) AS _{other}_tile",
    )
