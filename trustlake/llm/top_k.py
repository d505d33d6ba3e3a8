"""Exact top-k vector search with coarse-to-fine pruning on segment means and standard deviations.

Split two vectors into the same segments. In a segment of ``w`` components, their squared distance is at least
``w * ((mean_a - mean_b) ** 2 + (std_a - std_b) ** 2)``. The vector norms are known, so this lower bound on the
distance also gives an upper bound on the inner product. Finer segments give tighter bounds but cost more to
compute. Only candidates that pass every bound are scored exactly.
"""

from collections.abc import Sequence
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import IntegralType

from trustlake.operators.groups import top_n_per_group

# Number of candidates pruned at once. A query's score threshold rises from one chunk to the next.
_CHUNK_SIZE = 4096

# Bounds are computed in single precision on unit vectors, and relaxed by this tolerance for each segment.
_ROUNDING_TOLERANCE = 1e-6


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    metric: Literal["inner_product", "euclidean"] = "inner_product",
    exclude_self: bool = True,
    segment_widths: Sequence[int] = (16, 4, 2),
    query_block: int = 1024,
    candidate_block: int = 16384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    The score is the inner product or the negative squared distance. If both inputs hold integers, the score is a
    long and must not overflow. Ties go to the smaller id. Both inputs are split into blocks and each pair of blocks
    is processed as one cogroup, so neither input has to fit in memory.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError("k must be at least 1, and metric inner_product or euclidean")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if is_integral else "double"

    def clean_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast(f"array<{element_type}>").alias("vector"),
        )
        df = df.filter(
            "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
        )
        return df.groupBy("id").agg(F.max("vector").alias("vector"))

    num_query_blocks = ceil(queries.count() / query_block)
    num_candidate_blocks = ceil(candidates.count() / candidate_block)
    hash_block = "int(pmod(xxhash64(id), greatest({}, 1)))"
    all_blocks = "explode(sequence(0, greatest({}, 1) - 1))"
    tile_keys = ("query_block", "candidate_block")
    query_tiles = clean_vectors(queries).selectExpr(
        "*",
        hash_block.format(num_query_blocks),
        all_blocks.format(num_candidate_blocks),
    )
    candidate_tiles = clean_vectors(candidates).selectExpr(
        "*",
        all_blocks.format(num_query_blocks),
        hash_block.format(num_candidate_blocks),
    )
    query_tiles, candidate_tiles = (
        df.toDF("id", "vector", *tile_keys).groupBy(*tile_keys)
        for df in (query_tiles, candidate_tiles)
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(
            queries, candidates, k, metric == "euclidean", exclude_self, segment_widths
        )

    tile_matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, f"query_id long, id long, score {element_type}"
    )
    top_matches = top_n_per_group(tile_matches, ["query_id"], [desc("score"), "id"], k)
    return top_matches.select(
        "query_id", col("position").alias("rank"), col("id").alias(id_col), "score"
    )


class _VectorBlock:
    """A block of vectors with summaries per segment width, whose dot products upper-bound cosine similarity."""

    def __init__(self, table: pa.Table, dimensions: int, widths: Sequence[int]):
        vectors = table["vector"].combine_chunks()
        components = vectors.flatten().to_numpy()
        self.ids = table["id"].to_numpy()
        self.values = np.zeros((len(table), dimensions), components.dtype)
        self.values[
            np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = components
        self.norms = np.linalg.norm(self.values, axis=1)
        unit_vectors = self.values / np.where(self.norms > 0, self.norms, 1)[:, None]
        self.summaries = [
            summarize_segments(unit_vectors, width).astype(np.float32)
            for width in widths
        ]


def summarize_segments(vectors: np.ndarray, width: int) -> np.ndarray:
    """Return the means and standard deviations of each vector's segments, scaled to preserve the vector's norm."""
    segments = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width))).reshape(
        len(vectors), -1, width
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(width)


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    euclidean: bool,
    exclude_self: bool,
    widths: Sequence[int],
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": queries["vector"].type.value_type,
        }
    )
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    dimensions = max(
        1,
        *[
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        ],
    )
    query_vectors, candidates = _VectorBlock(
        queries, dimensions, widths
    ), candidates.sort_by("id")
    top_matches = [(query_vectors.ids[:0], query_vectors.values[0, :0])] * len(queries)

    # A small first chunk gives every query an initial pruning threshold.
    offsets = [0, *range(4 * k, len(candidates), _CHUNK_SIZE), len(candidates)]
    for start, end in zip(offsets, offsets[1:]):
        chunk = _VectorBlock(candidates[start:end], dimensions, widths)
        for query_index, (ids, scores) in enumerate(top_matches):
            indices = (
                _prune_candidates(
                    query_vectors, query_index, chunk, scores[-1], euclidean
                )
                if len(ids) == k
                else np.arange(end - start)
            )
            indices = (
                indices[chunk.ids[indices] != query_vectors.ids[query_index]]
                if exclude_self
                else indices
            )
            vectors = chunk.values.take(indices, axis=0)
            query = query_vectors.values[query_index]
            exact_scores = (
                -np.square(vectors - query).sum(axis=1)
                if euclidean
                else np.einsum("ij,j->i", vectors, query)
            )
            if len(ids) == k:
                indices = indices[exact_scores > scores[-1]]
                exact_scores = exact_scores[exact_scores > scores[-1]]
            # Ids ascend across chunks, so a stable sort breaks ties in favor of the smaller id.
            ids, scores = np.concatenate([ids, chunk.ids[indices]]), np.concatenate(
                [scores, exact_scores]
            )
            order = np.argsort(-scores, kind="stable")[:k]
            top_matches[query_index] = ids[order], scores[order]

    ids, scores = zip(*top_matches)
    columns = [
        np.repeat(query_vectors.ids, [len(match_ids) for match_ids in ids]),
        np.concatenate(ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, schema=schema)


def _prune_candidates(
    queries: _VectorBlock,
    query_index: int,
    chunk: _VectorBlock,
    threshold: float,
    euclidean: bool,
) -> np.ndarray:
    """Return the indices of the chunk's candidates whose score may reach ``threshold``.

    Each segment width checks only the candidates that passed the coarser ones.
    """
    scale = queries.norms[query_index] * chunk.norms
    min_dot_product = np.full(len(scale), float(threshold))
    if euclidean:
        min_dot_product = (
            min_dot_product
            + (queries.norms[query_index] ** 2 + chunk.norms**2)
            * (1 - _ROUNDING_TOLERANCE)
        ) / 2
    indices = np.arange(len(scale))
    for query_summaries, chunk_summaries in zip(queries.summaries, chunk.summaries):
        chunk_summaries = (
            chunk_summaries
            if len(indices) == len(chunk_summaries)
            else chunk_summaries.take(indices, axis=0)
        )
        passing = np.flatnonzero(
            (
                chunk_summaries @ query_summaries[query_index]
                + _ROUNDING_TOLERANCE * query_summaries.shape[1]
            )
            * scale
            >= min_dot_product
        )
        indices = indices[passing]
        scale = scale[passing]
        min_dot_product = min_dot_product[passing]
    return indices
