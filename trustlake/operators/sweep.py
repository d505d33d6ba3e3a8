"""All-pairs name comparison within each block, for cases where candidates can't be pruned.

Each task compares one name against a whole tile at a time, using one bit per character (Myers, "A fast bit-vector
algorithm for approximate string matching based on dynamic programming", JACM 1999). Only the selected pairs are
materialized as rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trustlake.operators.blocks import select_pairs_in_tiles

# Sentinel for a null similarity, lower than any valid score.
NO_SCORE = -1.0

_WORD_BITS = 64


def sweep_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str],
    bar: Callable[[np.ndarray], float],
) -> DataFrame:
    """Return pairs whose name similarity meets the threshold that ``bar`` computes from a right row's scores in a tile.

    The rare left names too long for a machine word are always paired, without being scored.
    """

    def select_matches(
        left_rows: pa.StructArray, right_rows: pa.StructArray
    ) -> Iterator[np.ndarray]:
        names, fits_word = _mask_long_names(left_rows.field(left_col))
        for scores in _compute_similarities(
            names, right_rows.field(right_col).to_pylist(), repeat(len(names))
        ):
            yield np.flatnonzero(~fits_word | (scores >= bar(scores)))

    return select_pairs_in_tiles(left, right, on, select_matches)


def find_nearest_per_group(
    left: DataFrame, right: DataFrame, on: Sequence[str], min_similarity: float
) -> DataFrame:
    """Return candidate pairs that include each right row's best match in every group that sorts before its own.

    Matches must reach ``min_similarity``, and ties go to the smallest key. Rows have ``group``, ``key`` and ``name``
    columns, prefixed with their side. If both sides hold the same rows, cross-group pairs are scored once and
    same-group pairs are skipped.
    """

    def select_nearest(
        left_rows: pa.StructArray, right_rows: pa.StructArray
    ) -> Iterator[np.ndarray]:
        sort_indices = (
            pc.sort_indices(
                left_rows, [("left_group", "ascending"), ("left_key", "ascending")]
            )
            .to_numpy()
            .astype(int)
        )
        left_rows = left_rows.take(sort_indices)
        all_groups = pa.concat_arrays(
            [left_rows.field("left_group"), right_rows.field("right_group")]
        )
        left_groups, right_groups = np.split(
            pc.rank(all_groups, tiebreaker="dense").to_numpy(), [len(left_rows)]
        )
        names, fits_word = _mask_long_names(left_rows.field("left_name"))
        for scores in _compute_similarities(
            names,
            right_rows.field("right_name").to_pylist(),
            left_groups.searchsorted(right_groups),
        ):
            matches = np.flatnonzero(
                fits_word[: len(scores)] & (scores >= min_similarity)
            )
            matches = matches[np.argsort(-scores[matches], kind="stable")]
            matches = matches[np.unique(left_groups[matches], return_index=True)[1]]
            yield sort_indices[
                np.concatenate([matches, np.flatnonzero(~fits_word[: len(scores)])])
            ]

    return select_pairs_in_tiles(left, right, on, select_nearest)


def _mask_long_names(names: pa.Array) -> tuple[list[str | None], np.ndarray]:
    """Replace names too long for a machine word with null. Return the names and a mask of those that fit."""
    fits_word = pc.less_equal(pc.utf8_length(names), _WORD_BITS).fill_null(True)
    return pc.if_else(fits_word, names, None).to_pylist(), fits_word.to_numpy(
        zero_copy_only=False
    )


def _compute_similarities(
    names: list[str | None], queries: list[str | None], counts: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield each query's ``name_similarity`` to the first n ``names``, where n is its entry in ``counts``."""
    is_not_null = np.array([name is not None for name in names])
    lengths = np.array([len(name or "") for name in names])
    length_masks = np.array(
        [(1 << length) - 1 for length in lengths.tolist()], np.uint64
    )
    char_masks = defaultdict(lambda: np.zeros_like(length_masks))
    for index, name in enumerate(names):
        for position, char in enumerate(name or ""):
            char_masks[char][index] |= 1 << position

    for query, count in zip(queries, counts):
        # Bit vectors of the +1 and -1 vertical deltas in the current column of the edit distance matrix.
        valid_bits = vert_pos = length_masks[:count]
        vert_neg = np.zeros_like(vert_pos)
        for char in query or "":
            match_bits = char_masks[char][:count] | vert_neg
            diag_zero = (((match_bits & vert_pos) + vert_pos) ^ vert_pos) | match_bits
            horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
            vert_pos = (vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)
            vert_neg = horiz_pos & diag_zero
        distances = (
            len(query or "")
            + np.bitwise_count(vert_pos & valid_bits).astype(int)
            - np.bitwise_count(vert_neg & valid_bits)
        )
        max_lengths = np.maximum(lengths[:count], len(query or ""))
        scores = np.floor(1000.5 - distances * 1000 / np.maximum(max_lengths, 1)) / 1000
        yield np.where(
            is_not_null[:count] & (query is not None) & (max_lengths > 0),
            scores,
            NO_SCORE,
        )
