"""Exact name similarity joins that avoid an all-pairs comparison.

If a name is split into k + 1 segments, k edits leave at least one segment intact and near its original position.
Similar names can therefore be found with an equi-join on segments (Li, Deng, Wang and Feng, "Pass-Join: a
partition-based method for similarity joins", VLDB 2011). A single segment is often just a common given name, so for
small k a name is split into k + 2 segments instead, and two of them must match.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations, pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from trustlake.functions.similarity import allowed_edits, max_edit_distance, is_similar
from trustlake.limits import SHUFFLE_PARTITIONS
from trustlake.operators.blocks import block_join, pruned_block_join
from trustlake.operators.groups import create_literal_df
from trustlake.operators.sweep import sweep_join
from trustlake.sources.scratch import materialize

# The number of segment positions to probe is cubic in name length. The rare longer strings are therefore
# compared in full against strings of similar length in their block.
_MAX_SEGMENTED_LENGTH = 48

# Above this edit distance, a pair of segments has too many possible positions.
_MAX_EDITS_FOR_TWO_SEGMENTS = 3

# Below this similarity, segments have one or two characters and match most names, so segmentation is skipped.
_MIN_SEGMENTED_SIMILARITY = 2 / 3


class _SignatureSpec(NamedTuple):
    """The substrings to extract from names of a given length. Only signatures with equal labels are compared."""

    length: int
    label: str
    start: int = 0
    width: int = 0
    second_start: int = 0
    second_width: int = 0
    band_step: int | None = None


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    minimum: float,
    on: Sequence[str] = (),
    *,
    self_join: bool = False,
    few_blocks: bool = False,
) -> DataFrame:
    """Return each pair of rows with equal ``on`` columns and a name similarity of at least ``minimum``, exactly once.

    A block with a small side is compared directly, which costs a bounded number of comparisons per row.
    Hot blocks use the segment join, as does the whole input if there is no join key or ``few_blocks`` is set.
    Set ``self_join`` when both sides hold the same rows to halve the work of the segment join.
    """

    def join_by_segments(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        name_pairs_df = materialize(
            find_similar_name_pairs(
                left_df, right_df, left_col, right_col, minimum, on, self_join=self_join
            )
        )
        return block_join(
            block_join(left_df, name_pairs_df, [*on, left_col]),
            right_df,
            [*on, right_col],
        )

    if few_blocks or not on:
        return join_by_segments(left, right)
    left = left.withColumn("_ours", bigram_bitmask(left_col))
    right = right.withColumn("_theirs", bigram_bitmask(right_col))
    is_candidate = edit_distance_lower_bound("_ours", "_theirs") <= allowed_edits(
        left_col, right_col, minimum
    )
    is_match = is_candidate & is_similar(left_col, right_col, minimum)
    return (
        pruned_block_join(left, right, on, join_by_segments)
        .filter(is_match)
        .drop("_ours", "_theirs")
    )


def bigram_bitmask(name_col: str) -> Column:
    """Hash each bigram of a name, including its start and end boundaries, to one bit of a 64-bit mask."""
    bit_sql = (
        f"shiftleft(1L, hash(substring(concat(' ', {name_col}), place + 1, 2)) & 63)"
    )
    return expr(
        f"aggregate(sequence(0, length({name_col})), 0L, (bits, place) -> bits | {bit_sql})"
    )


def edit_distance_lower_bound(left_mask: str, right_mask: str) -> Column:
    """Return a lower bound on the edit distance of two names from their ``bigram_bitmask`` columns.

    An edit changes at most two bigrams. The bound is cheap and avoids a full comparison for most dissimilar names.
    """
    return expr(
        f"shiftright(greatest(bit_count({left_mask} & ~{right_mask}), bit_count({right_mask} & ~{left_mask})) + 1, 1)"
    )


def find_similar_name_pairs(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    minimum: float,
    on: Sequence[str] = (),
    *,
    self_join: bool = False,
) -> DataFrame:
    """Return the distinct pairs of similar names per ``on`` key, regardless of how many rows contain them."""
    max_length = _MAX_SEGMENTED_LENGTH if minimum >= _MIN_SEGMENTED_SIMILARITY else 0
    left_specs, right_specs = _build_signature_specs(max_length, minimum, self_join)
    left_signatures_df = _generate_signatures(left, left_col, on, left_specs, minimum)
    right_signatures_df = _generate_signatures(
        right, right_col, on, right_specs, minimum
    )
    if max_length:
        candidates_df = block_join(
            left_signatures_df, right_signatures_df, ["_signature", *on]
        )
    else:
        candidates_df = sweep_join(
            left_signatures_df,
            right_signatures_df,
            left_col,
            right_col,
            ["_signature", *on],
            bar=lambda _: minimum,
        )
    pairs_df = candidates_df.filter(is_similar(left_col, right_col, minimum)).drop(
        "_signature"
    )
    if self_join:
        swapped_sql = f"struct({right_col} AS {left_col}, {left_col} AS {right_col})"
        pairs_df = pairs_df.selectExpr(
            *on, f"inline(array(struct({left_col}, {right_col}), {swapped_sql}))"
        )
    return pairs_df.distinct()


def nearest_neighbor_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str],
    count: int,
) -> DataFrame:
    """Return candidate pairs that include each right row's ``count`` most similar names in its block, plus ties."""
    return sweep_join(
        left,
        right,
        left_col,
        right_col,
        on,
        bar=lambda scores: np.sort(scores)[-count:][0],
    )


def _generate_signatures(
    df: DataFrame,
    name_col: str,
    on: Sequence[str],
    specs: list[_SignatureSpec],
    minimum: float,
) -> DataFrame:
    """Return one row per distinct name and applicable spec. Similar names always share a ``_signature``.

    Unsegmented names are keyed by length band. Bands are wide enough that similar names fall in the same or an
    adjacent band.
    """
    schema = ", ".join(
        f"_{field} {'string' if field == 'label' else 'int'}"
        for field in _SignatureSpec._fields
    )
    names_df = (
        df.selectExpr(*on, name_col)
        .dropna()
        .distinct()
        .repartition(SHUFFLE_PARTITIONS.of(df))
    )
    length_matches = expr(
        f"least(length({name_col}), {max(spec.length for spec in specs)}) = _length"
    )
    segment_exprs = [
        f"substring({name_col}, _{prefix}start + 1, _{prefix}width)"
        for prefix in ("", "second_")
    ]
    band_sql = (
        f"floor(log({1 / max(minimum - 0.001, 1e-9)}, length({name_col}))) + _band_step"
    )
    signature_sql = (
        f"xxhash64(_label, {', '.join(segment_exprs)}, {band_sql}) AS _signature"
    )
    specs_df = create_literal_df(df.sparkSession, specs, schema)
    return names_df.join(broadcast(specs_df), length_matches).selectExpr(
        *on, name_col, signature_sql
    )


def _build_signature_specs(
    max_length: int, minimum: float, self_join: bool
) -> tuple[list[_SignatureSpec], list[_SignatureSpec]]:
    """Build the left and right signature specs. Names over ``max_length`` use the specs for ``max_length + 1``."""
    unsegmented_lengths = range(
        max_length + 1 - max_edit_distance(max_length + 1, minimum), max_length + 2
    )
    left_specs = [
        _SignatureSpec(length, "uncut", band_step=0) for length in unsegmented_lengths
    ]
    right_specs = [
        _SignatureSpec(length, "uncut", band_step=step)
        for length in unsegmented_lengths
        for step in (-1, 0, 1)[: 2 if self_join else 3]
    ]
    for segment, probes in _generate_segment_specs(max_length, minimum, side="left"):
        left_specs.append(segment)
        right_specs += probes
    # The specs above cover pairs whose left name is at least as long. A self-join gets the rest by symmetry.
    if not self_join:
        for segment, probes in _generate_segment_specs(
            max_length, minimum, side="right"
        ):
            right_specs.append(segment)
            left_specs += [probe for probe in probes if probe.length < segment.length]
    return left_specs, right_specs


def _generate_segment_specs(
    max_length: int, minimum: float, side: str
) -> Iterator[tuple[_SignatureSpec, list[_SignatureSpec]]]:
    """Yield a spec for each choice of first intact segments, with probe specs for names of equal or shorter length."""
    for length in range(1, max_length + 1):
        edits = max_edit_distance(length, minimum)
        num_intact = (
            2 if 0 < edits <= min(_MAX_EDITS_FOR_TWO_SEGMENTS, length - 2) else 1
        )
        bounds = [
            index * length // (edits + num_intact)
            for index in range(edits + num_intact + 1)
        ]
        for indices in combinations(range(edits + num_intact), num_intact):
            spans = [
                (bounds[index], bounds[index + 1] - bounds[index]) for index in indices
            ]
            label, probes = f"{side} {length} {indices}", []
            for length_diff, shifts in _enumerate_segment_shifts(indices, edits):
                shifted_spans = [
                    (start + shift, width)
                    for (start, width), shift in zip(spans, shifts)
                ]
                if all(
                    0 <= start <= length - length_diff - width
                    for start, width in shifted_spans
                ):
                    probes.append(
                        _SignatureSpec(
                            length - length_diff, label, *sum(shifted_spans, ())
                        )
                    )
            yield _SignatureSpec(length, label, *sum(spans, ())), probes


@cache
def _enumerate_segment_shifts(
    numbers: tuple[int, ...], edits: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Return the feasible (length difference, shifts) pairs for the intact segments indexed by ``numbers``."""

    def is_feasible(length_diff: int, shifts: tuple[int, ...]) -> bool:
        if len(numbers) == 1:
            # Some intact segment i has at most i edits before it, and the rest of the edit budget after it.
            return (
                abs(shifts[0]) <= numbers[0]
                and abs(length_diff + shifts[0]) <= edits - numbers[0]
            )
        # Each skipped segment before the second intact one has an edit, and only edited segments can change length.
        gaps = [
            after - before - 1 for before, after in pairwise((-1, *numbers, edits + 2))
        ]
        length_changes = [
            abs(after - before)
            for before, after in pairwise((0, *shifts, -length_diff))
        ]
        min_edits = sum(map(max, (*gaps[:2], 0), length_changes))
        return min_edits <= edits and all(
            gap or not change for gap, change in zip(gaps, length_changes)
        )

    candidates = product(
        range(edits + 1), product(range(-edits, edits + 1), repeat=len(numbers))
    )
    return [
        (length_diff, shifts)
        for length_diff, shifts in candidates
        if is_feasible(length_diff, shifts)
    ]
