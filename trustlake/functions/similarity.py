"""String similarity metrics for name matching, scored from 0 to 1."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    greatest,
    levenshtein,
    pandas_udf,
    try_divide,
)

from trustlake.functions.reuse import built_once

# Jaro-Winkler common-prefix bonus: the weight per character and the maximum prefix length.
PREFIX_WEIGHT = 0.1
MAX_PREFIX_LENGTH = 4


@built_once
def name_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Levenshtein similarity, normalized by the longer name and rounded half up to three decimals.

    Returns null if either name is null or both are empty, since a missing name is not evidence of a match.
    """
    scaled_distance = try_divide(
        levenshtein(left, right) * 1000.0, greatest(F.length(left), F.length(right))
    )
    return floor(1000.5 - scaled_distance) / 1000


def _max_edit_ratio(minimum: float) -> Fraction:
    """Return the largest normalized edit distance whose rounded similarity is at least ``minimum``."""
    return 1 - Fraction(2 * math.ceil(round(minimum * 1000, 6)) - 1, 2000)


def max_edit_distance(length: int, minimum: float) -> int:
    """Return the largest edit distance that meets the ``minimum`` similarity, given the longer name's length."""
    return math.floor(length * _max_edit_ratio(minimum))


@built_once
def is_similar(left: Column | str, right: Column | str, minimum: float) -> Column:
    """Check ``name_similarity >= minimum``, stopping early once the maximum edit distance is exceeded."""
    max_length = greatest(F.length(left), F.length(right))
    return (max_length > 0) & (
        call_function("levenshtein", left, right, allowed_edits(left, right, minimum))
        >= 0
    )


@built_once
def allowed_edits(left: Column | str, right: Column | str, minimum: float) -> Column:
    """Return the ``max_edit_distance`` for two names as a column expression."""
    max_length = greatest(F.length(left), F.length(right))
    ratio = _max_edit_ratio(minimum)
    return floor(max_length.cast("long") * ratio.numerator / ratio.denominator).cast(
        "int"
    )


def jaro_winkler(left: Column | str, right: Column | str) -> Column:
    """Return the Jaro-Winkler similarity, or null if either name is null or empty.

    The metric tolerates transpositions and typos near the end of a name.
    """

    @pandas_udf("double")
    def score(left_names: pd.Series, right_names: pd.Series) -> pd.Series:
        left_names, right_names = (
            left_names.fillna("").to_numpy(),
            right_names.fillna("").to_numpy(),
        )
        left_lengths, right_lengths = (
            np.fromiter(map(len, names), np.int64)
            for names in (left_names, right_names)
        )
        widths = np.where(
            left_lengths * right_lengths > 0, np.maximum(left_lengths, right_lengths), 0
        )
        scores = np.full(len(widths), np.nan)
        for width in np.unique(widths[widths > 0]):
            mask = widths == width
            scores[mask] = _jaro_winkler(
                _code_points(left_names[mask], left_lengths[mask], width, padding=-1),
                _code_points(right_names[mask], right_lengths[mask], width, padding=-2),
            )
        return pd.Series(scores)

    return score(left, right)


def _code_points(
    names: np.ndarray, lengths: np.ndarray, width: int, padding: int
) -> np.ndarray:
    points = names.astype(f"U{width}").view(np.int32).reshape(-1, width)
    return np.where(np.arange(width) < lengths[:, None], points, np.int32(padding))


def _jaro_winkler(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Score each row pair of two equal-width code point matrices padded with negative values.

    Iterates over character positions and is vectorized across rows.
    """
    num_pairs, width = left.shape
    match_distance = max(width // 2 - 1, 0)
    left_matched = np.zeros_like(left, bool)
    right_matched = np.zeros_like(right, bool)
    for position in range(width):
        window = slice(max(position - match_distance, 0), position + match_distance + 1)
        candidates = (right[:, window] == left[:, position, None]) & ~right_matched[
            :, window
        ]
        first_match = candidates.argmax(axis=1)
        has_match = candidates[np.arange(num_pairs), first_match]
        left_matched[:, position] = has_match
        right_matched[has_match, window.start + first_match[has_match]] = True

    matches = left_matched.sum(axis=1)
    out_of_order = np.repeat(np.arange(num_pairs), matches)[
        left[left_matched] != right[right_matched]
    ]
    prefix_length = (
        (left[:, :MAX_PREFIX_LENGTH] == right[:, :MAX_PREFIX_LENGTH])
        .cumprod(axis=1)
        .sum(axis=1)
    )
    lengths = (left >= 0).sum(axis=1), (right >= 0).sum(axis=1)
    return winkler_score(
        matches, np.bincount(out_of_order, minlength=num_pairs), prefix_length, *lengths
    )


def winkler_score(
    matches: np.ndarray,
    out_of_order: np.ndarray,
    prefix_length: np.ndarray,
    left_length: np.ndarray,
    right_length: np.ndarray,
) -> np.ndarray:
    """Compute Jaro-Winkler similarity from the match count, out-of-order match count and common prefix length."""
    in_order = matches - out_of_order // 2
    # Keep the score as a fraction so that the comparison with the 0.7 boost threshold is exact.
    numerator = (
        matches**2 * (left_length + right_length)
        + in_order * left_length * right_length
    )
    denominator = 3 * left_length * right_length * np.maximum(matches, 1)
    jaro = numerator / denominator
    return np.where(
        10 * numerator > 7 * denominator,
        jaro + PREFIX_WEIGHT * prefix_length * (1 - jaro),
        jaro,
    )
