"""Naive reference implementations for verifying job results that can't be checked with SQL."""

import math
from collections.abc import Iterable
from fractions import Fraction


def similarity(left: str | None, right: str | None) -> float | None:
    if left is None or right is None or not left + right:
        return None
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for col, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[col] + (left_char != right_char),
                    prev_costs[col + 1] + 1,
                    costs[col] + 1,
                )
            )
    exact_score = 1 - Fraction(costs[-1], max(len(left), len(right)))
    return math.floor(exact_score * 1000 + Fraction(1, 2)) / 1000


def meets_threshold(left: str | None, right: str | None, minimum: float) -> bool:
    score = similarity(left, right)
    return score is not None and score >= minimum


def jaro_winkler(left: str | None, right: str | None) -> float | None:
    if not left or not right:
        return None
    match_window, matched_indices = max(max(len(left), len(right)) // 2 - 1, 0), []
    for i, left_char in enumerate(left):
        candidates = [
            j
            for j, right_char in enumerate(right)
            if right_char == left_char and abs(j - i) <= match_window
        ]
        matched_indices += [j for j in candidates if j not in matched_indices][:1]
    if not (matches := len(matched_indices)):
        return 0.0
    transpositions = (
        sum(
            right[i] != right[j]
            for i, j in zip(matched_indices, sorted(matched_indices))
        )
        // 2
    )
    jaro = (
        Fraction(matches, len(left))
        + Fraction(matches, len(right))
        + Fraction(matches - transpositions, matches)
    ) / 3
    prefix_len = max(
        length
        for length in range(min(4, len(left), len(right)) + 1)
        if left[:length] == right[:length]
    )
    return float(
        jaro + prefix_len * (1 - jaro) / 10 if jaro > Fraction(7, 10) else jaro
    )


def groups(
    nodes: Iterable[str], edges: Iterable[tuple], cannot_link: Iterable[tuple] = ()
) -> dict[str, frozenset]:
    """Map each node to its cluster, applying edges in order and skipping any that would merge a ``cannot_link`` pair."""
    cluster_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = cluster_by_node[src] | cluster_by_node[dst]
        if not any(merged.issuperset(pair) for pair in cannot_link):
            cluster_by_node |= dict.fromkeys(merged, merged)
    return cluster_by_node
