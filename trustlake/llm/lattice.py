"""Subword lattice decoding: Viterbi for the best segmentation and A* search for the n-best."""

from bisect import insort
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pandas as pd

from trustlake.llm.batches import lengths_to_offsets

# Scores are integers, so sums are order-independent and ties are exact.
UNREACHABLE_SCORE = -(1 << 60)

_NUM_CODE_POINTS = 0x110000


class Lattice:
    """``pieces`` maps each piece to its id and score. An out-of-vocabulary character scores ``unknown_score``, and is
    encoded by byte fallback if the 256 ``byte_ids`` are given, or as ``unknown_id`` otherwise.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, int]],
        byte_ids: Sequence[int],
        unknown_id: int,
        unknown_score: int,
    ):
        self._pieces, self._byte_ids = pieces, byte_ids
        self._unknown_id = unknown_id
        self._unknown_score = unknown_score

        # Build a trie of the reversed pieces. Transition n, keyed by parent node and character, leads to node n + 1.
        suffixes = {piece[start:] for piece in pieces for start in range(len(piece))}
        self._nodes = {
            suffix: node for node, suffix in enumerate(["", *sorted(suffixes)])
        }
        suffixes = list(self._nodes)[1:]
        self._steps = pd.Index(
            [
                self._nodes[suffix[1:]] * _NUM_CODE_POINTS + ord(suffix[0])
                for suffix in suffixes
            ]
        )
        self._step_ids, self._step_scores = np.array(
            [pieces.get(suffix, (-1, 0)) for suffix in suffixes]
        ).T.copy()

        self._joined = np.zeros(1 << 20, bool)
        for piece in pieces:
            self._joined[_hash_bigrams(code_points(piece))] = True

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent character pairs that every segmentation splits."""
        return ~self._joined.take(_hash_bigrams(codes))

    def paths(self, text: str, n_best: int) -> list[tuple[int, list[int]]]:
        """Return up to ``n_best`` top segmentations of a text with their scores, best first.

        The forward pass finds the best score from the start to each position. A* then extends paths backwards from
        the end, using that score as its heuristic. The heuristic is exact, so no expansion is wasted, and the
        frontier can be pruned to the number of paths still needed.
        """
        forward = [0]
        for end in range(1, len(text) + 1):
            forward.append(
                max(
                    forward[start] + score
                    for start, score, _ in self._edges_into(text, end)
                )
            )

        # On equal estimates, expand the path with the most pieces so that ties don't widen the search. Short pieces
        # are tried first, which leaves the long ones on the left, consistent with left-to-right merging.
        counter, results = count(), []
        frontier = [(-forward[-1], 0, next(counter), len(text), 0, None)]
        while frontier:
            _, neg_depth, _, end, path_score, tail = frontier.pop(0)
            if end == 0:
                ids = []
                while tail:
                    edge, tail = tail
                    ids += edge
                results.append((path_score, ids))
                continue
            for start, score, edge in self._edges_into(text, end):
                total = path_score + score
                insort(
                    frontier,
                    (
                        -total - forward[start],
                        neg_depth - 1,
                        next(counter),
                        start,
                        total,
                        (edge, tail),
                    ),
                )
            del frontier[n_best - len(results) :]
        return results

    def _edges_into(self, text: str, end: int) -> Iterator[tuple[int, int, list[int]]]:
        if (char := text[end - 1]) not in self._pieces:
            fallback_ids = (
                [self._byte_ids[byte] for byte in char.encode()]
                if self._byte_ids
                else [self._unknown_id]
            )
            yield end - 1, self._unknown_score, fallback_ids
        for start in range(end - 1, -1, -1):
            if (suffix := text[start:end]) not in self._nodes:
                return
            if piece := self._pieces.get(suffix):
                yield start, piece[1], [piece[0]]

    def best_paths(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run vectorized Viterbi decoding over many short texts, which must be sorted longest first.

        Returns each text's best score, that path's margin over the second best, its piece count, and the
        concatenated ids of all the paths. A text with an unknown character gets no pieces.
        """
        # Column e of the DP tables holds the state after e characters, for the texts at least that long.
        widths = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0) + 1), side="right"
        )
        chars = [
            codes[starts[:width] + pos].astype(np.int64)
            for pos, width in enumerate(widths[1:])
        ]
        col_offsets = lengths_to_offsets(widths)
        best, second_best = np.full((2, col_offsets[-1]), UNREACHABLE_SCORE)
        last_id = np.zeros(col_offsets[-1], np.int32)
        last_length = np.ones(col_offsets[-1], np.int16)
        best[: len(starts)], in_vocab = 0, np.ones(len(starts), bool)
        for end in range(1, len(widths)):
            active, nodes = np.arange(widths[end]), 0
            for start in range(end - 1, -1, -1):
                transitions = self._steps.get_indexer(
                    nodes * _NUM_CODE_POINTS + chars[start][active]
                )
                in_trie = np.flatnonzero(transitions >= 0)
                active = active[in_trie]
                transitions = transitions[in_trie]
                terminal = np.flatnonzero(self._step_ids[transitions] >= 0)
                rows = active[terminal]
                pieces = transitions[terminal]
                cells = col_offsets[end] + rows
                new_scores = best[col_offsets[start] + rows] + self._step_scores[pieces]
                old_scores = best[cells]
                second_best[cells] = np.maximum(
                    second_best[cells], np.minimum(old_scores, new_scores)
                )
                improved = np.flatnonzero(new_scores > old_scores)
                cells = cells[improved]
                best[cells] = new_scores[improved]
                last_id[cells], last_length[cells] = (
                    self._step_ids[pieces[improved]],
                    end - start,
                )
                if start == end - 1:
                    in_vocab[: widths[end]] &= (
                        best[col_offsets[end] : col_offsets[end + 1]]
                        > UNREACHABLE_SCORE
                    )
                if not len(active):
                    break
                nodes = transitions + 1

        scores = best[col_offsets[lengths] + np.arange(len(starts))]
        margins = np.full(len(starts), -UNREACHABLE_SCORE)
        counts = np.zeros(len(starts), np.int64)
        backtrace = []
        active = np.flatnonzero(in_vocab)
        ends = lengths[active]
        while len(active):
            cells = col_offsets[ends] + active
            margins[active] = np.minimum(
                margins[active], best[cells] - second_best[cells]
            )
            counts[active] += 1
            backtrace.append((active, last_id[cells]))
            ends = ends - last_length[cells]
            active, ends = active[ends > 0], ends[ends > 0]
        path_offsets = lengths_to_offsets(counts)
        ids = np.empty(path_offsets[-1], np.int32)
        for from_end, (active, pieces) in enumerate(backtrace, 1):
            ids[path_offsets[active + 1] - from_end] = pieces
        return scores, margins, counts, ids


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_bigrams(codes: np.ndarray) -> np.ndarray:
    """Hash character bigrams into 20 bits. A collision only causes a missed split point."""
    low_bits = codes & 1023
    return low_bits[:-1] << 10 | low_bits[1:]
