"""Detect license texts and notices in documents.

Winnowing selects a few fingerprints per template to build an inverted index. Each fingerprint hit in a document
identifies a candidate template and offset, which seed a banded word-level local alignment. Consecutive alignments
are chained, so a license with an inserted or deleted clause is still reported as a single match.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from trustlake.llm.batches import WorkerSingleton, map_texts, encode_utf8
from trustlake.llm.license_texts import TEMPLATES, LicenseTemplate
from trustlake.llm.words import TokenizedTexts, hash_ngrams

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "kind": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)

_NORMALIZATION_TABLE = bytes(
    code if bytes([code]).isalnum() else ord(" ") for code in range(256)
).lower()

# Alignment scoring: the reward for a matching word and the penalty for a substitution, insertion or deletion.
_MATCH, _MISS = 2, 1


def license_matches(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    partial_words: int = 25,
    gram_words: int = 3,
    window: int = 4,
    band: int = 16,
) -> Column:
    """Return matches in text order, each with ``license``, template ``kind``, ``coverage``, ``start`` and ``end``.

    Words are case-insensitive runs of ASCII letters and digits, so punctuation, comment markers and line wrapping
    are ignored. Coverage is the fraction of template words matched. A match must reach either ``min_coverage`` or
    ``partial_words`` matched words. An alignment may deviate up to ``band`` words from its seed. Alignments are
    chained when the score gain exceeds the gap penalty; otherwise they are treated as separate matches.

    Spans are zero-based, end-exclusive code point offsets. When matches overlap, the one with the highest alignment
    score is kept; ties are broken by higher coverage, then by template order. An inserted clause of more than
    ``band`` words may contain its own matches.

    Any ``gram_words + window - 1`` consecutive template words are guaranteed to produce a seed; a notice needs only
    ``gram_words``. Null or empty text has no matches. There is no limit on text length.
    """
    if too_short := [
        template.license
        for template in templates
        if len(_hash_words(template.text)) < gram_words
    ]:
        raise ValueError(f"templates of {too_short} have fewer than {gram_words} words")
    scanner_args = (
        [tuple(template) for template in templates],
        min_coverage,
        partial_words,
        gram_words,
        window,
        band,
    )
    scanner = WorkerSingleton(SparkSession.active(), _LicenseScanner, *scanner_args)
    return map_texts(
        text,
        lambda texts: pa.array(scanner.get().scan(encode_utf8(texts)), _MATCHES_TYPE),
        _MATCHES_TYPE,
    )


def winnow(ngram_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, choosing the rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(
        ngram_hashes, min(window, len(ngram_hashes))
    )
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence[int], words: Sequence[int], diagonal: int, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment that keeps template word ``i`` within ``band`` of text word ``diagonal + i``.

    Return its score and matched position pairs. Ties go to the alignment that ends closest to the diagonal.
    """
    empty_cell = (0, None)
    prev_cells = [empty_cell] * (2 * band + 2)
    best = empty_cell
    best_rank = (0, 0)
    for row, template_word in enumerate(template):
        cells = [empty_cell] * (2 * band + 2)
        band_start = diagonal + row - band
        for offset in range(
            max(-band_start, 0), min(2 * band + 1, len(words) - band_start)
        ):
            score, backpointer = prev_cells[offset]
            if words[band_start + offset] == template_word:
                score = score + _MATCH
                backpointer = (row, band_start + offset, backpointer)
                if (rank := (score, -abs(offset - band))) > best_rank:
                    best, best_rank = (score, backpointer), rank
            else:
                score -= _MISS
            for adjacent_score, adjacent_backpointer in (
                prev_cells[offset + 1],
                cells[offset - 1],
            ):
                if adjacent_score - _MISS > score:
                    score = adjacent_score - _MISS
                    backpointer = adjacent_backpointer
            if score > 0:
                cells[offset] = score, backpointer
        prev_cells = cells

    (score, backpointer), pairs = best, []
    while backpointer:
        row, column, backpointer = backpointer
        pairs.append((row, column))
    return score, pairs[::-1]


def _chain_alignments(
    alignments: list[list[tuple[int, int]]], max_gap: int, band: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield the best non-overlapping chains of matched pairs from one template's alignments, across diagonals.

    Chains use the same scoring as alignments, so no step can exceed ``max_gap``, the maximum possible score.
    """
    pairs = sorted(
        {pair for alignment in alignments for pair in alignment},
        key=lambda pair: pair[::-1],
    )
    columns = [column for _, column in pairs]
    scores = []
    predecessors = []
    for pair in pairs:
        candidates = range(
            bisect_left(columns, pair[1] - max_gap), bisect_left(columns, pair[1])
        )
        steps = [
            (scores[i] - _gap_penalty(pairs[i], pair), i)
            for i in candidates
            if pairs[i][0] < pair[0]
        ]
        score, predecessor = max(
            (step for step in steps if step[0] > 0), default=(0, None)
        )
        scores.append(score + _MATCH)
        predecessors.append(predecessor)

    covered = set()
    for index in sorted(range(len(pairs)), key=lambda i: -scores[i]):
        chain = []
        while index is not None and columns[index] not in covered:
            chain.append(pairs[index])
            index = predecessors[index]
        if chain:
            chain.reverse()
            covered |= _covered_positions(chain, band)
            yield chain


def _gap_penalty(prev_pair: tuple[int, int], next_pair: tuple[int, int]) -> int:
    """Return the penalty for the unmatched words between two matched pairs."""
    return _MISS * (max(next_pair[0] - prev_pair[0], next_pair[1] - prev_pair[1]) - 1)


def _covered_positions(pairs: list[tuple[int, int]], band: int) -> set[int]:
    """Return the text positions a match spans, excluding gaps of more than ``band`` words."""
    steps = pairwise(column for _, column in pairs)
    gaps = [range(prev_column + 1, next_column) for prev_column, next_column in steps]
    return {column for _, column in pairs}.union(
        *[gap for gap in gaps if len(gap) <= band]
    )


def _hash_words(text: str) -> np.ndarray:
    return TokenizedTexts([text.encode()], _NORMALIZATION_TABLE).hashes


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[tuple],
        min_coverage: float,
        partial_words: int,
        gram_words: int,
        window: int,
        band: int,
    ):
        self._min_coverage = min_coverage
        self._partial_words = partial_words
        self._gram_words, self._band = gram_words, band
        self._templates = []
        self._index = defaultdict(list)
        for template_id, (license, kind, text, required) in enumerate(templates):
            ngrams = hash_ngrams(words := _hash_words(text), gram_words)
            self._templates.append(
                (license, kind, words.tolist(), set(_hash_words(required).tolist()))
            )
            for position in winnow(
                ngrams, window if len(ngrams) > 3 * window else 1
            ).tolist():
                self._index[int(ngrams[position])].append((template_id, position))
        # Prefilter on the hash prefix to reject most n-grams without an index lookup.
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[[ngram >> 44 for ngram in self._index]] = True

    def scan(self, texts: list[bytes]) -> list[list[tuple]]:
        words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
        ngrams = hash_ngrams(words.hashes, self._gram_words)
        candidates = np.flatnonzero(self._maybe.take((ngrams >> 44).view(np.int64)))
        doc_indices = np.searchsorted(words.bounds, candidates, side="right") - 1
        seeds_by_doc = defaultdict(Counter)
        positions = candidates - words.bounds[doc_indices]
        for ngram, doc_index, position in zip(
            ngrams[candidates].tolist(), doc_indices.tolist(), positions.tolist()
        ):
            for template_id, offset in self._index.get(ngram, ()):
                seeds_by_doc[doc_index][template_id, position - offset] += 1

        results = [[] for _ in texts]
        for doc_index, seed_counts in seeds_by_doc.items():
            hashes = words.hashes[
                words.bounds[doc_index] : words.bounds[doc_index + 1]
            ].tolist()
            matches = _remove_overlaps(self._matches(hashes, seed_counts), self._band)
            spans = [
                words.byte_span(doc_index, first, last) for first, last, _, _ in matches
            ]
            byte_offsets = sorted(
                {byte_offset for span in spans for byte_offset in span}
            )
            lengths = (
                len(texts[doc_index][start:end].decode())
                for start, end in pairwise([0, *byte_offsets])
            )
            char_index = dict(zip(byte_offsets, accumulate(lengths)))
            for (_, _, template_id, coverage), (start, end) in zip(matches, spans):
                results[doc_index].append(
                    (
                        *self._templates[template_id][:2],
                        coverage,
                        char_index[start],
                        char_index[end],
                    )
                )
        return results

    def _matches(
        self, words: list[int], seeds: Counter
    ) -> Iterator[tuple[int, float, int, list[tuple[int, int]]]]:
        """Yield (score, coverage, template id, pairs) for each chain with enough matches and all required words."""
        for template_id, alignments in self._alignments(words, seeds).items():
            _, _, template, required = self._templates[template_id]
            chains = (
                _chain_alignments(alignments, _MATCH * len(template), self._band)
                if len(alignments) > 1
                else alignments
            )
            for pairs in chains:
                if len(pairs) >= self._needed(template) and required <= {
                    template[row] for row, _ in pairs
                }:
                    score = _MATCH * len(pairs) - sum(
                        _gap_penalty(*step) for step in pairwise(pairs)
                    )
                    yield score, len(pairs) / len(template), template_id, pairs

    def _alignments(
        self, words: list[int], seeds: Counter
    ) -> dict[int, list[list[tuple[int, int]]]]:
        """Align seeds in descending order of hit count, skipping those already covered by a full match."""
        covered_seeds = set()
        alignments = defaultdict(list)
        for (template_id, diagonal), _ in seeds.most_common():
            if (template_id, diagonal) in covered_seeds:
                continue
            _, _, template, required = self._templates[template_id]
            max_gap = _MATCH * len(template)
            nearby_words = set(
                words[max(diagonal - max_gap, 0) : diagonal + len(template) + max_gap]
            )
            if not required <= nearby_words or sum(
                word in nearby_words for word in template
            ) < self._needed(template):
                continue
            _, pairs = align(
                template, words, diagonal, min(self._band, len(template) // 2)
            )
            if pairs:
                alignments[template_id].append(pairs)
            if len(pairs) >= self._min_coverage * len(template) and required <= {
                template[row] for row, _ in pairs
            }:
                covered_seeds.update(
                    (template_id, column - row) for row, column in pairs
                )
        return alignments

    def _needed(self, template: list[int]) -> float:
        return min(self._min_coverage * len(template) - 1e-9, self._partial_words)


def _remove_overlaps(
    matches: Iterator[tuple], band: int
) -> list[tuple[int, int, int, float]]:
    covered, selected_matches = set(), []
    for _, coverage, template_id, pairs in sorted(
        matches, key=lambda match: (-match[0], -match[1], *match[2:])
    ):
        if covered.isdisjoint(positions := _covered_positions(pairs, band)):
            covered |= positions
            selected_matches.append((pairs[0][1], pairs[-1][1], template_id, coverage))
    return sorted(selected_matches)
