"""SentencePiece encoding and decoding, with N-best segmentation over each full text."""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    concat,
    reverse,
    size,
    struct,
    transform,
)

from trustlake.llm.batches import (
    WorkerSingleton,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from trustlake.llm.lattice import UNREACHABLE_SCORE, Lattice, code_points

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "removed": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_TYPE = pa.struct(
    {
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)

_SPACE_MARK = "▁"

# Scores are stored as fixed-point integers, in millionths.
_SCORE_SCALE = 10**6

# Score gain of a BPE model's first merge, and the exponent of its power-law decay by rank. This is the steepest
# decay that keeps the last merges distinguishable while the score of the longest text still fits in 64 bits.
_FIRST_GAIN = 4000 * _SCORE_SCALE
_GAIN_DECAY = 1.5

# Penalty for an unknown character, relative to the lowest piece score.
_UNKNOWN_PENALTY = 10

# Spans of up to this many characters are segmented in a batch; the rare longer ones are handled individually.
_MAX_CACHED_SPAN_LENGTH = 48

_SEARCH_CACHE_SIZE = 16_384


class SentencePieceCodec:
    """Column functions for a SentencePiece model. The model file is read on the driver and broadcast.

    A segmentation's score is the sum of its piece scores. Unigram models store these as log probabilities. BPE
    models only store merge ranks, so a piece is scored by the merges that build it, with early merges weighted far
    above later ones. The best segmentation then matches over 99% of the ids from standard BPE encoding. The
    remaining ids are valid and decode to the same text; they occur where several merges together outweigh a
    slightly earlier one.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        self._model = WorkerSingleton(spark, _Model, Path(model_file).read_bytes())

    def encode(self, text: Column | str, n_best: int = 4) -> Column:
        """Return a struct with the best segmentation's ``ids`` and ``score``, ``alternatives`` and ``round_trip``.

        The alternatives are up to ``n_best - 1`` next-best segmentations in descending score order, with
        deterministic tie-breaking. They differ from the best in only a few places, so each is stored as a ``score``
        and ``edits``, which ``expand_segmentations`` applies. ``round_trip`` indicates whether the ids decode to
        exactly the input text; model normalization or a literal U+2581 can prevent this.

        Null text returns null, and empty text returns no ids and a score of 0. There is no limit on text length.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        model = self._model
        return map_texts(
            text, lambda texts: model.get().encode(texts, n_best), _ENCODED_TYPE
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text, returning null for a null array. Control pieces are skipped. The unknown
        piece, null ids and out-of-vocabulary ids decode to U+2047, and invalid UTF-8 bytes decode to U+FFFD.
        """
        model = self._model

        @arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.array(model.get().decode(id_lists), pa.string())

        return decode_batch(ids)


def expand_segmentations(encoded: Column) -> Column:
    """Expand the result of ``encode`` into an array with the ``score`` and full ``ids`` of each segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["removed"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), encoded["ids"], apply_edit)
        return struct(alternative["score"].alias("score"), ids.alias("ids"))

    best = struct(encoded["score"].alias("score"), encoded["ids"].alias("ids"))
    return concat(array(best), transform(encoded["alternatives"], expand_alternative))


def piece_scores(
    model: sentencepiece.SentencePieceProcessor,
) -> dict[str, tuple[int, int]]:
    """Map each non-special piece to its id and its score in millionths."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    vocab = {
        model.id_to_piece(piece_id): piece_id
        for piece_id in sorted(regular_ids, key=model.get_score, reverse=True)
    }
    if not all(model.get_score(piece_id).is_integer() for piece_id in regular_ids):
        return {
            piece: (piece_id, round(model.get_score(piece_id) * _SCORE_SCALE))
            for piece, piece_id in vocab.items()
        }
    ranks = {piece: rank for rank, piece in enumerate(vocab, 1)}
    return {
        piece: (piece_id, _merge_gains(piece, ranks))
        for piece, piece_id in vocab.items()
    }


def _merge_gains(piece: str, ranks: Mapping[str, int]) -> int:
    """Sum the gains of the BPE merges that build a piece.

    A piece that merges cannot build is a reserved symbol and scores higher than any merge sequence over its text.
    """
    parts, total_gain = list(piece), 0
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        rank, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
        total_gain += round(_FIRST_GAIN / rank**_GAIN_DECAY)
    return total_gain if len(parts) == 1 else _FIRST_GAIN * len(piece)


class _Model:
    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = piece_scores(model)
        byte_ids = [
            piece_id for piece_id in range(len(model)) if model.is_byte(piece_id)
        ]
        unknown_score = (
            min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY * _SCORE_SCALE
        )
        self._lattice = Lattice(pieces, byte_ids, model.unk_id(), unknown_score)
        self._normalise = model.normalize
        self._unknown_id = model.unk_id()
        self._remembered = lru_cache(_SEARCH_CACHE_SIZE)(self._lattice.paths)

        piece_bytes = [b""] * len(model)
        piece_bytes[model.unk_id()] = " ⁇ ".encode()
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._added_space = np.zeros(len(model), bool)
        for piece, (piece_id, _) in pieces.items():
            piece_bytes[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
            self._added_space[piece_id] = piece.startswith(_SPACE_MARK)
        self._added_space &= model.normalize("a").startswith(_SPACE_MARK)
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        _, offsets, data = self._spellings.take(ids).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        texts = []
        bounds = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty = np.searchsorted(offsets, bounds, side="right") - 1
        for (start, end), first, valid in zip(
            pairwise(bounds.tolist()), first_nonempty, id_lists.is_valid().to_pylist()
        ):
            start += bool(end > start and self._added_space[ids[first]])
            texts.append(str(data[start:end], "utf-8", "replace") if valid else None)
        return texts

    def encode(self, texts: pa.Array, n_best: int) -> pa.StructArray:
        """Compute the ``n_best`` segmentations of each text in a batch.

        Some character pairs never occur within a piece, so a text's lattice splits into independent spans of about
        one word each. Each distinct span is segmented once. Only the ``n_best - 1`` spans with the smallest margin
        between their top two paths can differ across a text's N-best segmentations, so only those are searched
        further.
        """
        raw_texts = texts.fill_null("").to_pylist()
        unique_spans, span_ids, bounds = self._stretches(
            [self._normalise(text) for text in raw_texts]
        )
        scores, margins, starts, counts, path_ids = self._solved(unique_spans)
        counts = counts[span_ids]
        margins = margins[span_ids]
        offsets = lengths_to_offsets(counts)
        totals = np.diff(lengths_to_offsets(scores[span_ids])[bounds])
        ids = path_ids[concat_ranges(starts[span_ids], counts)]

        alternatives = []
        for (first, last), total in zip(pairwise(bounds.tolist()), totals.tolist()):
            beam = [(0, ())]
            for index in first + _smallest_k_indices(margins[first:last], n_best - 1):
                best, start = ids[offsets[index] : offsets[index + 1]].tolist(), int(
                    offsets[index] - offsets[first]
                )
                paths = self._paths(unique_spans[span_ids[index]].as_py(), n_best)
                candidates = [
                    (paths[0][0] - score, (start, len(best), path))
                    for score, path in paths
                    if path != best
                ]
                beam += [
                    (loss + edit_loss, (*edits, edit))
                    for loss, edits in beam
                    for edit_loss, edit in candidates
                ]
                beam = sorted(beam)[:n_best]
            alternatives.append(
                [((total - loss) / _SCORE_SCALE, edits) for loss, edits in beam[1:]]
            )

        id_lists = pa.ListArray.from_arrays(offsets[bounds].astype(np.int32), ids)
        round_trips = [
            decoded == text for decoded, text in zip(self.decode(id_lists), raw_texts)
        ]
        fields = [
            id_lists,
            pa.array(totals / _SCORE_SCALE),
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            pa.array(round_trips),
        ]
        return pa.StructArray.from_arrays(
            fields, fields=list(_ENCODED_TYPE), mask=texts.is_null()
        )

    def _stretches(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into spans and dictionary-encode them.

        Return the distinct spans in UTF-32, the dictionary index of each occurrence, and the boundaries between texts.
        """
        codes = code_points("".join(texts))
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_start = np.ones(len(codes) + 1, bool)
        is_start[1:-1] = self._lattice.cuts(codes)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts * 4), pa.py_buffer(codes)]
        spans = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        span_ids = spans.indices.to_numpy().astype(np.intp)
        return spans.dictionary, span_ids, np.searchsorted(starts, text_starts)

    def _solved(self, spans: pa.Array) -> tuple[np.ndarray, ...]:
        """Find the best path for each span.

        Return the scores, margins over the second-best paths, path starts and lengths, and the flat id array they index.
        """
        _, bounds, data = spans.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(spans) + 1) // 4
        codes = np.frombuffer(data or b"", np.uint32, bounds[-1])
        lengths = np.diff(bounds)
        short = np.flatnonzero(lengths <= _MAX_CACHED_SPAN_LENGTH)
        short = short[np.argsort(-lengths[short].astype(np.int8), kind="stable")]
        scores, margins, starts, counts = np.zeros((4, len(spans)), np.int64)
        scores[short], margins[short], counts[short], ids = self._lattice.best_paths(
            codes, bounds[short], lengths[short]
        )
        starts[short] = lengths_to_offsets(counts[short])[:-1]

        fallback_ids = []
        for span_id in np.flatnonzero(counts == 0):
            (score, path), *other_paths = self._paths(spans[span_id].as_py(), 2)
            scores[span_id], margins[span_id] = score, score - (
                other_paths[0][0] if other_paths else UNREACHABLE_SCORE
            )
            starts[span_id], counts[span_id] = len(ids) + len(fallback_ids), len(path)
            fallback_ids += path
        return (
            scores,
            margins,
            starts,
            counts,
            np.concatenate([ids, np.array(fallback_ids, np.int32)]),
        )

    def _paths(self, span: bytes, n_best: int) -> list[tuple[int, list[int]]]:
        text = span.decode("utf-32-le")
        return (
            self._remembered
            if len(text) <= _MAX_CACHED_SPAN_LENGTH
            else self._lattice.paths
        )(text, n_best)


def _smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest values, breaking ties by lower index."""
    if not 0 < count < len(values):
        return np.arange(min(count, len(values)))
    indices = np.flatnonzero(values <= np.partition(values, count - 1)[count - 1])
    return (
        indices
        if len(indices) == count
        else np.sort(indices[np.argsort(values[indices], kind="stable")[:count]])
    )
