"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np
import xxhash

from trustlake.llm.batches import lengths_to_offsets, mix64

_SPACE = ord(" ")

# Words up to this many bytes are hashed in vectorized eight-byte steps; longer words are hashed individually.
_MAX_SHORT_WORD_BYTES = 64


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, after ``translation_table`` maps every delimiter byte to a space.

    The words of text ``i`` have indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive). ``hashes`` are 64 bits wide.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(joined, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.hashes = _hash_spans(joined, self._starts, self._ends - self._starts)

    def byte_span(
        self, text_index: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the byte offsets within a text of the start of ``first_word`` and the end of ``last_word``."""
        word_offset = self.bounds[text_index]
        text_start = self._text_starts[text_index]
        return int(self._starts[word_offset + first_word] - text_start), int(
            self._ends[word_offset + last_word] - text_start
        )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    hashes = lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = mix64(hashes ^ (uint64_view[starts] & masks.take(lengths, mode="clip")))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & masks.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for every sequence of ``n`` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes * 0x9E3779B97F4A7C15
            + word_hashes[offset : offset + num_ngrams]
        )
    return mix64(ngram_hashes)
