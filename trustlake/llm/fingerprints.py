"""Document fingerprints by content-defined chunking.

A rolling gear hash of the last few bytes determines chunk boundaries, so an insertion or deletion changes only the
chunks around it. A fingerprint is the set of a text's chunk digests with their lengths.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from trustlake.llm.batches import lengths_to_offsets, mix64, slice_batch, encode_utf8

# Each fingerprint entry packs the chunk's digest into the upper 48 bits and its length into the lower 16.
_LENGTH_MASK = 0xFFFF

# The gear hash is 16 bits wide and shifts one bit per byte, so it depends on the last 16 bytes.
_WINDOW = 16

GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)


def fingerprint(text: Column | str, chunk_bytes: int = 64) -> Column:
    """Fingerprint the full text as 16 hex digits per distinct chunk, in ascending order.

    Uses normalised chunking: the boundary probability is halved before ``chunk_bytes`` and doubled after it,
    and chunk sizes range from a quarter to four times that length. Identical texts have identical fingerprints.
    A null or empty text has an empty fingerprint.
    """
    if chunk_bytes not in [1 << bits for bits in range(6, 14)]:
        raise ValueError("chunk_bytes must be a power of two from 64 to 8192")

    # A scalar UDF, unlike an iterator UDF, lets one worker fingerprint all the columns of a query.
    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        results = (
            _compute_fingerprints(encode_utf8(texts[part]), chunk_bytes)
            for part in slice_batch(texts)
        )
        return pa.array(chain.from_iterable(results), pa.string())

    return fingerprint_udf(text)


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the byte-weighted fraction of chunks in fingerprint ``part`` that also occur in ``whole``, from 0 to 1.

    Null is treated as the empty fingerprint, which scores 1 against itself and 0 against any other.
    """

    @arrow_udf("double")
    def containment_udf(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        return pa.array(
            map(_containment_score, parts.to_pylist(), wholes.to_pylist()), pa.float64()
        )

    return containment_udf(part, whole)


def _containment_score(part: str | None, whole: str | None) -> float:
    if not part or not whole:
        return float(not part and not whole)
    part_chunks, whole_chunks = (
        np.frombuffer(bytes.fromhex(fp), ">u8").astype(np.uint64)
        for fp in (part, whole)
    )
    is_shared = (
        whole_chunks.take(whole_chunks.searchsorted(part_chunks), mode="clip")
        == part_chunks
    )
    lengths = part_chunks & _LENGTH_MASK
    return int(lengths[is_shared].sum()) / int(lengths.sum())


def _compute_fingerprints(texts: list[bytes], target_size: int) -> Iterator[str]:
    data = b"".join(texts)
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for span in (1 << step for step in range(_WINDOW.bit_length() - 1)):
        hashes[span:] += hashes[:-span] << span
    threshold = (1 << _WINDOW) // target_size
    find_strict = (hashes < threshold // 2).tobytes().find
    find_loose = (hashes < threshold * 2).tobytes().find
    min_size = target_size // 4
    max_size = target_size * 4

    for start, end in pairwise(
        lengths_to_offsets([len(text) for text in texts]).tolist()
    ):
        chunks = set()
        while start < end:
            boundary = find_strict(1, start + min_size - 1, start + target_size - 1) + 1
            boundary = (
                boundary
                or find_loose(1, start + target_size - 1, start + max_size) + 1
                or start + max_size
            )
            boundary = boundary if boundary < end else end
            chunks.add(
                xxh3_64_intdigest(data[start:boundary]) & ~_LENGTH_MASK
                | boundary - start
            )
            start = boundary
        yield np.sort(np.fromiter(chunks, np.uint64, len(chunks))).astype(
            ">u8"
        ).tobytes().hex()
