"""Helpers for running vectorized text processing inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Bytes of text processed at a time. The intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20


def slice_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``. A single text is never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    splits = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *splits.tolist(), len(texts)])
        if end > start
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a text column in an Arrow UDF, one slice at a time."""

    @arrow_udf(from_arrow_type(return_type))
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[row_slice]) for row_slice in slice_batch(texts))
        # The worker outlives the task and would otherwise retain freed memory that the executor needs.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return map_batches(text)


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
