"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

``shards/`` holds one Zstandard-compressed Parquet file per shard, with a single row containing the bit planes, their
rank directory and the document metadata. The planes support decoding as well as count and locate queries, so no
separate index is needed. ``manifest/`` records each shard's start offset in the corpus and is written last. Spark's
own writer commits the files, so any storage backend works and a lost executor leaves no partial shard.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, xxhash64

from trustlake.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    slice_batch,
    encode_utf8,
)
from trustlake.llm.frames import running_total
from trustlake.llm.tokenizing import TextEncoder
from trustlake.llm.wavelet import WaveletMatrix

_SHARD_SCHEMA = "shard long, n_tokens long, planes binary, ones binary, doc_ids array<long>, doc_lengths array<long>"
_MANIFEST_SCHEMA = "shard long, shard_start long, shard_tokens long"

# Position lookups are bucketed into ranges of this size, to limit how many a task handles at once.
_CELL = 1 << 22


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in ``folder``. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_token_id: int,
        *,
        shard_tokens: int = 1 << 23,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Self:
        """Tokenize each text in full, append ``eos_token_id``, and write to a new folder in document id order.

        A shard is closed once it reaches ``shard_tokens``. Documents are never split, so a very long text produces
        an oversized shard. Null text is treated as empty. Null ids sort first; rows with duplicate ids are all
        stored, ordered by text hash. Other columns are ignored, and empty input produces a store with no shards.
        """
        spark = docs.sparkSession
        encoder = WorkerSingleton(
            spark, TextEncoder, Path(tokenizer_path).read_text("utf-8"), eos_token_id
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[chunk_slice]
                for batch in batches
                for chunk_slice in slice_batch(batch["text"])
            )
            encode = encoder.get().encode
            rows = (
                row
                for chunk in chunks
                for row in zip(
                    chunk["id"].to_pylist(), map(encode, encode_utf8(chunk["text"]))
                )
            )
            target_bytes = shard_tokens * encoder.get().dtype.itemsize
            for shard_id, shard in enumerate(
                _pack_shards(rows, target_bytes), TaskContext.get().partitionId() << 32
            ):
                yield _build_shard_batch(shard_id, shard, encoder.get())

        sort_keys = ("id", xxhash64("text"))
        texts = docs.select(
            col(id_col).cast("long").alias("id"), col(text_col).alias("text")
        )
        shards = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(encode_partition, _SHARD_SCHEMA)
        )
        options = {
            "maxRecordsPerFile": 1,
            "compression": "zstd",
            "parquet.enable.dictionary": False,
        }
        shards.write.options(**options).parquet(f"{folder}/shards")

        store = cls(spark, folder)
        sizes = store._shards().selectExpr("shard", "n_tokens AS shard_tokens")
        offsets = running_total(
            sizes, "shard_tokens", stretch=shiftright("shard", 32), order=["shard"]
        )
        offsets.selectExpr(
            "shard", "before AS shard_start", "shard_tokens"
        ).write.parquet(f"{folder}/manifest")
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
        return self.summarise(lambda df: df)

    def summarise(self, project: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return ``documents()`` with ``project`` applied before any shuffle to add or drop columns row-wise."""

        def decode_documents(matrix: WaveletMatrix, shard: dict) -> Iterator[dict]:
            lengths = shard["doc_lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            buffers = [
                None,
                pa.py_buffer((offsets * 4).astype(np.int32)),
                pa.py_buffer(matrix.values().astype("<u4")),
            ]
            ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            for chunk_slice in slice_batch(ids):
                columns = {
                    "doc_id": shard["doc_ids"].values,
                    "start": offsets,
                    "n_tokens": lengths,
                    "ids": ids,
                }
                yield {name: values[chunk_slice] for name, values in columns.items()}

        decoded = _query_shards(
            self._shards(),
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )
        return self._in_corpus(project(decoded), "start")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token``, using two rank queries per bit plane."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(matrix: WaveletMatrix, _shard: dict) -> Iterator[dict]:
            yield {"token": unique_tokens, "count": matrix.count(unique_tokens)}

        shard_counts = _query_shards(
            self._shards().drop("doc_ids", "doc_lengths"),
            count_tokens,
            "token long, count long",
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def locate_token(matrix: WaveletMatrix, shard: dict) -> Iterator[dict]:
            positions = matrix.locate(token)
            doc_offsets = lengths_to_offsets(shard["doc_lengths"].values.to_numpy())
            doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
            doc_ids = shard["doc_ids"].values.take(doc_indices)
            yield {
                "position": positions,
                "doc_id": doc_ids,
                "offset": positions - doc_offsets[doc_indices],
            }

        matches = _query_shards(
            self._shards(), locate_token, "position long, doc_id long, offset long"
        )
        return self._in_corpus(matches, "position")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct ``position``. Null and out-of-range positions are dropped."""

        def lookup_tokens(matrix: WaveletMatrix, shard: dict) -> Iterator[dict]:
            local_positions = shard["wanted"].values.to_numpy()
            yield {"position": local_positions, "token": matrix.access(local_positions)}

        buckets_expr = f"explode(sequence(shard_start div {_CELL}, (shard_start + shard_tokens - 1) div {_CELL})) AS cell"
        lookups = positions.selectExpr(
            "bigint(position) AS position", f"position div {_CELL} AS cell"
        ).distinct()
        lookups = lookups.join(self._manifest().selectExpr("*", buckets_expr), "cell")
        lookups = lookups.filter(
            "position - shard_start BETWEEN 0 AND shard_tokens - 1"
        )
        lookups = lookups.groupBy("shard", "cell").agg(
            expr("collect_list(position - shard_start) AS wanted")
        )
        shards = self._shards().drop("doc_ids", "doc_lengths").join(lookups, "shard")
        return self._in_corpus(
            _query_shards(shards, lookup_tokens, "position long, token long"),
            "position",
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def _in_corpus(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert shard-local positions to global corpus positions."""
        joined = df.join(self._manifest(), "shard").withColumn(
            position_col, col(position_col) + col("shard_start")
        )
        return joined.drop("shard", "shard_start", "shard_tokens")


def _pack_shards(
    rows: Iterable[tuple[int, bytes]], target_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    shard, shard_bytes = [], 0
    for row in rows:
        shard.append(row)
        if (shard_bytes := shard_bytes + len(row[1])) >= target_bytes:
            yield shard
            shard, shard_bytes = [], 0
    if shard:
        yield shard


def _build_shard_batch(
    shard_id: int, documents: list[tuple[int, bytes]], encoder: TextEncoder
) -> pa.RecordBatch:
    doc_ids, encoded_docs = zip(*documents)
    matrix = WaveletMatrix.build(
        np.frombuffer(b"".join(encoded_docs), encoder.dtype), encoder.bits
    )
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "planes": [matrix.planes.tobytes()],
            "ones": [matrix.ones.tobytes()],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [
                [len(ids) // encoder.dtype.itemsize for ids in encoded_docs]
            ],
        }
    )


def _query_shards(
    shards: DataFrame,
    query_fn: Callable[[WaveletMatrix, dict], Iterator[dict]],
    result_schema: str,
) -> DataFrame:
    """Apply ``query_fn`` to each shard's matrix and row, and prepend the ``shard`` id to the resulting columns."""

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            dict(zip(batch.schema.names, row))
            for batch in batches
            for row in zip(*batch.columns)
        ):
            planes = np.frombuffer(shard["planes"].as_buffer(), "<u8")
            matrix = WaveletMatrix(
                shard["n_tokens"].as_py(),
                planes,
                np.frombuffer(shard["ones"].as_buffer(), "<u4"),
            )
            for result in map(pa.record_batch, query_fn(matrix, shard)):
                yield result.add_column(
                    0, "shard", pa.repeat(shard["shard"], len(result))
                )

    return shards.mapInArrow(query_partition, f"shard long, {result_schema}")
