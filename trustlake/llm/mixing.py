"""Sample sources to match target weights and shard the result as a global shuffle would.

Each source's documents are put in a seeded random order and grouped into blocks of roughly equal word count. Each
target becomes an exact block quota: a number of full passes over the source plus a partial pass. Quotas are split
recursively with multivariate hypergeometric sampling, down to individual shards. Each shard receives a range of a
permutation of the source's blocks, so shards are disjoint and can be computed independently.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    regexp_count,
    row_number,
    struct,
    xxhash64,
)

from trustlake.limits import SHUFFLE_PARTITIONS, TILE_ROWS
from trustlake.llm.batches import concat_ranges, mix64
from trustlake.llm.frames import hash_range_bucket, deduplicate_by_key, running_total
from trustlake.operators.groups import create_literal_df
from trustlake.sources.scratch import materialize

# The sampling plan has one row per source and is broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 100_000

# NumPy's hypergeometric sampler needs a population under one billion. Block size grows to respect this limit.
_MAX_BLOCKS = 500_000_000

_PLAN_SCHEMA = "source string, source_no int, source_size long, target double, goal long, blocks long"

type Source = str | None
type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_passes: float,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_passes`` passes and redistributing the excess."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_passes) * sizes[source],
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


@dataclass(frozen=True)
class Mixer:
    """Samples a fraction ``share`` of a corpus's words, with source proportions given by ``weights``.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources (sorted by code
    point, null last). Sources without a weight are excluded, and each source is limited to ``most_passes`` passes.
    Words are split on ASCII whitespace. With ``whole_documents``, the document that crosses a target is included if
    at least half of it fits. Without it, only the words that fit are counted, so every target is met exactly.

    Null sources and ids are treated as ordinary values. A text that is null or has no words has size 0 and is never
    sampled. Rows with the same id, source and text count as one document. There is no limit on text length, and
    empty input produces empty output. Results are deterministic for a given ``seed``, regardless of row order or
    partitioning.
    """

    weights: Weights
    share: float = 1.0
    most_passes: float = 3
    whole_documents: bool = True
    block_words: int = 4096
    shard_words: int = 1 << 20
    seed: int = 0
    id: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def account(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, ``target``, words ``taken``, ``copies`` and source."""
        planned_docs, samples = self._draw(docs)
        totals = samples.groupBy("key").agg(
            F.sum("words").alias("taken"), count("*").alias("copies")
        )
        doc_stats = planned_docs.join(totals, "key", "left").fillna(
            0, ["taken", "copies"]
        )
        metric_cols = ("size", "source_size", "target", "taken", "copies")
        return doc_stats.select("key.id", *metric_cols, "source").toDF(
            self.id, *metric_cols, self.source
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per time it is sampled, grouped by shard and shuffled within each shard.

        The ``shard``, ``position`` (zero-based) and ``words`` columns are added or overwritten.
        """
        planned_docs, samples = self._draw(docs)
        rows = docs.select(self._key(), struct("*").alias("row"))
        # Map-side deduplication sorts all texts twice, which only pays off if some row is heavily duplicated.
        if planned_docs.filter(col("repeats") > TILE_ROWS.of(docs)).isEmpty():
            rows = rows.repartition("key")
        sampled_rows = deduplicate_by_key(rows, "key").join(samples, "key")
        by_shard = Window.partitionBy("shard").orderBy(
            xxhash64("key", "pass"), "key", "pass"
        )
        sampled_rows = sampled_rows.withColumn(
            "position", row_number().over(by_shard) - 1
        )
        row = col("row")
        for name in ("shard", "position", "words"):
            row = row.withField(name, col(name))
        return sampled_rows.select(row.alias("row")).select("row.*")

    def _key(self) -> Column:
        """Build the document key. Its ``lot`` hash is also the random sort key within the source."""
        doc_hash = xxhash64(
            lit(self.seed), self.id, self.source, isnull(self.source), self.text
        )
        return struct(doc_hash.alias("lot"), col(self.id).alias("id")).alias("key")

    def _draw(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the documents joined to their source's plan, and the samples.

        Each sample is a row with ``key``, ``pass``, ``shard`` and ``words``.
        """
        spark = docs.sparkSession
        word_count = coalesce(
            regexp_count(self.text, lit(r"[^\x20\x09-\x0D]+")), lit(0)
        ).cast("long")
        doc_sizes = docs.select(
            self._key(),
            col(self.source).cast("string").alias("source"),
            word_count.alias("size"),
        )
        doc_sizes = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("repeats"))
        )
        sizes = _collect_source_sizes(doc_sizes)
        weights = self.weights(list(sizes)) if callable(self.weights) else self.weights
        targets = allocate_budget(
            sizes, weights, Fraction(self.share) * sum(sizes.values()), self.most_passes
        )
        total = sum(targets.values())
        block_words = max(self.block_words, ceil(total / _MAX_BLOCKS))

        plan, quotas = [], []
        for source_index, (source, words) in enumerate(sizes.items()):
            target_words = round(targets[source])
            num_blocks = -(-words // block_words)
            full_passes, remainder = divmod(target_words, words or 1)
            quotas.append(full_passes * num_blocks + -(-remainder // block_words))
            plan.append(
                (
                    source,
                    source_index,
                    words,
                    float(targets[source]),
                    target_words,
                    num_blocks,
                )
            )
        plan = broadcast(
            create_literal_df(spark, plan, _PLAN_SCHEMA).withColumnRenamed(
                "source", "planned"
            )
        )
        planned_docs = doc_sizes.join(plan, expr("source <=> planned"))

        blocks = _assign_blocks_to_shards(
            spark, quotas, max(ceil(total / self.shard_words), 1), self.seed
        ).join(plan, "source_no")
        blocks = blocks.selectExpr(
            "source_no", "draw % blocks AS block", "draw div blocks AS pass", "shard"
        )
        # Force a sort-merge join: Spark estimates one row per shard and would otherwise broadcast the blocks.
        blocks = blocks.hint("merge")
        candidates = planned_docs.filter("size > 0").selectExpr(
            "key", "key.*", "source_no", "size", "source_size", "goal"
        )
        hash_bucket = hash_range_bucket("lot", SHUFFLE_PARTITIONS.of(docs))
        candidates = running_total(
            candidates,
            "size",
            within=["source_no"],
            stretch=hash_bucket,
            order=["lot", "id"],
        )
        samples = candidates.withColumn(
            "block", expr(f"before div {block_words}")
        ).join(blocks, ["source_no", "block"])
        remaining_expr = "(goal - pass * source_size - before)"
        words = (
            f"if(2 * {remaining_expr} >= size, size, 0)"
            if self.whole_documents
            else f"least(size, {remaining_expr})"
        )
        return planned_docs, samples.selectExpr(
            "key", "pass", "shard", f"{words} AS words"
        ).filter("words > 0")


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = (
        doc_sizes.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return dict(totals)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each sampled block, identified by its source and a ``draw`` index below the quota."""
    quotas = np.array(quotas, np.int64)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = compute_shard_allocation(quotas, num_shards, shard, seed)
            sources = np.repeat(np.arange(len(quotas), dtype=np.int32), counts)
            keys = mix64(sources.astype(np.uint64) + (seed << 32) % 2**64)
            draws = permute_indices(
                concat_ranges(starts, counts), quotas[sources], keys
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(draws), shard),
                    "source_no": sources,
                    "draw": draws,
                }
            )

    shard_ids = spark.range(
        num_shards, numPartitions=min(num_shards, spark.sparkContext.defaultParallelism)
    )
    return shard_ids.mapInArrow(assign_blocks, "shard long, source_no int, draw long")


def compute_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source counts of blocks assigned to earlier shards and to this shard.

    Traverses the binary split tree from the root to the shard's leaf. Each split is seeded by the node's shard
    range, so all shards under that node compute the same split.
    """
    total_blocks = int(quotas.sum())
    low = 0
    high = num_shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_counts = np.random.default_rng(
            [seed % 2**64, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking for values that fall out of range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                mix64(right + keys[pending] + (round_index << 56)) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
