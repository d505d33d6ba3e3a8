"""An exact Jaccard self-join on word shingles, using prefix filtering under several global orderings.

Two sufficiently similar sets share a shingle in their prefixes under any ordering, provided both use the same one.
Four orderings are used, and a candidate pair is verified only if it passes the filter under all of them:

1. A fixed range of the hash space first, by ascending frequency. A document whose prefix shingles are all unique
   to it has no match. This prunes most of a corpus while counting only a fraction of its shingles.
2. By ascending frequency in the remaining documents. These prefixes form the inverted index that generates candidates.
3. By ascending hash.
4. By descending hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from trustlake.limits import TILE_ROWS
from trustlake.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_batch,
    encode_utf8,
)
from trustlake.llm.frames import deduplicate_by_key, working_space
from trustlake.llm.words import TokenizedTexts, hash_ngrams
from trustlake.operators.components import connected_components
from trustlake.operators.joins import build_key_filter, salted_join
from trustlake.sources.scratch import materialize, materialize_counted

_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)

# Up to this many remaining candidate pairs per posting, verifying them all is cheaper than another hub pass.
_PAIRS_PER_POSTING = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words is one shingle.
    Shingles are compared by 64-bit hash. The threshold is checked in integer arithmetic, so an exact tie matches.

    A null or blank text has an empty set and matches nothing. Ids are integers, and rows with a null id are excluded
    from matching. Rows that share an id count as one document, using the largest of their sets. Other columns are
    ignored, texts may be of any length, and an empty table gives an empty result.
    """

    words: int = 5
    threshold: float = 0.8
    id: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``n_shingles``, ``component_id`` and ``class_id``.

        ``component_id`` is the smallest id in the connected component, and ``class_id`` the smallest id with an
        identical set. Already connected pairs are skipped, so a near-duplicate cluster costs about one comparison
        per member.
        """
        with working_space(docs.sparkSession) as save_result:
            members, sets, postings = self._index(docs)
            roots = self._connect(sets, postings).withColumnRenamed("node", "class_id")
            labelled = salted_join(members, roots, ["class_id"], "left")
            result = labelled.selectExpr(
                "id", "size", "ifnull(root, class_id)", "class_id"
            )
            return save_result(
                result.toDF(self.id, "n_shingles", "component_id", "class_id")
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching class pairs (``left_id < right_id``, ``jaccard``) and each document's ``class_id``."""
        with working_space(docs.sparkSession) as save_result:
            members, sets, postings = self._index(docs)
            candidate_postings, _, _ = _cross_component_postings(
                postings.withColumn("component", col("id"))
            )
            matches = self._verified(_pairs_across_components(candidate_postings), sets)
            return save_result(matches), save_result(
                members.select(col("id").alias(self.id), "class_id")
            )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one full row per component, the one with the smallest id, plus all rows with a null id."""
        root_ids = (
            self.components(docs)
            .filter(col(self.id) == col("component_id"))
            .selectExpr("component_id AS id")
        )
        packed = docs.select(col(self.id).alias("id"), struct("*").alias("row"))
        deduplicated = deduplicate_by_key(packed.join(root_ids, "id", "semi"), "id")
        return deduplicated.unionByName(packed.filter("id IS NULL")).select("row.*")

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def _prefix(self) -> str:
        """SQL expression for the prefix length: one more than the number of shingles a matching set may lack."""
        numerator, denominator = self._ratio
        return f"int(size * {denominator - numerator} div {denominator} + 1)"

    def _index(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return every document's class, the shingle sets of the candidate classes, and their prefix postings."""
        texts = docs.select(
            col(self.id).cast("long").alias("id"), col(self.text).alias("text")
        )
        texts = texts.filter("id IS NOT NULL").withColumn("version", xxhash64("text"))
        # The sampled fraction of a set should comfortably exceed its prefix.
        members = self._members(
            materialize(
                self._shingled(texts, min((1 - self.threshold) * 1.5 + 0.025, 1))
            )
        )
        candidates = build_key_filter(members.filter("contends"), ["id", "version"])(
            texts
        ).dropDuplicates(["id"])
        prefix_exprs = (
            f"slice(tokens, {start}, {self._prefix})"
            for start in (1, f"-{self._prefix}")
        )
        sets = self._shingled(candidates, 1).selectExpr(
            "id", "size", "tokens", *prefix_exprs
        )
        sets = materialize(sets.toDF("id", "size", "tokens", "lowest", "highest"))
        return members, sets, materialize(self._postings(sets))

    def _shingled(self, texts: DataFrame, fraction: float) -> DataFrame:
        """Compute each set's ``size``, ``digest`` and sorted ``tokens`` in the first ``fraction`` of the hash space."""
        shingle_size = self.words
        max_hash = int(fraction * 2**64) - 2**63 - 1

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_batch(batch["text"])
            ):
                tokens, offsets = _shingle_sets(encode_utf8(rows["text"]), shingle_size)
                digests = [
                    xxhash.xxh3_128_digest(tokens[start:end])
                    for start, end in pairwise(offsets.tolist())
                ]
                sampled = np.flatnonzero(tokens <= max_hash)
                sketches = pa.ListArray.from_arrays(
                    np.searchsorted(sampled, offsets).astype(np.int32), tokens[sampled]
                )
                set_columns = {
                    "size": np.diff(offsets),
                    "digest": digests,
                    "tokens": sketches,
                }
                yield pa.record_batch(
                    {"id": rows["id"], "version": rows["version"], **set_columns}
                )

        return texts.mapInArrow(
            shingle_batches,
            "id long, version long, size long, digest binary, tokens array<long>",
        )

    def _members(self, sketches: DataFrame) -> DataFrame:
        """Assign each document a class. ``contends`` flags class representatives that pass the first prefix filter."""
        tokens = sketches.selectExpr("id", "explode(tokens) AS token")
        token_counts = tokens.groupBy("token").agg(
            F.min("id").alias("id"), F.count("*").alias("holders")
        )
        unique_counts = (
            token_counts.filter("holders = 1")
            .groupBy("id")
            .agg(F.count("*").alias("own"))
        )

        largest_set = F.max(struct("size", "digest", "version")).alias("set")
        docs = (
            sketches.groupBy("id")
            .agg(largest_set, F.count("*").alias("rows"))
            .select("id", "rows", "set.*")
        )
        docs = materialize(docs.join(unique_counts, "id", "left"))
        classes = docs.groupBy("digest").agg(
            F.min("id").alias("first"), F.count("*").alias("copies")
        )
        members = salted_join(docs, classes, ["digest"], counted_in="copies")
        is_candidate = f"id = first AND size > 0 AND (rows > 1 OR ifnull(own, 0) < {self._prefix}) AS contends"
        return materialize(
            members.selectExpr(
                "id",
                "version",
                "size",
                "if(size > 0, first, id) AS class_id",
                is_candidate,
            )
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build postings for the shared tokens of each frequency-ordered prefix, each with its ``previous`` token.

        ``reach`` is the size of the largest set that could match this one if the token were their first in
        common. It combines the length filter and the positional filter in one bound.
        """
        numerator, denominator = self._ratio
        tokens = sets.selectExpr("id", "size", "explode(tokens) AS token")
        shared = materialize(
            tokens.groupBy("token")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        sorted_tokens = expr(
            "sort_array(collect_list(struct(holders, token))).token AS shared"
        )
        docs = (
            salted_join(tokens, shared, ["token"], counted_in="holders")
            .groupBy("id", "size")
            .agg(sorted_tokens)
        )
        docs = docs.withColumn("own", expr("int(size - size(shared))")).filter(
            f"own < {self._prefix}"
        )
        postings = docs.selectExpr(
            "*", f"posexplode(slice(shared, 1, {self._prefix} - own)) AS (place, token)"
        )
        max_match_size = f"(size - own - place) * {numerator + denominator} div {numerator} - size AS reach"
        return postings.selectExpr(
            "token",
            "id",
            "size",
            "own",
            max_match_size,
            "get(shared, place - 1) AS previous",
        )

    def _connect(self, sets: DataFrame, postings: DataFrame) -> DataFrame:
        """Compute connected components, returning each matched class as a ``node`` with its ``root``.

        Each set is first compared with a single hub, which merges near-duplicate clusters. This repeats with new
        hubs while it prunes enough candidates. All remaining cross-component candidate pairs are then verified.
        """
        edges, prev_num_pairs = None, inf
        for iteration in count():
            hub_rank = xxhash64(lit(iteration), "id") if iteration else col("own")
            matches = materialize(
                self._verified(_pairs_with_hubs(postings, hub_rank), sets).drop(
                    "jaccard"
                )
            )
            edges = connected_components(edges.union(matches) if iteration else matches)
            labelled = postings.drop("component").join(
                edges.toDF("id", "component"), "id", "left"
            )
            postings, num_postings, num_pairs = _cross_component_postings(
                labelled.withColumn("component", coalesce("component", "id"))
            )
            if (
                num_pairs <= _PAIRS_PER_POSTING * num_postings
                or num_pairs > prev_num_pairs / 2
            ):
                break
            prev_num_pairs = num_pairs
        if not num_pairs:
            return edges
        matches, num_matches = materialize_counted(
            self._verified(_pairs_across_components(postings), sets).drop("jaccard")
        )
        return connected_components(edges.union(matches)) if num_matches else edges

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold. Full sets are joined only if both hash-ordered prefixes overlap."""
        pairs = materialize(pairs)

        def join_both_sides(df: DataFrame, *columns: str) -> DataFrame:
            for side in ("left", "right"):
                lookup = sets.selectExpr(
                    *[f"{name} AS {side}_{name}" for name in ("id", *columns)]
                )
                df = salted_join(df, lookup, [f"{side}_id"], like=pairs)
            return df

        prefixes_overlap = "arrays_overlap(left_lowest, right_lowest) AND arrays_overlap(left_highest, right_highest)"
        candidates = (
            join_both_sides(pairs, "lowest", "highest")
            .filter(prefixes_overlap)
            .select("left_id", "right_id")
        )
        sizes = (
            "bigint(size(array_intersect(left_tokens, right_tokens))) AS common",
            "left_size + right_size AS both",
        )
        overlaps = join_both_sides(candidates, "size", "tokens").selectExpr(
            "left_id", "right_id", *sizes
        )
        numerator, denominator = self._ratio
        matches = overlaps.filter(
            f"common * {numerator + denominator} >= `both` * {numerator}"
        )
        return matches.selectExpr(
            "left_id", "right_id", "common / (`both` - common) AS jaccard"
        )


def _shingle_sets(
    texts: list[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the offsets of the texts."""
    tokenized = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    lengths = np.diff(tokenized.bounds)
    # Zero-pad each text so that a short text still yields one shingle.
    starts = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = tokenized.hashes
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    tokens = hash_ngrams(padded, shingle_size)[concat_ranges(starts[:-1], counts)].view(
        np.int64
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    distinct = np.flatnonzero(is_first[:-1])
    return tokens[distinct], np.searchsorted(distinct, offsets)


def _pairs_with_hubs(postings: DataFrame, hub_rank: Column) -> DataFrame:
    """Pair each set with at most one hub: the one with the lowest ``hub_rank`` among its tokens' eligible hubs."""
    hub = F.min(struct(hub_rank.alias("merit"), "id", "size", "reach")).alias("hub")
    hubs = (
        postings.groupBy("token")
        .agg(hub, F.count("*").alias("members"))
        .filter("members > 1")
    )
    candidates = salted_join(postings, hubs, ["token"], counted_in="members")
    candidates = candidates.filter(
        "id != hub.id AND size <= hub.reach AND hub.size <= reach"
    )
    return candidates.groupBy(col("id").alias("left_id")).agg(
        F.min("hub")["id"].alias("right_id")
    )


def _cross_component_postings(postings: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the postings of tokens that span components, their count, and an upper bound on their candidate pairs.

    Adds ``holders``, the token's posting count, and ``stray``, which flags postings outside its largest component.
    """
    postings = postings.select(
        "token", "id", "size", "own", "reach", "previous", "component"
    )
    counts = postings.groupBy("token", "component").agg(
        *map(expr, ("count(*) AS part", "min(size) AS smallest"))
    )
    agg_exprs = (
        "sum(part) AS holders",
        "max(struct(part, component)) AS main",
        "min(smallest) AS smallest",
    )
    shared_tokens = (
        counts.groupBy("token").agg(*map(expr, agg_exprs)).filter("main.part < holders")
    )
    remaining = salted_join(
        postings, shared_tokens, ["token"], counted_in="holders"
    ).filter("reach >= smallest")
    remaining = remaining.selectExpr(
        *postings.columns, "holders", "component != main.component AS stray"
    )
    obs = Observation()
    metrics = (
        "count(*) AS entries",
        "ifnull(sum(if(stray, double(holders), 0)), 0) AS pairs",
    )
    remaining = materialize(remaining.observe(obs, *map(expr, metrics)))
    return remaining, obs.get["entries"], obs.get["pairs"]


def _pairs_across_components(postings: DataFrame) -> DataFrame:
    """Generate candidate pairs from cross-component postings.

    To limit skew, a frequent token's postings are split into tiles, and each ``stray`` posting is replicated to all
    of them. Two sets with the same previous token are skipped, as they were already paired under that token.
    """
    num_tiles = f"ceil(holders / greatest({TILE_ROWS.of(postings)}, sqrt(holders)))"
    a = (
        postings.filter("stray")
        .withColumn("tile", expr(f"explode(sequence(0, {num_tiles} - 1))"))
        .alias("a")
    )
    b = postings.withColumn("tile", expr(f"pmod(xxhash64(id), {num_tiles})")).alias("b")
    condition = """a.component != b.component AND (a.id < b.id OR NOT b.stray)
        AND a.size <= b.reach AND b.size <= a.reach AND (a.previous = b.previous) IS NOT TRUE"""
    pairs = a.join(b, ["token", "tile"]).filter(condition)
    return pairs.selectExpr(
        "least(a.id, b.id) AS left_id", "greatest(a.id, b.id) AS right_id"
    ).distinct()
