"""A suffix array over the line sequences of a corpus, built by prefix doubling using only DataFrame operations.

A line that occurs once can't be part of a repeated passage. Unique lines are excluded, so a suffix ends before the
next unique line or at the end of its document. Identical suffixes share a rank, so a passage with a million copies
is a single entry in the array.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, lit, pmod, rank, struct, xxhash64

from trustlake.limits import SHUFFLE_PARTITIONS
from trustlake.llm.frames import hash_range_bucket, running_total
from trustlake.operators.groups import union_all
from trustlake.sources.scratch import materialize

DOCUMENT_KEY = ("doc", "version")
POSITION_KEY = (*DOCUMENT_KEY, "pos")
LINE_ID = ("line_hash", "line_crc")

# Suffix groups up to this size never count as skewed, even if they exceed the average number of rows per task.
_SMALL_GROUP_SIZE = 200

# Longest common prefix (LCP) lengths are computed in digits of this many bits, with one join per digit.
_DIGIT_BITS = 4


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks for the repeated lines of a corpus.

    ``suffixes`` holds the position, ``weight``, suffix ``rank`` and single-line rank (``head``) of each repeated line.
    ``levels[k]`` ranks the sequences of ``2 ** k`` lines that occur more than once. A rank is the number of suffixes
    that sort earlier, so ``stride`` consecutive ranks cover roughly one partition of the array.
    """

    suffixes: DataFrame
    levels: Sequence[DataFrame]
    stride: int

    @classmethod
    def build(cls, lines: DataFrame, line_count: int) -> Self:
        """Build the suffix array from materialized ``lines`` with a position key, a line id and a ``weight``.

        Each iteration sorts tied suffixes by the rank of the lines after their ranked prefix, doubling the prefix
        length. A suffix is ``open`` while its tie may still be broken. Documents with no open suffix are dropped
        from later iterations, and the loop ends when no group splits further.
        """
        num_partitions = SHUFFLE_PARTITIONS.of(lines)
        stride = line_count // num_partitions + 1
        ranked, metrics = _materialize_with_metrics(_rank_lines(lines, num_partitions))
        resolved, levels = [], []
        while metrics["largest_open_group"] and metrics["divided"]:
            levels.append(ranked.filter("open").select(*POSITION_KEY, "rank"))
            is_skewed = metrics["largest_open_group"] > max(
                metrics["rows"] // num_partitions, _SMALL_GROUP_SIZE
            )
            ranked, metrics = _materialize_with_metrics(
                _double_prefix_ranks(ranked, 2 ** (len(levels) - 1), stride, is_skewed)
            )
            resolved.append(ranked.filter("settled"))
        suffixes = union_all([*resolved, ranked.filter("open")])
        return cls(
            suffixes.select(*POSITION_KEY, "weight", "head", "rank"), levels, stride
        )

    def common_prefixes(self, entries: DataFrame) -> DataFrame:
        """Add ``lcp``, the length in lines of each entry's longest common prefix with the previous entry.

        Each entry has a ``rank``, ``head``, ``length``, number of ``copies`` and the position of one copy. The LCP
        is computed digit by digit, most significant first: both suffixes advance by ``2 ** k`` lines while their
        level ``k`` ranks match. All values of a digit are probed at once, so only one level per digit is read.
        """
        position = f"struct({', '.join(POSITION_KEY)})"
        previous = entries.selectExpr(
            "rank + copies AS rank",
            "head",
            f"{position} AS other",
            "length AS other_length",
        )
        pair_exprs = (
            f"array({position}, other) AS places",
            "least(length, other_length) AS shorter",
            "0 AS lcp",
        )
        pairs = entries.join(previous, ["rank", "head"]).selectExpr("rank", *pair_exprs)
        for level in reversed(range(0, len(self.levels), _DIGIT_BITS)):
            width, max_digit = 2**level, 2**_DIGIT_BITS - 1
            offsets_expr = f"explode(sequence(lcp, least(lcp + {max_digit * width}, shorter), {width})) AS tried"
            probes = pairs.selectExpr("*", offsets_expr).selectExpr(
                "*", "inline(places)"
            )
            probes = probes.withColumn("pos", expr("pos + tried"))
            probes = probes.join(
                self.levels[level].toDF(*POSITION_KEY, "found"),
                list(POSITION_KEY),
                "left",
            ).repartition("rank")
            ranks_match = expr("count(found) = 2 AND min(found) = max(found) AS alike")
            mismatches = (
                probes.groupBy("rank", "places", "shorter", "tried")
                .agg(ranks_match)
                .filter("NOT alike")
            )
            pairs = materialize(
                mismatches.groupBy("rank", "places", "shorter").agg(
                    F.min("tried").alias("lcp")
                )
            )
        return entries.join(pairs.select("rank", "lcp"), "rank", "left").fillna(
            0, "lcp"
        )


def _materialize_with_metrics(df: DataFrame) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_exprs = (
        "count(*) AS rows",
        "max(if(open, tied, 0)) AS largest_open_group",
        "max(divided) AS divided",
    )
    return (
        materialize(
            df.observe(observation, *map(expr, metric_exprs)).drop("tied", "divided")
        ),
        observation.get,
    )


def _rank_lines(lines: DataFrame, num_partitions: int) -> DataFrame:
    ranked = _add_rank_counts(
        lines, (), LINE_ID, hash_range_bucket(LINE_ID[0], num_partitions)
    ).filter("tied > 1")
    initial_state = (
        "before AS head",
        "before AS rank",
        "true AS open",
        "tied",
        "true AS divided",
    )
    return ranked.selectExpr(*POSITION_KEY, "weight", *initial_state).distinct()


def _double_prefix_ranks(
    df: DataFrame, width: int, stride: int, is_skewed: bool
) -> DataFrame:
    """Refine ranks based on the first ``width`` lines into ranks based on the first ``2 * width`` lines."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("pos")
    full_doc_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookahead = lead(struct("pos", "rank", "open"), width).over(doc_window)
    paired = df.withColumns(
        {"ahead": lookahead, "busy": F.max("open").over(full_doc_window)}
    ).filter("busy")
    can_extend = f"open AND ahead.pos <=> pos + {width}"
    next_exprs = (
        f"if({can_extend}, ahead.rank, -1) AS next",
        f"{can_extend} AND ahead.open AS next_open",
    )
    paired = paired.selectExpr(
        *POSITION_KEY, "weight", "head", "rank", "open", *next_exprs
    )

    if is_skewed:
        ranked = _add_rank_counts(
            paired, ["rank"], ["next"], expr(f"next div {stride}")
        )
    else:
        rank_window = Window.partitionBy(
            "rank", expr("if(open, 0, xxhash64(doc))")
        ).orderBy("next")
        tie_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
        ranked = paired.withColumns(
            {
                "before": rank().over(rank_window) - 1,
                "tied": count("*").over(tie_window),
            }
        )

    unresolved = "(next_open AND tied > 1)"
    state = (
        f"{unresolved} AS open",
        f"open AND NOT {unresolved} AS settled",
        "tied",
        "before > 0 AS divided",
    )
    return ranked.selectExpr(
        *POSITION_KEY, "weight", "head", "rank + before AS rank", *state
    )


def _add_rank_counts(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Add the number of rows in the group with a smaller key (``before``) and with the same key (``tied``).

    Only aggregated counts are sorted, and keys are salted by document, so this handles skewed groups and hot keys.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(*DOCUMENT_KEY), lit(SHUFFLE_PARTITIONS.of(df)))
    )
    join_keys = [*group_cols, *key_cols, "salt"]
    rank_counts = running_total(
        salted.groupBy(*join_keys).count(),
        "count",
        within=group_cols,
        stretch=bucket,
        order=key_cols,
    )
    return salted.join(rank_counts, join_keys).drop("salt", "count")
