"""Deduplicate runs of lines across a corpus, keeping the first occurrence. Runs entirely in the JVM."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    xxhash64,
)

from trustlake.llm.frames import running_total, working_space
from trustlake.llm.suffix_array import DOCUMENT_KEY, POSITION_KEY, SuffixArray
from trustlake.sources.scratch import materialize, materialize_counted

_SPLIT_LINES_EXPR = r"split(text, '\n', -1)"

_HAS_WORD = r"line RLIKE '[\\p{L}\\p{N}]'"


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 50, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every run of one or more whole lines that duplicates an earlier run in ``docs``.

    A run containing a word (a letter or digit in any script) is eligible at any length. Other runs need at least
    ``min_chars`` characters, including newlines. A duplicate line with a word is therefore always removed, while a
    blank line or closing brace is removed only as part of a repeated passage. Occurrences are ordered by id, then
    line number, and every distinct line is kept at least once. Lines are compared by a 96-bit digest.

    Two columns are added or overwritten: ``lines_removed``, and ``removed_runs`` with the zero-based ``start`` and
    number of ``lines`` of each maximal removed run. Other columns pass through unchanged.

    No rows are dropped. A text with all lines removed becomes empty; a null text or one with a null id is left
    unchanged. Rows with the same id and text count as one document and get the same result. Different texts with
    the same id are ordered by hash. There is no limit on text length, and empty input produces empty output.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    keyed = docs.select(
        struct("*").alias("row"), col(id).alias("doc"), col(text).alias("text")
    )
    keyed = keyed.withColumn("version", xxhash64("text"))
    with working_space(docs.sparkSession) as persist_result:
        suffix_array = SuffixArray.build(
            *materialize_counted(_explode_lines(keyed, min_chars))
        )
        deleted = persist_result(_find_duplicate_lines(suffix_array, min_chars))

    # The text has its own column, so clear it in the row struct to avoid shuffling it twice.
    joined = keyed.withColumn("row", col("row").withField(text, lit(""))).join(
        deleted, list(DOCUMENT_KEY), "left"
    )
    dedup_expr = r"array_join(transform(array_except(sequence(0, size(lines) - 1), deleted), n -> lines[n]), '\n')"
    # Bind the lines in a lambda to split only once. With a column, a later filter would inline the split per line.
    dedup_expr = f"transform(array({_SPLIT_LINES_EXPR}), lines -> {dedup_expr})[0]"
    starts_expr, ends_expr = (
        f"array_except(deleted, transform(deleted, n -> n + {step}))"
        for step in (1, -1)
    )
    runs_expr = f"zip_with({starts_expr}, {ends_expr}, (a, b) -> named_struct('start', a, 'lines', b - a + 1))"
    row = col("row").withField(text, expr(f"if(deleted IS NULL, text, {dedup_expr})"))
    row = row.withField("lines_removed", expr("ifnull(array_size(deleted), 0)"))
    row = row.withField("removed_runs", expr(f"ifnull({runs_expr}, array())"))
    return joined.select(row.alias("row")).select("row.*")


def _explode_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Explode documents into one row per line, with its hashes and ``weight``.

    A run is eligible once its total weight reaches ``min_chars``. A line containing a word is eligible on its own.
    """
    lines = docs.filter("doc IS NOT NULL").selectExpr(
        *DOCUMENT_KEY, f"posexplode({_SPLIT_LINES_EXPR}) AS (pos, line)"
    )
    hash_exprs = ("xxhash64(line) AS line_hash", "crc32(binary(line)) AS line_crc")
    return lines.selectExpr(
        *POSITION_KEY,
        *hash_exprs,
        f"if({_HAS_WORD}, {min_chars}, length(line) + 1) AS weight",
    )


def _find_duplicate_lines(suffix_array: SuffixArray, min_chars: int) -> DataFrame:
    """Return one row per document with duplicates, listing the sorted line numbers to remove in ``deleted``.

    Suffixes sharing their first ``depth`` lines form a suffix array interval, which ends where the longest common
    prefix (LCP) of adjacent suffixes drops below that depth. The earliest suffix in each interval is the original,
    and the rest are duplicates.
    """
    suffixes = materialize(_with_depths(suffix_array.suffixes, min_chars))
    first_occurrence = F.min(
        struct(*POSITION_KEY, "length", "shallowest", "deepest")
    ).alias("first")
    entries = suffixes.groupBy("rank", "head").agg(
        first_occurrence, count("*").alias("copies")
    )
    entries = materialize(entries.select("rank", "head", "copies", "first.*"))

    bounds = suffix_array.common_prefixes(entries).withColumn(
        "depth", expr("explode(sequence(shallowest, deepest))")
    )
    bounds = materialize(
        bounds.selectExpr("rank", "depth", *POSITION_KEY, "int(lcp < depth) AS opens")
    )
    rank_bucket = expr(f"rank div {suffix_array.stride}")
    intervals = running_total(
        bounds, "opens", within=["depth"], stretch=rank_bucket, order=["rank"]
    )
    originals = intervals.groupBy("depth", expr("before + opens")).agg(
        F.min(struct(*POSITION_KEY)).alias("first")
    )
    # A suffix that is the first occurrence at one depth is also the first at every greater depth.
    originals = (
        originals.select("first.*", "depth")
        .groupBy(*POSITION_KEY)
        .agg(F.min("depth").alias("original_from"))
    )

    dupes = suffixes.join(originals, list(POSITION_KEY), "left")
    dupes = dupes.withColumn(
        "copied", expr("least(deepest, original_from - 1)")
    ).filter("copied >= shallowest")
    deleted_expr = "sort_array(array_distinct(flatten(collect_list(sequence(pos, pos + copied - 1))))) AS deleted"
    return dupes.groupBy(*DOCUMENT_KEY).agg(expr(deleted_expr))


def _with_depths(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Add each suffix's ``length`` and the range of run lengths to check. ``shallowest`` is null if there are none.

    Every eligible run is covered by sub-runs that would fall below ``min_chars`` without their first or last line.
    Only those need checking, and there are at most two per line in the corpus.
    """
    by_doc = Window.partitionBy(*DOCUMENT_KEY).orderBy("pos")
    segment = col("pos") - row_number().over(by_doc)
    offset = F.sum("weight").over(by_doc) - col("weight")
    by_segment = Window.partitionBy(*DOCUMENT_KEY, "segment").orderBy("offset")
    run_window = by_segment.rangeBetween(0, min_chars - 1)
    with_spans = suffixes.withColumns(
        {"segment": segment, "offset": offset}
    ).withColumns(
        {
            "span": count("*").over(run_window).cast("int"),
            "enough": F.sum("weight").over(run_window) >= min_chars,
        }
    )
    next_min_depth = lead(expr("if(enough, span, span + 1)"), 1, 1).over(by_segment)
    last_pos = F.max("pos").over(
        by_segment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    depth_cols = {
        "length": last_pos - col("pos") + 1,
        "shallowest": expr("if(enough, span, NULL)"),
        "deepest": greatest("span", next_min_depth),
    }
    return with_spans.withColumns(depth_cols).select(
        *POSITION_KEY, "rank", "head", *depth_cols
    )
