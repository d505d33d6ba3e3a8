"""Audits and profiles of raw source data, exposing issues that cleaning would mask."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    day,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    month,
    sort_array,
    struct,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from trustlake.functions.dates import (
    DAY_FIRST_FORMAT,
    ISO_FORMAT,
    matches_date_format,
    parse_date,
    utc_day,
)
from trustlake.functions.text import trimmed
from trustlake.layers.feeds import Feed
from trustlake.layers.silver import cleaned, filter_keyed_rows
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize

# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_MAX_LONG = 2**63 - 1


def duplicate_ids(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return the duplicated IDs, distinguishing identical resends from conflicting versions.

    ``undecided`` flags IDs whose latest rows conflict, so the tie-breaker alone determined which row was kept.
    """
    # Nearly all IDs are unique. Finding duplicates by key first avoids cleaning and sorting every row.
    keyed_rows = filter_keyed_rows(feed, raw).withColumn(
        "record_id", feed[feed.key].cleaned
    )
    duplicate_keys = materialize(
        keyed_rows.groupBy("record_id").count().filter("count > 1").drop("count")
    )
    inverse_recency = struct(
        *[coalesce(-unix_micros(name), lit(_MAX_LONG)) for name in feed.recency]
    )
    versions = (
        cleaned(
            feed,
            salted_join(keyed_rows, duplicate_keys, ["record_id"]),
            col("record_id"),
        )
        .groupBy("record_id", *feed.content)
        .agg(
            count("*").alias("copies"),
            F.max(struct(*feed.recency)).alias("recency"),
            F.min(inverse_recency).alias("age"),
        )
    )

    content = struct(*feed.content).alias("content")
    differing_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in sorted(feed.content)
    ]
    latest_max = F.max(struct("recency", content))
    latest_min = F.min(struct("age", content))
    return versions.groupBy(lit(feed.name).alias("feed"), "record_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        array_compact(array(*differing_columns)).alias("differing_columns"),
        (latest_max["content"] != latest_min["content"]).alias("undecided"),
    )


def audit_spellings(
    feed: Feed, raw: DataFrame, column: str, allowed: Sequence[str] | None = None
) -> DataFrame:
    """List the raw spellings that normalize to each code in a column, and whether the code is in ``allowed``."""
    field = feed[column]
    is_allowed = (
        coalesce(col("code").isin(*allowed), lit(False))
        if allowed
        else lit(None).cast("boolean")
    )
    return (
        raw.groupBy(field.raw)
        .count()
        .groupBy(
            lit(f"{feed.name}.{column}").alias("field"), field.cleaned.alias("code")
        )
        .agg(
            F.sum("count").alias("row_count"),
            sort_array(collect_list(field.raw)).alias("spellings"),
        )
        .withColumn("allowed", is_allowed)
    )


def profile_date_formats(feed: Feed, raw: DataFrame, column: str) -> DataFrame:
    """Count dates by format and load month. 'ambiguous' values also parse month-first, to a different date."""
    raw_value = col(feed[column].raw)
    day_first = parse_date(raw_value, [DAY_FIRST_FORMAT])
    format_label = (
        when(trimmed(raw_value).isNull(), "missing")
        .when(parse_date(raw_value, [ISO_FORMAT]).isNotNull(), "iso")
        .when(
            (day(day_first) <= 12) & (day(day_first) != month(day_first)), "ambiguous"
        )
        .when(day_first.isNotNull(), "day first")
        .when(
            matches_date_format(raw_value, ISO_FORMAT)
            | matches_date_format(raw_value, DAY_FIRST_FORMAT),
            "impossible",
        )
        .otherwise("other")
    )
    return (
        raw.groupBy(
            trunc(utc_day("ingested_at"), "month").alias("load_month"), raw_value
        )
        .count()
        .groupBy(lit(feed.name).alias("feed"), "load_month", format_label.alias("form"))
        .agg(F.sum("count").alias("row_count"))
    )


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each string column's missing count, maximum length and approximate distinct count in one pass."""

    def profile_column(name: str) -> Column:
        # The HLL sketch ignores empty strings, so hash the values first to count them too.
        sketch = hll_sketch_agg(
            when(isnotnull(name), xxhash64(name)), DISTINCT_SKETCH_BITS
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(trimmed(name).isNull()).alias("missing_count"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return raw.agg(array(*map(profile_column, columns)).alias("profiles")).select(
        inline("profiles")
    )


def find_frequent_values(
    feed: Feed, raw: DataFrame, column: str, min_share: float = 0.002
) -> DataFrame:
    """Find values making up at least ``min_share`` of a column's non-null cleaned values, using a fixed-size sketch.

    All such values are returned, and none below half that share. The count error is much smaller than that margin.
    """
    values = raw.select(feed[column].cleaned.cast("string").alias("value")).dropna()
    top_k = lit(round(2 / min_share))
    max_tracked = lit(round(20 / min_share))
    sketch = values.agg(
        call_function("approx_top_k", "value", top_k, max_tracked).alias("top"),
        count("*").alias("n"),
    )
    return (
        sketch.select("n", inline("top").alias("value", "count_estimate"))
        .filter(col("count_estimate") >= 0.75 * min_share * col("n"))
        .select(lit(f"{feed.name}.{column}").alias("field"), "value", "count_estimate")
    )
