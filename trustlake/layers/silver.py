"""Silver layer: typed records, deduplicated by primary key. Invalid rows are flagged rather than dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull

from trustlake.layers.feeds import LINEAGE_COLUMNS, Feed
from trustlake.limits import BROADCAST_BYTES, fits_broadcast
from trustlake.operators.groups import latest_per_key, repartition_if_small
from trustlake.operators.joins import (
    build_key_filter,
    estimate_broadcast_bytes,
    salted_join,
)
from trustlake.operators.sieve import repeat_sieve
from trustlake.session import run_concurrently, small_splits
from trustlake.sources.lakehouse import Lakehouse, MergeResult
from trustlake.sources.scratch import materialize


def cleaned(feed: Feed, raw: DataFrame, *extra_columns: Column) -> DataFrame:
    """Apply the feed's cleaning functions to every raw row. ``extra_columns`` are computed from the raw values."""
    return raw.select(
        *[field.cleaned for field in feed.fields], *LINEAGE_COLUMNS, *extra_columns
    )


def filter_keyed_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    return raw.filter(f"trim({feed[feed.key].raw}) != ''")


def ids(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return the cleaned primary key of every raw row that has one."""
    return filter_keyed_rows(feed, raw).select(feed[feed.key].cleaned)


def filter_keyless_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return raw rows with no primary key. They can't be deduplicated, so they are quarantined instead of merged."""
    return raw.filter(f"(trim({feed[feed.key].raw}) != '') IS NOT TRUE").selectExpr(
        *feed.raw_columns, *LINEAGE_COLUMNS
    )


def clean_keyed_rows(feed: Feed, raw: DataFrame, *extra_columns: Column) -> DataFrame:
    """Like ``cleaned``, but only for rows with a primary key. Duplicates and superseded versions are retained."""
    df = repartition_if_small(
        filter_keyed_rows(feed, raw).withColumn("_id", feed[feed.key].cleaned), "_id"
    )
    return df.select(
        col("_id").alias(feed.key),
        *[feed[name].cleaned for name in feed.content],
        *LINEAGE_COLUMNS,
        *extra_columns,
    )


def get_latest_records(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the latest record for each primary key in the output of ``clean_keyed_rows``."""
    return latest_per_key(df, [feed.key], feed.version_order)


def is_newer(feed: Feed, *tie_breakers: str) -> str:
    """Return the SQL condition under which an incoming record replaces the stored one."""
    order_columns = [*feed.version_order, *tie_breakers]
    return f"struct({', '.join(order_columns)}) > struct({', '.join(f'stored.{name}' for name in order_columns)})"


def with_quality_flags(
    feed: Feed, df: DataFrame, parents: DataFrame | None, like: DataFrame | None = None
) -> DataFrame:
    """Add the feed's quality flags. If the feed has a foreign key, ``parents`` must have one row per parent key."""
    columns = df.columns
    if feed.parent:
        key, flag = feed.parent.key, feed.parent.flag
        df = salted_join(
            df, parents.selectExpr(key, f"true AS {flag}"), [key], "left", like=like
        )
    return df.selectExpr(*columns, *_quality_flag_exprs(feed))


def _quality_flag_exprs(feed: Feed) -> list[str]:
    return [f"({rule.condition}) IS TRUE AS {rule.name}" for rule in feed.flags]


def build_silver(
    feed: Feed, raw: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    """Build the feed's silver table from all of its raw rows."""
    records = clean_keyed_rows(feed, raw)
    return with_quality_flags(
        feed, get_latest_records(feed, records), parents, like=records
    )


def deduplicate_and_flag(
    feed: Feed, records: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    """Keep the latest record per key and add quality flags. Intended for jobs that write all columns.

    Scanning the key columns first lets most rows skip both shuffles: only rows with duplicate keys are
    shuffled, and orphan foreign keys are broadcast if they fit within the limit.
    """
    if fits_broadcast(records):
        return with_quality_flags(
            feed, get_latest_records(feed, records), parents, like=records
        )
    with small_splits(records.sparkSession):
        unique_rows, duplicate_candidates = repeat_sieve(records.select(feed.key))(
            records
        )
        return with_quality_flags_low_shuffle(
            feed,
            unique_rows.union(get_latest_records(feed, duplicate_candidates)),
            parents,
            like=records,
        )


def with_quality_flags_low_shuffle(
    feed: Feed, df: DataFrame, parents: DataFrame | None, like: DataFrame
) -> DataFrame:
    """Like ``with_quality_flags``, but avoids shuffling or sorting ``df`` when there are few orphan keys.

    ``like`` must contain every foreign key in ``df``.
    """
    if (
        feed.parent
        and not fits_broadcast(like)
        and not fits_broadcast(parent_keys := parents.select(key := feed.parent.key))
    ):
        with small_splits(like.sparkSession):
            orphan_keys = materialize(
                like.select(key).dropna().distinct().join(parent_keys, key, "anti")
            )
        if estimate_broadcast_bytes(orphan_keys) <= BROADCAST_BYTES.of(df):
            joined = df.join(
                broadcast(orphan_keys.toDF("_unknown")),
                col(key) == col("_unknown"),
                "left",
            )
            flagged = joined.withColumn(
                feed.parent.flag, isnotnull(key) & isnull("_unknown")
            )
            return flagged.selectExpr(*df.columns, *_quality_flag_exprs(feed))
    return with_quality_flags(feed, df, parents, like=like)


def write_silver(
    lake: Lakehouse, feed: Feed, raw: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    """Overwrite the feed's silver table and its quarantine table of rows with no primary key."""
    silver_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.overwrite(
            feed.silver_table,
            deduplicate_and_flag(feed, clean_keyed_rows(feed, raw), parents),
        ),
        lambda: lake.overwrite(feed.keyless_table, filter_keyless_rows(feed, raw)),
    )
    return silver_df


def upsert_silver(
    lake: Lakehouse,
    feed: Feed,
    batch: str,
    raw: DataFrame,
    parents: DataFrame | None = None,
    new_parents: DataFrame | None = None,
) -> MergeResult:
    """Upsert a batch of raw rows into the feed's silver table without reading earlier raw data.

    Existing orphans with a late-arriving parent in ``new_parents`` are revalidated and their flag is updated.
    The final table is the same regardless of batch boundaries or arrival order.
    """
    table = feed.silver_table

    def merge() -> MergeResult:
        records = clean_keyed_rows(feed, raw)
        keys = ids(feed, raw)
        if new_parents is not None and lake.exists(table, before=batch):
            orphans = (
                lake.read(table, before=batch)
                .filter(f"NOT {feed.parent.flag}")
                .selectExpr(*records.columns)
            )
            resolved_orphans = materialize(
                build_key_filter(new_parents, [feed.parent.key])(orphans)
            )
            records = records.union(resolved_orphans)
            keys = keys.union(resolved_orphans.select(feed.key))
        updates = deduplicate_and_flag(feed, records, parents)
        update_condition = is_newer(feed, *[rule.name for rule in feed.flags])
        return lake.merge(table, batch, updates, when=update_condition, keys=keys)

    result, _ = run_concurrently(
        lake.spark,
        merge,
        lambda: lake.append(feed.keyless_table, batch, filter_keyless_rows(feed, raw)),
    )
    return result
