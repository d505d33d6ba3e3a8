"""Slowly changing dimension (SCD Type 2) history: every row version with its validity period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when


def compute_scd2_changes(
    history_df: DataFrame | None,
    snapshot_df: DataFrame,
    key_col: str,
    effective_at: Column,
) -> DataFrame:
    """Return the history rows to upsert so that ``snapshot_df`` is current from ``effective_at``.

    The merge key is ``(key_col, valid_from)``. Changed or deleted rows have their current version closed, and new
    or changed rows get a new version.
    """
    values = struct(*[name for name in snapshot_df.columns if name != key_col])

    def build_version(valid_from: Column, is_current: bool, content: Column) -> Column:
        valid_to = when(lit(not is_current), effective_at)
        validity_cols = [
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            lit(is_current).alias("is_current"),
        ]
        return struct(*validity_cols, content.alias("content"))

    if history_df is None:
        versions_df = snapshot_df.select(
            key_col, inline(array(build_version(effective_at, True, values)))
        )
    else:
        old, new = col("old"), col("new")
        current_df = history_df.filter("is_current").select(
            key_col, "valid_from", values.alias("old")
        )
        changed_df = current_df.join(
            snapshot_df.select(key_col, values.alias("new")), key_col, "full"
        ).filter(~old.eqNullSafe(new))
        version_pair = array(
            build_version(col("valid_from"), False, old),
            build_version(effective_at, True, new),
        )
        versions_df = changed_df.select(key_col, inline(version_pair)).filter(
            "content IS NOT NULL"
        )
    return versions_df.select(
        key_col, "valid_from", "valid_to", "is_current", "content.*"
    )
