"""Many-to-many substring matching using an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from trustlake.limits import SHUFFLE_PARTITIONS
from trustlake.operators.blocks import block_join
from trustlake.operators.joins import build_key_filter
from trustlake.sources.scratch import materialize

_ANCHOR_WIDTHS = [0, 1, 2, 4, 6, 10, 16, 32]


def containment_join(
    texts_df: DataFrame,
    fragments_df: DataFrame,
    text_col: str,
    fragment_col: str,
    on: Sequence[str],
) -> DataFrame:
    """Join rows with equal ``on`` columns where the text contains the fragment, returning one row per occurrence.

    A fragment's anchor is its longest prefix among a few fixed widths. Each text is exploded into n-grams of
    those widths, so the work is linear in the text length. Anchor matches are then verified against the full
    fragment.
    """
    widths = lit(_ANCHOR_WIDTHS)
    anchor_width = array_max(
        F.filter(widths, lambda width: width <= length(fragment_col))
    )
    anchor_hash = xxhash64(*on, substring(fragment_col, 1, anchor_width))
    anchored_df = materialize(
        fragments_df.dropna(subset=fragment_col).withColumn("_anchor", anchor_hash)
    )

    width, position = col("_width"), col("_place")
    last_position = when(width == 0, 1).otherwise(length(text_col) - width + 1)
    ngrams_df = (
        texts_df.repartition(SHUFFLE_PARTITIONS.of(texts_df), *texts_df.columns)
        .withColumn("_width", explode(widths))
        .filter(width <= length(text_col))
        .withColumn("_place", explode(sequence(lit(1), last_position)))
        .select(
            *texts_df.columns,
            position,
            xxhash64(*on, substring(text_col, position, width)).alias("_anchor")
        )
    )
    candidates_df = materialize(build_key_filter(anchored_df, ["_anchor"])(ngrams_df))
    is_match = substring(text_col, position, length(fragment_col)) == col(fragment_col)
    return (
        block_join(candidates_df, anchored_df, ["_anchor", *on])
        .filter(is_match)
        .drop("_anchor", "_place")
    )
