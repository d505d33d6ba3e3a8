"""Generate candidate pairs by blocking on email, date of birth and phonetic name codes."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from trustlake.functions.names import sound_codes
from trustlake.functions.reuse import built_once
from trustlake.matching.persons import (
    COMPARISON_COLUMNS,
    PAIR_ID_COLUMNS,
    RECORD_ID_COLUMNS,
    split_by_source,
)
from trustlake.operators.blocks import block_join, compute_block_sizes
from trustlake.operators.joins import salted_join
from trustlake.operators.overlaps import overlap_join
from trustlake.sources.scratch import materialize

KEY_KINDS = ("email", "dob", "sound")
BLOCK_COLUMNS = ["kind", "block_key"]
KEY_COLUMNS = ["crm_keys", "case_keys"]

# Stricter blocking for large sources: require a shared email or two independent blocking keys.
COMPOUND_KEYS = (("email",), ("dob", "sound"), ("sound", "sound"))


@built_once
def key_values(kind: str) -> Column:
    """Return a record's distinct blocking keys: phonetic codes for ``sound``, otherwise the value of the named column."""
    if kind == "sound":
        return sound_codes("name_std")
    return when(isnotnull(kind), array(col(kind).cast("string"))).otherwise(array())


@built_once
def tagged_keys(kinds: Sequence[str] = KEY_KINDS) -> Column:
    """Return a record's blocking keys as ``kind:value`` to prevent collisions between kinds."""

    def prefix_keys(kind: str) -> Column:
        return transform(key_values(kind), lambda value: concat(lit(f"{kind}:"), value))

    return concat(*map(prefix_keys, kinds))


def explode_blocking_keys(
    persons: DataFrame, kinds: Sequence[str] = KEY_KINDS
) -> DataFrame:
    """Explode each record into one row per blocking key, adding ``kind`` and ``block_key``."""
    return persons.select("*", _explode_keys_expr(tuple(kinds)))


@built_once
def _explode_keys_expr(kinds: Sequence[str]) -> Column:
    def build_key_structs(kind: str) -> Column:
        return transform(
            key_values(kind),
            lambda key: struct(lit(kind).alias("kind"), key.alias("block_key")),
        )

    return inline(concat(*map(build_key_structs, kinds)))


def build_key_table(persons: DataFrame) -> DataFrame:
    return explode_blocking_keys(persons).select(*RECORD_ID_COLUMNS, *BLOCK_COLUMNS)


@built_once
def shares(kind: str) -> Column:
    """Check whether the records in a pair share a blocking key of the given kind. The result is never null."""
    if kind == "sound":
        return arrays_overlap(sound_codes("crm_name"), sound_codes("case_name"))
    return coalesce(col(f"crm_{kind}") == col(f"case_{kind}"), lit(False))


@built_once
def is_candidate() -> Column:
    """Check whether an arbitrary pair shares a blocking key and would therefore appear in the audit log."""
    return shares("email") | shares("dob") | shares("sound")


def generate_candidate_pairs(
    persons: DataFrame, *extra_cols: str, kinds: Sequence[str] = KEY_KINDS
) -> DataFrame:
    """Return the distinct customer-contact pairs that share a key of any of the ``kinds``, with no block size limit."""
    return overlap_join(
        *prepare_keyed_sides(persons, persons, *extra_cols, kinds=kinds), *KEY_COLUMNS
    )


def prepare_keyed_sides(
    customers: DataFrame,
    contacts: DataFrame,
    *extra_cols: str,
    kinds: Sequence[str] = KEY_KINDS,
) -> tuple[DataFrame, DataFrame]:
    """Return one person table's customers and another's contacts in ``split_by_source`` format, with ``KEY_COLUMNS``."""
    left, right = (
        split_by_source(df.withColumn("keys", tagged_keys(kinds)), "keys", *extra_cols)
        for df in (customers, contacts)
    )
    return left[0], right[1]


def count_pairs_per_block(persons: DataFrame) -> DataFrame:
    """Count the records on each side and the resulting pairs per block, omitting blocks with no pairs."""
    sizes = compute_block_sizes(
        *split_by_source(explode_blocking_keys(persons), on=BLOCK_COLUMNS),
        BLOCK_COLUMNS,
    ).toDF(*BLOCK_COLUMNS, "crm_records", "case_records")
    return sizes.withColumn(
        "pair_count", col("crm_records") * col("case_records")
    ).filter("pair_count > 0")


def build_block_report(persons: DataFrame) -> DataFrame:
    """Return ``count_pairs_per_block`` with each block's share of all comparisons."""
    blocks = materialize(count_pairs_per_block(persons))
    total_pairs = blocks.agg(
        F.sum(col("pair_count").cast("decimal(28,0)")).cast("double")
    ).scalar()
    return blocks.withColumn("pair_share", col("pair_count") / total_pairs)


def generate_pairs_in_blocks(persons: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the pairs in the given blocks, flagging the kinds of key they share within those blocks."""
    keyed_persons = materialize(
        salted_join(explode_blocking_keys(persons), blocks, BLOCK_COLUMNS, "semi")
    )
    shared_key_flags = [
        bool_or(col("kind") == kind).alias(f"by_{kind}") for kind in KEY_KINDS
    ]
    return (
        block_join(*split_by_source(keyed_persons, on=BLOCK_COLUMNS), BLOCK_COLUMNS)
        .groupBy(*PAIR_ID_COLUMNS)
        .agg(*shared_key_flags)
    )


def generate_compound_candidates(
    persons: DataFrame, combinations: Sequence[Sequence[str]] = COMPOUND_KEYS
) -> DataFrame:
    """Return deduplicated pairs that share a distinct key for every entry in at least one of the ``combinations``."""
    compound_keys = concat(*[_build_compound_keys(kinds) for kinds in combinations])
    with_key_arrays = persons.withColumns(
        {
            f"{kind}_keys": tagged_keys((kind,))
            for kinds in combinations
            for kind in kinds
        }
    )
    keyed_persons = materialize(
        with_key_arrays.select(
            *RECORD_ID_COLUMNS, *COMPARISON_COLUMNS, explode(compound_keys).alias("key")
        )
    )
    return (
        block_join(*split_by_source(keyed_persons, on=["key"]), ["key"])
        .drop("key")
        .distinct()
    )


@built_once
def _build_compound_keys(kinds: Sequence[str]) -> Column:
    """Build one string per combination of distinct keys of the given kinds, read from the ``<kind>_keys`` columns."""

    def extend_combinations(
        combinations: Column, keys: Column, ascending: bool
    ) -> Column:
        def extend_prefix(prefix: Column) -> Column:
            next_keys = (
                F.filter(keys, lambda key: key > element_at(prefix, -1))
                if ascending
                else keys
            )
            return transform(next_keys, lambda key: array_append(prefix, key))

        return flatten(transform(combinations, extend_prefix))

    combinations = array(array().cast("array<string>"))
    for kind, count in Counter(kinds).items():
        for i in range(count):
            combinations = extend_combinations(
                combinations, col(f"{kind}_keys"), ascending=i > 0
            )
    return transform(combinations, lambda keys: array_join(keys, " "))
