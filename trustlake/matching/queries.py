"""Queries that build person tables, candidate pairs and match decisions from a directory of raw exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trustlake import tables
from trustlake.exports import Exports
from trustlake.matching import blocking, variants
from trustlake.matching.best import find_best_matches
from trustlake.matching.persons import PAIR_ID_COLUMNS
from trustlake.matching.scoring import (
    JARO_WINKLER,
    DEFAULT_MATCH_RULES,
    MatchRules,
    build_audit_log,
    build_compact_audit_log,
    score_pairs,
)
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize


def person_source(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write customers and contacts to one table, with names normalized for case, punctuation and word order."""
    return Lakehouse(spark, target).overwrite(
        tables.PERSON_SOURCE, Exports(spark, data_dir).person_rows()
    )


def three_source_persons(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the person table including portal members, with a record key that is unique across source systems."""
    return Lakehouse(spark, target).overwrite(
        tables.ALL_PERSONS, Exports(spark, data_dir).all_person_rows()
    )


def blocking_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each record's blocking keys: email, date of birth and phonetic name codes."""
    keys = blocking.build_key_table(Exports(spark, data_dir).person_rows())
    return Lakehouse(spark, target).overwrite(tables.BLOCKING_KEYS, keys)


def block_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comparisons per blocking key to identify placeholder values and common names before matching runs."""
    return blocking.build_block_report(Exports(spark, data_dir).person_rows())


def candidate_pairs_capped(
    spark: SparkSession, data_dir: str, target: str | None = None, most_pairs: int = 50
) -> DataFrame:
    """Return candidate pairs with shared-key flags, skipping any block with more than ``most_pairs`` pairs.

    The skipped keys are written to a table with their block sizes. This is the only job that skips keys.
    """
    persons = Exports(spark, data_dir).persons
    blocks = materialize(blocking.count_pairs_per_block(persons))
    is_oversized = col("pair_count") > most_pairs
    Lakehouse(spark, target).overwrite(tables.SKIPPED_KEYS, blocks.filter(is_oversized))
    return blocking.generate_pairs_in_blocks(persons, blocks.filter(~is_oversized))


def scored_pairs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: MatchRules = DEFAULT_MATCH_RULES,
) -> DataFrame:
    """Write the audit log: every candidate pair with its name similarity and match decision.

    Use ``scoring.sort_audit_log`` to order it by contact and descending name similarity.
    """
    audit_log = build_compact_audit_log(Exports(spark, data_dir).persons, rules)
    return Lakehouse(spark, target).overwrite(tables.SCORED_PAIRS, audit_log)


def scored_pairs_compound(
    spark: SparkSession,
    data_dir: str,
    combinations: Sequence[Sequence[str]] = blocking.COMPOUND_KEYS,
) -> DataFrame:
    """Score candidates from stricter blocking, which requires a shared key of every kind in one of the ``combinations``."""
    return variants.score_compound_candidates(
        Exports(spark, data_dir).person_rows(), combinations
    )


def contact_best_match(
    spark: SparkSession, data_dir: str, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return the best customer match for each matched contact, which determines the contact's entity."""
    return find_best_matches(Exports(spark, data_dir).persons, rules).select(
        *PAIR_ID_COLUMNS, "name_sim", "match_decision"
    )


def jaro_winkler_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Jaro-Winkler and edit-distance similarities for every candidate pair."""
    audit_log = build_audit_log(Exports(spark, data_dir).persons, also=[JARO_WINKLER])
    return audit_log.select(*PAIR_ID_COLUMNS, "name_sim", "jaro_winkler")


def nickname_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches that the standard rules miss because one source uses a nickname."""
    exports = Exports(spark, data_dir)
    return variants.match_by_nickname(exports.persons, exports.table("nicknames"))


def phone_address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-contact pairs with similar names and a shared phone number or address."""
    exports = Exports(spark, data_dir)
    return variants.match_by_phone_or_address(
        exports.person_rows(), exports.table("person_details")
    )


def word_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score names in token-sorted and original order to expose false negatives and false positives caused by sorting."""
    return variants.score_both_word_orders(Exports(spark, data_dir).persons)


def accent_folded_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on Unicode-normalized names, which handle accented letters, hyphenated parts and non-Latin scripts."""
    return variants.match_with_accent_folding(Exports(spark, data_dir).person_rows())


def approx_name_matches(
    spark: SparkSession, data_dir: str, minimum: float = DEFAULT_MATCH_RULES.name_only
) -> DataFrame:
    """Return every customer-contact pair with name similarity of at least ``minimum``, without phonetic blocking."""
    return score_pairs(
        variants.match_by_similar_name(Exports(spark, data_dir).persons, minimum)
    ).select(*PAIR_ID_COLUMNS, "name_sim")
