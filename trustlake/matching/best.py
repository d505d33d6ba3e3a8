"""Find the matching customers for each contact.

A match requires a shared email or date of birth, so this module does not need the much larger audit log.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from trustlake.functions.reuse import built_once
from trustlake.functions.similarity import is_similar, name_similarity
from trustlake.matching.blocking import BLOCK_COLUMNS, explode_blocking_keys, shares
from trustlake.matching.persons import split_by_source
from trustlake.matching.scoring import (
    DOB_MATCH,
    DEFAULT_MATCH_RULES,
    MatchRules,
    score_pairs,
)
from trustlake.operators.blocks import block_join, pruned_block_join
from trustlake.operators.fuzzy import nearest_neighbor_join, similarity_join
from trustlake.operators.groups import top_n_per_group
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize


@built_once
def preference() -> tuple[Column, ...]:
    """Return the sort order for ranking matches: highest name similarity, then email matches, then lowest customer ID."""
    return desc("name_sim"), col("match_decision") == DOB_MATCH, col("crm_id")


def match_by_email(persons: DataFrame, *extra_cols: str) -> DataFrame:
    """Return customer-contact pairs with the same email."""
    return block_join(
        *split_by_source(persons, *extra_cols, on=["email"]), ["email"]
    ).drop("email")


def match_by_dob_and_name(
    persons: DataFrame, *extra_cols: str, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return pairs with the same date of birth and similar names, excluding email matches."""
    pairs = similarity_join(
        *split_by_source(persons, *extra_cols, on=["dob"]),
        "crm_name",
        "case_name",
        rules.with_dob,
        ["dob"]
    )
    return pairs.filter(~shares("email")).drop("dob")


def find_all_matches(
    persons: DataFrame, *extra_cols: str, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Find and score all pairs that match under the given rules."""
    return score_pairs(
        match_by_email(persons, *extra_cols).unionByName(
            match_by_dob_and_name(persons, *extra_cols, rules=rules)
        ),
        rules,
    )


def find_best_matches(
    persons: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES, count: int = 1
) -> DataFrame:
    """Return the top ``count`` scored matches per contact, with a 1-based rank in ``position``."""
    sides = split_by_source(
        explode_blocking_keys(persons, ("email", "dob")), on=BLOCK_COLUMNS
    )
    pairs = pruned_block_join(
        *sides, BLOCK_COLUMNS, partial(_prune_hot_block_pairs, rules=rules, count=count)
    )
    is_dob_match = ~shares("email") & is_similar(
        "crm_name", "case_name", rules.with_dob
    )
    matches = score_pairs(
        pairs.filter((col("kind") == "email") | is_dob_match).drop(*BLOCK_COLUMNS),
        rules,
    )
    return top_n_per_group(matches, ["case_id"], preference(), count)


def _prune_hot_block_pairs(
    customers: DataFrame, contacts: DataFrame, rules: MatchRules, count: int
) -> DataFrame:
    """Return the pairs in hot blocks (e.g. a placeholder date of birth or email) that could rank in the top ``count``.

    Top matches are computed once per distinct name using a similarity join. Only names with too few results
    fall back to a nearest-neighbor search of their entire email block, where pairs match regardless of name.
    """
    lookup_cols = [*BLOCK_COLUMNS, "case_name"]
    customers = materialize(
        top_n_per_group(
            customers, [*BLOCK_COLUMNS, "crm_name"], ["crm_id"], count
        ).drop("position")
    )
    contact_names = materialize(contacts.select(*lookup_cols).distinct())

    def select_top_matches(pairs: DataFrame) -> DataFrame:
        return top_n_per_group(
            pairs,
            lookup_cols,
            [name_similarity("crm_name", "case_name").desc(), "crm_id"],
            count,
        )

    similar_matches = materialize(
        select_top_matches(
            similarity_join(
                customers,
                contact_names,
                "crm_name",
                "case_name",
                rules.with_dob,
                BLOCK_COLUMNS,
            )
        )
    )
    is_email_block = col("kind") == "email"
    fallback_names = contact_names.filter(is_email_block).join(
        similar_matches.filter(col("position") == count), lookup_cols, "anti"
    )
    fallback_matches = select_top_matches(
        nearest_neighbor_join(
            customers.filter(is_email_block),
            fallback_names,
            "crm_name",
            "case_name",
            BLOCK_COLUMNS,
            count,
        )
    )
    top_matches = similar_matches.join(fallback_names, lookup_cols, "anti").unionByName(
        fallback_matches
    )

    # Wrap the name in a struct to make the join key null-safe.
    contacts, top_matches = (
        df.withColumn("name", struct("case_name")) for df in (contacts, top_matches)
    )
    return salted_join(
        contacts, top_matches.drop("case_name", "position"), [*BLOCK_COLUMNS, "name"]
    ).drop("name")
