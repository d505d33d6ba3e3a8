"""Alternative matching strategies, reported alongside the results of the standard rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bool_or,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    posexplode,
    size,
)

from trustlake.functions.names import (
    normalize_unicode_name,
    sorted_words,
    sound_codes,
    standard_name,
    words,
    written_name,
)
from trustlake.functions.similarity import is_similar, name_similarity
from trustlake.functions.text import address_key, phone_key, upper_code
from trustlake.matching.best import find_all_matches, match_by_email
from trustlake.matching.blocking import (
    COMPOUND_KEYS,
    generate_compound_candidates,
    is_candidate,
    shares,
)
from trustlake.matching.persons import (
    CASE,
    CRM,
    COMPARISON_COLUMNS,
    PAIR_ID_COLUMNS,
    RECORD_ID_COLUMNS,
    split_by_source,
)
from trustlake.matching.scoring import (
    DEFAULT_MATCH_RULES,
    MatchRules,
    is_merge,
    score_pairs,
)
from trustlake.operators.blocks import block_join
from trustlake.operators.fuzzy import similarity_join
from trustlake.operators.groups import union_all
from trustlake.operators.joins import salted_join
from trustlake.session import run_concurrently
from trustlake.sources.scratch import materialize


def score_compound_candidates(
    persons: DataFrame,
    combinations: Sequence[Sequence[str]] = COMPOUND_KEYS,
    rules: MatchRules = DEFAULT_MATCH_RULES,
) -> DataFrame:
    """Score compound-key candidates and count the date-of-birth and phonetic keys each pair shares."""
    shared_phonetic_count = size(
        array_intersect(sound_codes("crm_name"), sound_codes("case_name"))
    )
    shared_key_count = (shared_phonetic_count + shares("dob").cast("int")).alias(
        "shared_clues"
    )
    return score_pairs(
        generate_compound_candidates(persons, combinations), rules
    ).select(*PAIR_ID_COLUMNS, shared_key_count, "name_sim", "match_decision")


def match_by_similar_name(persons: DataFrame, minimum: float) -> DataFrame:
    """Return all customer-contact pairs with name similarity of at least ``minimum``, regardless of blocking keys."""
    return similarity_join(*split_by_source(persons), "crm_name", "case_name", minimum)


def match_by_nickname(
    persons: DataFrame, nicknames: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return pairs with the same date of birth that match only after a nickname on either side is mapped to a given name."""
    variants = materialize(
        _expand_name_variants(
            persons.select("source", "dob", "name_std").dropna().distinct(), nicknames
        )
    )
    customer_variants = variants.filter(CRM.owns_record).selectExpr(
        "dob", "name_std AS crm_name", "variant AS crm_variant"
    )
    contact_variants = variants.filter(CASE.owns_record).selectExpr(
        "dob", "name_std AS case_name", "variant AS case_variant"
    )
    matched_names = materialize(
        similarity_join(
            customer_variants,
            contact_variants,
            "crm_variant",
            "case_variant",
            rules.with_dob,
            ["dob"],
        )
        .filter(~is_similar("crm_name", "case_name", rules.with_dob))
        .groupBy("dob", "crm_name", "case_name")
        .agg(
            F.max(name_similarity("crm_variant", "case_variant")).alias("nickname_sim")
        )
    )
    customers, contacts = split_by_source(persons, on=["dob"])
    pairs = block_join(
        block_join(customers, matched_names, ["dob", "crm_name"]),
        contacts,
        ["dob", "case_name"],
    )
    return (
        score_pairs(pairs, rules)
        .filter(~is_merge())
        .select(*PAIR_ID_COLUMNS, "crm_name", "case_name", "name_sim", "nickname_sim")
    )


def _expand_name_variants(names: DataFrame, nicknames: DataFrame) -> DataFrame:
    """Expand each name into ``variant`` rows: the original plus one per single-word nickname substitution."""
    single_word_pattern = "^[A-Z]+$"
    nickname_lookup = (
        nicknames.select(
            standard_name("nickname").alias("word"),
            standard_name("given_name").alias("given"),
        )
        .filter(
            col("word").rlike(single_word_pattern)
            & col("given").rlike(single_word_pattern)
        )
        .distinct()
    )
    other_words = F.filter(words("name_std"), lambda _, index: index != col("place"))
    substituted_names = (
        names.select("*", posexplode(words("name_std")).alias("place", "word"))
        .join(nickname_lookup, "word")
        .select(
            *names.columns,
            sorted_words(array_append(other_words, col("given"))).alias("variant"),
        )
    )
    return substituted_names.union(names.select("*", "name_std"))


def match_by_phone_or_address(
    persons: DataFrame, details: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return pairs that have ever shared a phone number or address, requiring similar names to exclude housemates."""
    join_keys = ["kind", "key"]
    keys_by_kind = create_map(
        lit("phone"), phone_key("phone"), lit("address"), address_key("address")
    )
    detail_keys = details.select(
        *[upper_code(name).alias(name) for name in RECORD_ID_COLUMNS],
        explode(keys_by_kind).alias(*join_keys),
    )
    keyed_persons = materialize(
        salted_join(
            detail_keys.dropna().distinct(),
            persons.select(*RECORD_ID_COLUMNS, *COMPARISON_COLUMNS),
            RECORD_ID_COLUMNS,
        )
    )
    pairs = score_pairs(
        similarity_join(
            *split_by_source(keyed_persons, on=join_keys),
            "crm_name",
            "case_name",
            rules.with_dob,
            join_keys,
        ),
        rules,
    )
    return pairs.groupBy(*PAIR_ID_COLUMNS).agg(
        *[
            bool_or(col("kind") == kind).alias(f"same_{kind}")
            for kind in ("phone", "address")
        ],
        F.max("name_sim").alias("name_sim"),
        bool_or(is_merge()).alias("already_matched"),
    )


def score_both_word_orders(
    persons: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return candidates that match or need review on the higher of their token-sorted and original-order name scores."""
    persons = persons.withColumn("written", written_name("raw_name"))
    name_forms = posexplode(array("name_std", "written")).alias("form", "spelling")
    exploded_persons = materialize(
        persons.select(*RECORD_ID_COLUMNS, *COMPARISON_COLUMNS, "written", name_forms)
    )
    sorted_sim = name_similarity("crm_name", "case_name")
    written_sim = name_similarity("crm_written", "case_written")

    def find_similar_pairs(threshold: float, join_keys: list[str]) -> DataFrame:
        sides = split_by_source(exploded_persons, "written", "spelling", on=join_keys)
        pairs = similarity_join(
            *sides,
            "crm_spelling",
            "case_spelling",
            threshold,
            join_keys,
            few_blocks=join_keys == ["form"],
        )
        is_first_matching_form = (col("form") == 0) | ~is_similar(
            "crm_name", "case_name", threshold
        )
        return pairs.filter(is_first_matching_form & ~shares("email")).drop(
            *join_keys, "crm_spelling", "case_spelling"
        )

    is_dob_match = shares("dob") & (greatest(sorted_sim, written_sim) >= rules.with_dob)
    pair_dfs = run_concurrently(
        persons.sparkSession,
        lambda: match_by_email(persons, "written"),
        lambda: find_similar_pairs(rules.with_dob, ["form", "dob"]),
        lambda: find_similar_pairs(rules.name_only, ["form"]).filter(
            ~is_dob_match & is_candidate()
        ),
    )
    pairs = union_all(pair_dfs).withColumns(
        {"sorted_sim": sorted_sim, "written_sim": written_sim}
    )
    differs_only_in_order = (col("crm_name") == col("case_name")) & (
        col("crm_written") != col("case_written")
    )
    return pairs.withColumn("better_sim", greatest("sorted_sim", "written_sim")).select(
        *PAIR_ID_COLUMNS,
        "sorted_sim",
        "written_sim",
        rules.decide("sorted_sim").alias("old_decision"),
        rules.decide("better_sim").alias("new_decision"),
        coalesce(differs_only_in_order, lit(False)).alias("order_only"),
    )


def match_with_accent_folding(
    persons: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Apply the match rules to accent-folded names. ``is_new`` flags matches missed with standard name normalization."""
    folded_persons = materialize(
        persons.withColumns(
            {"plain": col("name_std"), "name_std": normalize_unicode_name("raw_name")}
        )
    )
    return (
        find_all_matches(folded_persons, "plain", rules=rules)
        .withColumn("plain_sim", name_similarity("crm_plain", "case_plain"))
        .withColumn("match_decision", rules.decide("plain_sim"))
        .select(
            *PAIR_ID_COLUMNS,
            "crm_name",
            "case_name",
            col("name_sim").alias("folded_sim"),
            (~is_merge()).alias("is_new"),
        )
    )
