"""Build the data steward review queue and apply review verdicts to the cross-reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from trustlake.entities.anchors import XREF_COLUMNS, resolve_entities
from trustlake.functions.similarity import is_similar
from trustlake.functions.text import lower_code, upper_code
from trustlake.matching.best import find_all_matches, find_best_matches, preference
from trustlake.matching.blocking import is_candidate
from trustlake.matching.persons import (
    CASE,
    CRM,
    NAME_COLUMNS,
    PAIR_ID_COLUMNS,
    split_by_source,
)
from trustlake.matching.scoring import (
    NEEDS_REVIEW,
    DEFAULT_MATCH_RULES,
    MatchRules,
    score_pairs,
)
from trustlake.operators.blocks import block_join
from trustlake.operators.fuzzy import similarity_join
from trustlake.operators.groups import latest_per_key, top_n_per_group
from trustlake.operators.joins import salted_join
from trustlake.operators.ranking import with_rank
from trustlake.sources.scratch import materialize

MERGE = "merge"
SEPARATE = "separate"
UNSURE = "unsure"
_RECENCY_COLUMNS = ["decided_at", "decision_id"]


def get_latest_verdicts(decisions: DataFrame) -> DataFrame:
    """Return the latest valid ``verdict`` and the ``times_reviewed`` count for each pair."""
    return (
        decisions.withColumns(
            {
                "verdict": lower_code("verdict"),
                **{name: upper_code(name) for name in PAIR_ID_COLUMNS},
            }
        )
        .filter(col("verdict").isin(MERGE, SEPARATE, UNSURE))
        .groupBy(*PAIR_ID_COLUMNS)
        .agg(
            F.max(struct(*_RECENCY_COLUMNS, "verdict")).alias("latest"),
            count("*").alias("times_reviewed"),
        )
        .select(*PAIR_ID_COLUMNS, "latest.*", "times_reviewed")
    )


def filter_known_pairs(
    verdicts: DataFrame, persons: DataFrame, verdict: str
) -> DataFrame:
    """Return the pairs whose current verdict is ``verdict`` and whose customer and contact both exist."""
    customers, contacts = split_by_source(persons)
    pairs = verdicts.filter(col("verdict") == verdict)
    pairs_with_customer = salted_join(pairs, customers, ["crm_id"], "semi")
    return salted_join(pairs_with_customer, contacts, ["case_id"], "semi", like=pairs)


def get_pending_reviews(
    persons: DataFrame, verdicts: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return the name-only pairs that are unreviewed or marked ``unsure``, ranked by descending name similarity.

    Distinct (name, date of birth) values are paired first and then joined back to the records, so duplicates
    that already match on date of birth are filtered out in bulk.
    """
    customers, contacts = split_by_source(persons)
    crm_keys = ["crm_name", "crm_born"]
    case_keys = ["case_name", "case_born"]
    customers = customers.selectExpr("*", "ifnull(string(crm_dob), '') AS crm_born")
    contacts = contacts.selectExpr("*", "ifnull(string(case_dob), '') AS case_born")
    distinct_keys = (
        customers.select(*crm_keys).distinct(),
        contacts.select(*case_keys).distinct(),
    )
    is_dob_match = expr("crm_born = case_born AND crm_born != ''") & is_similar(
        *NAME_COLUMNS, rules.with_dob
    )
    similar_names = materialize(
        similarity_join(*distinct_keys, *NAME_COLUMNS, rules.name_only).filter(
            ~is_dob_match
        )
    )
    pairs = (
        score_pairs(
            block_join(
                block_join(customers, similar_names, crm_keys), contacts, case_keys
            ),
            rules,
        )
        .filter((col("match_decision") == NEEDS_REVIEW) & is_candidate())
        .join(verdicts, PAIR_ID_COLUMNS, "left")
        .filter(isnull("verdict") | (col("verdict") == UNSURE))
        .select(
            *PAIR_ID_COLUMNS,
            "crm_name",
            "case_name",
            "crm_dob",
            "case_dob",
            "name_sim",
            "times_reviewed"
        )
        .fillna(0, "times_reviewed")
    )
    queue = with_rank(
        materialize(pairs),
        "position",
        descending=["name_sim"],
        ascending=["case_id", "crm_id"],
    )
    return queue.select("position", *pairs.columns)


def build_reviewed_xref(
    persons: DataFrame, verdicts: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Build the cross-reference with verdicts overriding the match rules, recording each assignment's ``basis``."""
    manual_matches = latest_per_key(
        filter_known_pairs(verdicts, persons, MERGE), ["case_id"], _RECENCY_COLUMNS
    ).select(*PAIR_ID_COLUMNS)
    rejected_pairs = verdicts.filter(col("verdict") == SEPARATE)
    best_matches = materialize(
        find_best_matches(persons, rules)
        .select(*PAIR_ID_COLUMNS)
        .join(manual_matches, "case_id", "anti")
    )

    # Compute alternative matches only for the few contacts whose best match was rejected.
    rematch_ids = best_matches.join(rejected_pairs, PAIR_ID_COLUMNS, "semi").selectExpr(
        "case_id AS source_id"
    )
    rematch_contacts = persons.filter(CASE.owns_record).join(
        rematch_ids, "source_id", "semi"
    )
    candidates = find_all_matches(
        persons.filter(CRM.owns_record).unionByName(materialize(rematch_contacts)),
        rules=rules,
    )
    next_best = top_n_per_group(
        candidates.join(rejected_pairs, PAIR_ID_COLUMNS, "anti"),
        ["case_id"],
        preference(),
        1,
    )
    rule_matches = best_matches.join(
        rejected_pairs, PAIR_ID_COLUMNS, "anti"
    ).unionByName(next_best.select(*PAIR_ID_COLUMNS))

    final_matches = manual_matches.withColumn("basis", lit("reviewer")).unionByName(
        rule_matches.withColumn("basis", lit("rule"))
    )
    default_basis = when(CRM.owns_record, "anchor").otherwise("alone")
    return resolve_entities(persons, final_matches, "basis").select(
        *XREF_COLUMNS, coalesce("basis", default_basis).alias("basis")
    )
