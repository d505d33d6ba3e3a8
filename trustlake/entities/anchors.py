"""Two-source entity resolution: each customer anchors an entity, and each contact joins one or forms a singleton."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from trustlake.functions.text import upper_code
from trustlake.matching.best import find_best_matches, match_by_dob_and_name, preference
from trustlake.matching.persons import CASE, CRM, RECORD_ID_COLUMNS
from trustlake.matching.scoring import (
    EMAIL_MATCH,
    DEFAULT_MATCH_RULES,
    MatchRules,
    score_pairs,
)
from trustlake.matching.summaries import customers_alike, net_customers
from trustlake.operators.groups import top_n_per_group
from trustlake.operators.joins import salted_join
from trustlake.session import run_concurrently
from trustlake.sources.scratch import materialize

XREF_COLUMNS = ["entity_id", *RECORD_ID_COLUMNS]


def entity_id(anchor_id: Column | str) -> Column:
    return concat(lit("E-"), anchor_id)


def resolve_entities(
    persons: DataFrame, matches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Assign an ``entity_id`` to every person record, given at most one pair per contact in ``matches``.

    Contacts also get the pair's ``crm_id`` and ``extra_cols``. If an unmatched contact's ID collides with a
    customer ID, it is prefixed in the entity ID so that a collision alone never merges two people.
    """
    # A literal source lets Spark prune the matching branch when a query selects only customers.
    customers, contacts = (
        persons.filter(s.owns_record).withColumn("source", lit(s.tag))
        for s in (CRM, CASE)
    )
    pairs = matches.selectExpr("case_id AS source_id", "crm_id", *extra_cols)
    collision_prefixes = customers.selectExpr("source_id", "'case-' AS mark")
    contacts = contacts.join(pairs, "source_id", "left").join(
        collision_prefixes, "source_id", "left"
    )
    anchor_id = expr("ifnull(crm_id, concat_ws('', mark, source_id))")
    records = contacts.unionByName(customers, allowMissingColumns=True).withColumn(
        "entity_id", entity_id(anchor_id)
    )
    return records.selectExpr("entity_id", *persons.columns, "crm_id", *extra_cols)


def lookup_entity_ids(df: DataFrame, xref: DataFrame) -> DataFrame:
    """Normalize ``source`` and ``source_id`` and add the corresponding ``entity_id``, or null if none is found."""
    normalized_df = df.withColumns(
        {name: upper_code(name) for name in RECORD_ID_COLUMNS}
    )
    return salted_join(
        normalized_df, xref.select(*XREF_COLUMNS), RECORD_ID_COLUMNS, "left"
    ).select(*df.columns, "entity_id")


def guard_shared_emails(
    persons: DataFrame, minimum: float, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return each contact's entity ID with and without a ``minimum`` name similarity for email matches."""
    baseline_matches, negated_similar_counts = run_concurrently(
        persons.sparkSession,
        lambda: materialize(find_best_matches(persons, rules)),
        lambda: customers_alike(persons, {("email",): -1}, minimum),
    )
    is_rejected = (col("match_decision") == EMAIL_MATCH) & ~coalesce(
        col("name_sim") >= minimum, lit(False)
    )
    guarded_matches = baseline_matches.filter(~is_rejected)
    # A contact's other matches score no higher than its best. If the best is rejected, a fallback can only
    # qualify when the date-of-birth rule's threshold is below ``minimum``.
    if minimum > rules.with_dob:
        fallback_pairs = match_by_dob_and_name(persons, rules=rules).join(
            baseline_matches.filter(is_rejected), "case_id", "semi"
        )
        guarded_matches = guarded_matches.unionByName(
            top_n_per_group(
                score_pairs(fallback_pairs, rules), ["case_id"], preference(), 1
            )
        )

    def resolve_contacts(matches: DataFrame, output_col: str) -> DataFrame:
        return (
            resolve_entities(persons, matches)
            .filter(CASE.owns_record)
            .select("source_id", "entity_id")
            .toDF("case_id", output_col)
        )

    rejected_counts = net_customers(
        "refused_pairs",
        customers_alike(persons, {("email",): 1}),
        negated_similar_counts,
    )
    assignments = resolve_contacts(guarded_matches, "entity_id").join(
        resolve_contacts(baseline_matches, "plain_entity_id"), "case_id"
    )
    return assignments.join(rejected_counts, "case_id", "left").fillna(0)
