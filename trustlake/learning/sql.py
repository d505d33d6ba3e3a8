"""DuckDB reference queries for the evaluation metrics and match weights computed from labelled pairs."""

from trustlake.entities.sql import CONNECTED_RECORDS, CROSS_REFERENCE
from trustlake.matching.sql import JOIN_PERSON_RECORDS, with_matching_ctes
from trustlake.sqltext import safe_divide, levenshtein_similarity, upper, to_utc

_AGREEMENTS = "a.email = b.email AS same_email, a.dob = b.dob AS same_dob, a.state = b.state AS same_state"

_LABELLED = f"""
SELECT crm_id, case_id, is_match, labelled_at, {_AGREEMENTS}, {levenshtein_similarity("a.name_std", "b.name_std")} AS name_sim,
       coalesce(match_decision, 'NOT A CANDIDATE') AS match_decision
FROM (SELECT {upper("crm_id")} AS crm_id, {upper("case_id")} AS case_id, is_match,
             {to_utc("labelled_at")} AS labelled_at, label_id
      FROM labelled_pairs WHERE is_match IS NOT NULL)
LEFT JOIN scored USING (crm_id, case_id) {JOIN_PERSON_RECORDS}
QUALIFY row_number() OVER (PARTITION BY crm_id, case_id ORDER BY labelled_at DESC, label_id DESC) = 1
"""

LABELLED_COMPARISONS = with_matching_ctes(_LABELLED)

_CONFUSION = f"""
count(*) FILTER (predicted AND is_match) AS true_pos, count(*) FILTER (predicted AND NOT is_match) AS false_pos,
count(*) FILTER (NOT predicted AND is_match) AS false_neg, count(*) FILTER (NOT predicted AND NOT is_match) AS true_neg,
{safe_divide("true_pos", "true_pos + false_pos")} AS precision, {safe_divide("true_pos", "true_pos + false_neg")} AS recall
"""

THRESHOLD_SWEEP = with_matching_ctes(
    "SELECT *, row_number() OVER (ORDER BY f_half DESC NULLS LAST, threshold_pct DESC) = 1 AS is_best FROM sweep",
    predictions=f"""
    SELECT pct::INT AS threshold_pct, is_match,
           coalesce(same_email OR (same_dob AND round(name_sim * 1000) >= pct * 10), false) AS predicted
    FROM range(0, 101, 5) AS thresholds(pct) LEFT JOIN ({_LABELLED}) ON true
    """,
    sweep=f"""
    SELECT threshold_pct, {_CONFUSION},
           {safe_divide("1.25 * true_pos", "1.25 * true_pos + 0.25 * false_neg + false_pos")} AS f_half
    FROM predictions GROUP BY threshold_pct
    """,
)

BLOCKING_TRADEOFF = with_matching_ctes(
    f"""
    SELECT kind, count(crm_id) AS candidate_pairs, 1 - {safe_divide("candidate_pairs", "all_pairs")} AS reduction,
           true_pairs, count(*) FILTER (is_match) AS found_pairs, {safe_divide("found_pairs", "true_pairs")} AS recall
    FROM unnest(['email', 'dob', 'sound', 'any']) AS kinds(kind)
    LEFT JOIN found USING (kind) LEFT JOIN labelled USING (crm_id, case_id) CROSS JOIN totals
    GROUP BY kind, all_pairs, true_pairs
    """,
    labelled=_LABELLED,
    found="SELECT DISTINCT crm_id, case_id, unnest([kind, 'any']) AS kind FROM shared_keys",
    totals="""
    SELECT count(*) FILTER (source = 'CRM') * count(*) FILTER (source = 'CASE') AS all_pairs,
           (SELECT count(*) FROM labelled WHERE is_match) AS true_pairs
    FROM persons
    """,
)

CLUSTERING_ACCURACY = with_matching_ctes(
    f"""
    SELECT method, {_CONFUSION}
    FROM unnest(['rules', 'anchor', 'connected']) AS methods(method) LEFT JOIN predictions USING (method)
    GROUP BY method
    """,
    labelled=_LABELLED,
    anchored=CROSS_REFERENCE,
    grouped=CONNECTED_RECORDS,
    predictions=f"""
    SELECT 'rules' AS method, is_match, match_decision LIKE 'MATCH%' AS predicted FROM labelled
    UNION ALL
    SELECT 'anchor', is_match, a.entity_id = b.entity_id FROM labelled {JOIN_PERSON_RECORDS.replace("persons", "anchored")}
    UNION ALL
    SELECT 'connected', is_match, a.entity_id = b.entity_id FROM labelled {JOIN_PERSON_RECORDS.replace("persons", "grouped")}
    """,
)

_LEVELS = """
unnest(['email', 'dob', 'state', 'name']) AS feature,
unnest([CASE same WHEN true THEN 'same' WHEN false THEN 'different' END FOR same IN [same_email, same_dob, same_state]]
       || [CASE WHEN name_sim >= 0.85 THEN 'high' WHEN name_sim >= 0.70 THEN 'middle' WHEN name_sim >= 0 THEN 'low' END]
      ) AS level
"""

_WEIGHTS = f"""
SELECT feature, level, matching / sum(matching) OVER (PARTITION BY feature) AS m,
       other / sum(other) OVER (PARTITION BY feature) AS u, log2(m / u) AS weight
FROM (SELECT feature, level, count(*) FILTER (is_match) + 1 AS matching, count(*) FILTER (NOT is_match) + 1 AS other
      FROM (SELECT * FROM unnest(['email', 'dob', 'state']) AS a(feature), unnest(['same', 'different']) AS b(level)
            UNION ALL SELECT 'name', unnest(['high', 'middle', 'low']))
      LEFT JOIN (SELECT is_match, {_LEVELS} FROM ({_LABELLED})) USING (feature, level) GROUP BY ALL)
"""

WEIGHTS_FROM_LABELS = with_matching_ctes(_WEIGHTS)

WEIGHTED_MATCHES = with_matching_ctes(
    """
    SELECT crm_id, case_id, match_weight, match_decision,
           row_number() OVER (PARTITION BY case_id ORDER BY match_weight DESC, name_sim DESC NULLS LAST, crm_id) = 1
           AS is_best
    FROM weighed WHERE match_weight >= 3
    """,
    weighed=f"""
    SELECT crm_id, case_id, name_sim, match_decision, sum(weight ORDER BY feature) AS match_weight
    FROM (SELECT *, {_LEVELS} FROM (SELECT scored.*, {_AGREEMENTS} FROM scored {JOIN_PERSON_RECORDS}))
    JOIN ({_WEIGHTS}) USING (feature, level) GROUP BY ALL
    """,
)
