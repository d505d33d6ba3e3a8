"""DuckDB SQL definitions of the cross-references and golden records."""

from trustlake.matching.sql import (
    MATCH_RANK,
    THREE_SOURCE_PERSONS,
    JOIN_PERSON_RECORDS,
    with_matching_ctes,
)
from trustlake.sqltext import (
    as_of_day,
    initcap,
    is_email,
    lower,
    levenshtein_similarity,
    upper,
    with_ctes,
)


def _resolve_entities_sql(matches_sql: str) -> str:
    return f"""
    SELECT 'E-' || CASE WHEN crm_id IS NOT NULL THEN crm_id
                        WHEN source = 'CASE' AND source_id IN (SELECT source_id FROM persons WHERE source = 'CRM')
                        THEN 'case-' || source_id ELSE source_id END AS entity_id, *
    FROM persons LEFT JOIN (SELECT 'CASE' AS source, case_id AS source_id, * FROM ({matches_sql})) USING (source, source_id)
    """


_RESOLVED_BY_BEST_MATCH = _resolve_entities_sql("SELECT * FROM matches WHERE place = 1")

RESOLVED_RECORDS = with_matching_ctes(_RESOLVED_BY_BEST_MATCH)
CROSS_REFERENCE = f"SELECT entity_id, source, source_id FROM ({RESOLVED_RECORDS})"

GOLDEN_RECORDS = f"""
SELECT *, coalesce(crm_name, case_name) AS display_name
FROM (SELECT entity_id, max(name) FILTER (source = 'CRM') AS crm_name, max(name) FILTER (source = 'CASE') AS case_name,
             max(dob) AS dob, list_sort(list_distinct(list(email))) AS emails,
             list_sort(list_distinct(list(state))) AS states,
             list(struct_pack(source, id := source_id) ORDER BY source, source_id) AS source_records,
             count(*) AS record_count
      FROM (SELECT *, {initcap("raw_name")} AS name FROM ({RESOLVED_RECORDS})) GROUP BY entity_id)
"""

ENTITY_ID_LOOKUP = f"""
SELECT detail_id, source, source_id, entity_id
FROM (SELECT detail_id, {upper("source")} AS source, {upper("source_id")} AS source_id FROM person_details)
LEFT JOIN ({CROSS_REFERENCE}) USING (source, source_id)
"""

_IS_REJECTED_EMAIL_MATCH = (
    "match_decision = 'MATCH: exact email' AND NOT coalesce(name_sim >= 0.50, false)"
)

GUARDED_CONTACTS = with_matching_ctes(
    f"""
    SELECT source_id AS case_id, guarded.entity_id, plain.entity_id AS plain_entity_id,
           (SELECT count(*) FROM matches WHERE matches.case_id = plain.source_id AND {_IS_REJECTED_EMAIL_MATCH}) AS refused_pairs
    FROM plain JOIN guarded USING (source, source_id) WHERE source = 'CASE'
    """,
    plain=_RESOLVED_BY_BEST_MATCH,
    guarded=_resolve_entities_sql(
        f"SELECT * FROM matches WHERE NOT ({_IS_REJECTED_EMAIL_MATCH}) QUALIFY {MATCH_RANK} = 1"
    ),
)

LATEST_VERDICTS = f"""
SELECT *, count(*) OVER (PARTITION BY crm_id, case_id) AS times_reviewed
FROM (SELECT {upper("crm_id")} AS crm_id, {upper("case_id")} AS case_id, {lower("verdict")} AS verdict,
             epoch_us(decided_at) AS decided, decision_id
      FROM review_decisions)
WHERE verdict IN ('merge', 'separate', 'unsure')
QUALIFY row_number() OVER (PARTITION BY crm_id, case_id ORDER BY decided DESC, decision_id DESC) = 1
"""

PENDING_REVIEWS = with_matching_ctes(f"""
SELECT row_number() OVER (ORDER BY name_sim DESC, case_id, crm_id) AS position, crm_id, case_id,
       crm_name, case_name, crm_dob, case_dob, name_sim, coalesce(times_reviewed, 0) AS times_reviewed
FROM scored LEFT JOIN ({LATEST_VERDICTS}) USING (crm_id, case_id)
WHERE match_decision = 'REVIEW: name only' AND coalesce(verdict, 'unsure') = 'unsure'
""")

REVIEWED_CROSS_REFERENCE = with_matching_ctes(
    f"""
    SELECT entity_id, source, source_id, coalesce(basis, if(source = 'CRM', 'anchor', 'alone')) AS basis
    FROM ({_resolve_entities_sql("SELECT * FROM by_verdict UNION ALL SELECT * FROM by_rule ANTI JOIN by_verdict USING (case_id)")})
    """,
    verdicts=LATEST_VERDICTS,
    by_verdict=f"""
    SELECT crm_id, case_id, 'reviewer' AS basis FROM verdicts {JOIN_PERSON_RECORDS} WHERE verdict = 'merge'
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY decided DESC, decision_id DESC) = 1
    """,
    by_rule=f"""
    SELECT crm_id, case_id, 'rule' AS basis FROM matches LEFT JOIN verdicts USING (crm_id, case_id)
    WHERE verdict IS DISTINCT FROM 'separate' QUALIFY {MATCH_RANK} = 1
    """,
)

_LINKS = f"""
SELECT left_key, right_key, {levenshtein_similarity("a.name_std", "b.name_std")} AS name_sim,
       CASE WHEN a.email = b.email AND {is_email("a.email")} THEN 'MATCH: exact email'
            WHEN a.dob = b.dob AND name_sim >= 0.70 THEN 'MATCH: dob + fuzzy name' END AS match_decision
FROM (SELECT a.record_key AS left_key, b.record_key AS right_key FROM records AS a JOIN records AS b USING (email)
      UNION SELECT a.record_key, b.record_key FROM records AS a JOIN records AS b USING (dob))
JOIN records AS a ON a.record_key = left_key JOIN records AS b ON b.record_key = right_key
WHERE left_key < right_key AND match_decision IS NOT NULL
"""


def _with_graph_ctes(query: str, **ctes: str) -> str:
    edges_sql = """
    SELECT left_key AS record_key, right_key AS neighbour, match_decision FROM links
    UNION ALL SELECT right_key, left_key, match_decision FROM links
    """
    components_sql = """
    WITH RECURSIVE reach(record_key, origin) AS (
        SELECT record_key, record_key FROM records
        UNION SELECT neighbour, origin FROM reach JOIN steps USING (record_key) WHERE origin < neighbour)
    SELECT *, count(*) OVER (PARTITION BY entity_id) AS record_count
    FROM records JOIN (SELECT record_key, 'E-' || min(origin) AS entity_id FROM reach GROUP BY ALL) USING (record_key)
    """
    return with_ctes(
        query,
        records=THREE_SOURCE_PERSONS,
        links=_LINKS,
        steps=edges_sql,
        connected=components_sql,
        **ctes,
    )


PERSON_LINKS = with_ctes(_LINKS, records=THREE_SOURCE_PERSONS)
CONNECTED_RECORDS = _with_graph_ctes(
    "SELECT record_key, source, source_id, entity_id, record_count FROM connected"
)

SURVIVING_RECORDS = _with_graph_ctes(
    f"""
    SELECT entity_id, arg_min({initcap("raw_name")}, place) FILTER (raw_name != '') AS display_name,
           arg_min(record_key, place) FILTER (raw_name != '') AS name_from,
           first(dob ORDER BY votes DESC, place) AS dob, arg_min(email, place) FILTER ({is_email("email")}) AS email,
           arg_min(state, place) FILTER (state IS NOT NULL) AS state,
           list(record_key ORDER BY record_key) AS record_keys, count(*) AS record_count
    FROM ranked GROUP BY entity_id
    """,
    ranked="""
    SELECT *, row_number() OVER (ORDER BY list_position(['CRM', 'CASE', 'PORTAL'], source), source_id) AS place,
           count(dob) OVER (PARTITION BY entity_id, dob) AS votes
    FROM connected
    """,
)

DUPLICATE_ACCOUNTS = with_ctes(
    f"""
    SELECT copy.source_id AS customer_id, main.source_id AS main_customer_id,
           {levenshtein_similarity("main.name_std", "copy.name_std")} AS name_sim,
           coalesce(main.dob = copy.dob, false) AS same_dob, coalesce(main.email = copy.email, false) AS same_email
    FROM accounts AS copy JOIN accounts AS main ON main.dob = copy.dob OR main.email = copy.email
    WHERE main.source_id < copy.source_id AND coalesce(main.dob = copy.dob, true)
      AND name_sim >= if(same_email, 0.70, 0.85)
    QUALIFY main.source_id = min(main.source_id) OVER (PARTITION BY copy.source_id)
    """,
    accounts=f"FROM ({THREE_SOURCE_PERSONS}) WHERE source = 'CRM'",
)

SYSTEM_OVERLAP = _with_graph_ctes("""
SELECT sources, count(*) AS people, sum(record_count)::BIGINT AS records
FROM (SELECT entity_id, record_count, list_sort(list_distinct(list(source))) AS sources FROM connected GROUP BY ALL)
GROUP BY sources
""")

SUSPICIOUS_ENTITIES = _with_graph_ctes("""
SELECT entity_id, record_count, count(DISTINCT dob) AS dob_count, count(DISTINCT nullif(name_std, '')) AS name_count,
       count(left_key) AS link_count, link_count / (record_count * (record_count - 1) / 2) AS density
FROM connected LEFT JOIN links ON record_key = left_key
GROUP BY entity_id, record_count HAVING dob_count > 1 OR record_count > 10
""")

SHORTEST_PATHS = _with_graph_ctes(
    """
    SELECT record_key, entity_id, hops, min(neighbour) AS via_key, arg_min(match_decision, neighbour) AS match_decision
    FROM connected JOIN distances USING (record_key) LEFT JOIN ways_back USING (record_key, hops) GROUP BY ALL
    """,
    distances="""
    WITH RECURSIVE walks(record_key, hops, record_count) AS (
        SELECT record_key, 0, record_count FROM connected WHERE entity_id = 'E-' || record_key
        UNION
        SELECT neighbour, hops + 1, record_count FROM walks JOIN steps USING (record_key) WHERE hops < record_count)
    SELECT record_key, min(hops) AS hops FROM walks GROUP BY ALL
    """,
    ways_back="SELECT steps.*, hops + 1 AS hops FROM steps JOIN distances ON distances.record_key = neighbour",
)

ENTITY_LINEAGE = with_ctes(
    """
    SELECT *, CASE WHEN count(*) OVER joined > 1 AND count(*) OVER parted > 1 THEN 'reshuffled'
                   WHEN count(*) OVER joined > 1 THEN 'merged' WHEN count(*) OVER parted > 1 THEN 'split'
                   WHEN old_entity_id = new_entity_id THEN 'kept' ELSE 'renamed' END AS kind
    FROM moves WINDOW joined AS (PARTITION BY new_entity_id), parted AS (PARTITION BY old_entity_id)
    UNION ALL
    SELECT DISTINCT NULL, entity_id, 0, 'new' FROM new_run WHERE entity_id NOT IN (SELECT new_entity_id FROM moves)
    """,
    new_run=CONNECTED_RECORDS,
    moves=f"""
    SELECT old_run.entity_id AS old_entity_id, new_run.entity_id AS new_entity_id, count(*) AS shared_records
    FROM ({as_of_day("2025-07-01", CONNECTED_RECORDS)}) AS old_run JOIN new_run USING (record_key) GROUP BY ALL
    """,
)
