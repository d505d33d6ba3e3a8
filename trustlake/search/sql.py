"""DuckDB reference SQL for the search queries."""

from trustlake.entities.sql import GOLDEN_RECORDS, RESOLVED_RECORDS
from trustlake.sqltext import (
    levenshtein_similarity,
    phonetic_codes,
    token_sorted_name,
    with_ctes,
)

_SEARCH_PREDICATE = """
contains(upper(coalesce(crm_name, '')), upper(term)) OR contains(upper(coalesce(case_name, '')), upper(term))
OR len([email FOR email IN emails IF contains(email, lower(term))]) > 0
"""


def _search_hits_sql(terms: str) -> str:
    return f"""
    SELECT term, entity_id, display_name, dob, emails, record_count, source_records
    FROM unnest([{terms}]) AS terms(term), ({GOLDEN_RECORDS}) WHERE {_SEARCH_PREDICATE}
    """


SURNAME_HITS = _search_hits_sql("'smith', 'nguyen', 'king'")
SEARCH_BOX_HITS = _search_hits_sql("'', 'SMITH', 'o''', '%'")

SEARCH_REQUEST_RESULTS = with_ctes(
    """
    SELECT request_id, count(entity_id) AS hit_count, list_sort(list_distinct(list(entity_id)))[:10] AS first_entity_ids
    FROM search_requests LEFT JOIN hits USING (request_id) GROUP BY request_id
    """,
    hits=f"SELECT request_id, entity_id FROM search_requests, ({GOLDEN_RECORDS}) WHERE {_SEARCH_PREDICATE}",
)

SUGGESTIONS = with_ctes(
    """
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY name_sim DESC, entity_id))::INT AS position,
           entity_id, name_sim
    FROM scores WHERE name_sim >= 0.85 QUALIFY position <= 3
    """,
    asked=f"SELECT request_id, {token_sorted_name('term')} AS name FROM search_requests",
    scores=f"""
    SELECT request_id, entity_id, max({levenshtein_similarity("name", "name_std")}) AS name_sim
    FROM (SELECT *, unnest({phonetic_codes("name")}) AS code FROM asked)
    JOIN (SELECT entity_id, name_std, unnest({phonetic_codes("name_std")}) AS code FROM ({RESOLVED_RECORDS})) USING (code)
    GROUP BY ALL
    """,
)
