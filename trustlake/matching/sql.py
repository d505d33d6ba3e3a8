"""Reference DuckDB SQL for the person tables and match decisions."""

from trustlake.layers.sql import SILVER_CONTACTS, SILVER_CUSTOMERS
from trustlake.sqltext import (
    is_email,
    lower,
    parse_date_strict,
    levenshtein_similarity,
    phonetic_codes,
    token_sorted_name,
    trim_to_null,
    upper,
    with_ctes,
    normalize_name,
)

PERSONS = f"""
SELECT *, {token_sorted_name("raw_name")} AS name_std
FROM (SELECT 'CRM' AS source, customer_id AS source_id, concat_ws(' ', first_name, last_name) AS raw_name, dob,
             CASE WHEN is_valid_email THEN email END AS email, state
      FROM ({SILVER_CUSTOMERS})
      UNION ALL SELECT 'CASE', contact_id, full_name, dob, email, state FROM ({SILVER_CONTACTS}))
"""

THREE_SOURCE_PERSONS = f"""
SELECT source || ':' || source_id AS record_key, *
FROM ({PERSONS}
      UNION ALL
      SELECT 'PORTAL', member_id, {trim_to_null("member_name")}, {parse_date_strict("birth_date")},
             CASE WHEN {is_email(lower("email"))} THEN {lower("email")} END, {upper("state")},
             {token_sorted_name(trim_to_null("member_name"))}
      FROM portal_members)
"""

_KEYS = f"""
SELECT source, source_id, 'email' AS kind, email AS block_key FROM persons WHERE email IS NOT NULL
UNION ALL SELECT source, source_id, 'dob', strftime(dob, '%Y-%m-%d') FROM persons WHERE dob IS NOT NULL
UNION ALL SELECT source, source_id, 'sound', unnest({phonetic_codes("name_std")}) FROM persons
"""

_SHARED_KEYS = """
SELECT a.source_id AS crm_id, b.source_id AS case_id, kind, block_key
FROM person_keys AS a JOIN person_keys AS b USING (kind, block_key) WHERE a.source = 'CRM' AND b.source = 'CASE'
"""

# Append after a pairs table in a FROM clause to join the customer and contact records as a and b.
JOIN_PERSON_RECORDS = """
JOIN persons AS a ON a.source = 'CRM' AND a.source_id = crm_id
JOIN persons AS b ON b.source = 'CASE' AND b.source_id = case_id
"""


def _match_decision_sql(score_expr: str) -> str:
    return f"""
    CASE WHEN crm_email = case_email THEN 'MATCH: exact email'
         WHEN crm_dob = case_dob AND {score_expr} >= 0.70 THEN 'MATCH: dob + fuzzy name'
         WHEN {score_expr} >= 0.85 THEN 'REVIEW: name only' ELSE 'NO MATCH' END
    """


_SCORED = f"""
SELECT crm_id, a.name_std AS crm_name, a.dob AS crm_dob, a.email AS crm_email,
       case_id, b.name_std AS case_name, b.dob AS case_dob, b.email AS case_email,
       {levenshtein_similarity("crm_name", "case_name")} AS name_sim, {_match_decision_sql("name_sim")} AS match_decision
FROM (SELECT DISTINCT crm_id, case_id FROM shared_keys) {JOIN_PERSON_RECORDS}
"""

MATCH_RANK = """
row_number() OVER (PARTITION BY case_id
                   ORDER BY name_sim DESC NULLS LAST, match_decision != 'MATCH: exact email', crm_id)
"""


def with_matching_ctes(query: str, **extra_ctes: str) -> str:
    """Prepend CTEs for the person table and each matching stage, followed by ``extra_ctes``, to the query."""
    stages = {
        "persons": PERSONS,
        "person_keys": _KEYS,
        "shared_keys": _SHARED_KEYS,
        "scored": _SCORED,
    }
    matches = f"SELECT *, {MATCH_RANK} AS place FROM scored WHERE match_decision LIKE 'MATCH%'"
    return with_ctes(query, **stages, matches=matches, **extra_ctes)


BLOCKING_KEYS = with_ctes(_KEYS, persons=PERSONS)
SCORED_PAIRS = with_matching_ctes("SELECT * FROM scored")
BEST_MATCHES = with_matching_ctes(
    "SELECT crm_id, case_id, name_sim, match_decision FROM matches WHERE place = 1"
)

BLOCK_SIZES = with_matching_ctes("""
SELECT kind, block_key, count(DISTINCT crm_id) AS crm_records, count(DISTINCT case_id) AS case_records,
       count(*) AS pair_count, count(*) / sum(count(*)) OVER () AS pair_share
FROM shared_keys GROUP BY kind, block_key
""")

PAIRS_IN_SMALL_BLOCKS = with_matching_ctes("""
SELECT crm_id, case_id, bool_or(kind = 'email') AS by_email, bool_or(kind = 'dob') AS by_dob,
       bool_or(kind = 'sound') AS by_sound
FROM (SELECT * FROM shared_keys QUALIFY count(*) OVER (PARTITION BY kind, block_key) <= 50) GROUP BY ALL
""")

COMPOUND_PAIRS = with_matching_ctes("""
SELECT crm_id, case_id, (count(*) FILTER (kind != 'email'))::INT AS shared_clues, name_sim, match_decision
FROM scored JOIN shared_keys USING (crm_id, case_id)
GROUP BY ALL HAVING bool_or(kind = 'email') OR shared_clues >= 2
""")

DECISION_SUMMARY = with_matching_ctes("""
SELECT match_decision, same_email, same_dob, same_sound, count(*) AS pair_count, count(place) AS merged_pairs,
       min(name_sim) AS min_sim, max(name_sim) AS max_sim
FROM scored
JOIN (SELECT crm_id, case_id, bool_or(kind = 'email') AS same_email, bool_or(kind = 'dob') AS same_dob,
             bool_or(kind = 'sound') AS same_sound
      FROM shared_keys GROUP BY ALL) USING (crm_id, case_id)
LEFT JOIN (SELECT crm_id, case_id, place FROM matches WHERE place = 1) USING (crm_id, case_id)
GROUP BY ALL
""")

AMBIGUOUS_CONTACTS = with_matching_ctes("""
SELECT case_id, match_count, a.crm_id AS best_crm_id, a.name_sim AS best_sim, a.match_decision AS best_decision,
       b.crm_id AS second_crm_id, b.name_sim AS second_sim, b.match_decision AS second_decision,
       a.name_sim IS NOT DISTINCT FROM b.name_sim AS tied
FROM (SELECT case_id, count(*) AS match_count FROM matches GROUP BY ALL)
JOIN matches AS a USING (case_id) JOIN matches AS b USING (case_id) WHERE a.place = 1 AND b.place = 2
""")

NICKNAME_MATCHES = with_matching_ctes(
    f"""
    SELECT crm_id, case_id, crm_name, case_name, name_sim, max({levenshtein_similarity("a.spelling", "b.spelling")}) AS nickname_sim
    FROM scored JOIN variants AS a ON a.name_std = crm_name JOIN variants AS b ON b.name_std = case_name
    WHERE crm_dob = case_dob AND match_decision NOT LIKE 'MATCH%' GROUP BY ALL HAVING nickname_sim >= 0.70
    """,
    dictionary=f"""
    SELECT {token_sorted_name("nickname")} AS word, {token_sorted_name("given_name")} AS given FROM nicknames
    WHERE regexp_full_match(word, '[A-Z]+') AND regexp_full_match(given, '[A-Z]+')
    """,
    name_words="""
    SELECT name_std, words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT name_std, string_split(name_std, ' ') AS words FROM persons)
    """,
    variants="""
    SELECT name_std, name_std AS spelling FROM persons
    UNION
    SELECT name_std, array_to_string(list_sort(list_transform(words, lambda w, i: if(i = place, given, w))), ' ')
    FROM name_words JOIN dictionary USING (word)
    """,
)

PHONE_OR_ADDRESS_MATCHES = with_matching_ctes(
    f"""
    SELECT crm_id, case_id, same_phone, same_address, {levenshtein_similarity("a.name_std", "b.name_std")} AS name_sim,
           place IS NOT NULL AS already_matched
    FROM sharing LEFT JOIN (SELECT crm_id, case_id, place FROM matches) USING (crm_id, case_id) {JOIN_PERSON_RECORDS}
    WHERE name_sim >= 0.70
    """,
    details=f"""
    SELECT {upper("source")} AS source, {upper("source_id")} AS source_id,
           right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS digits,
           upper(array_to_string(regexp_extract_all(address, '[A-Za-z0-9]+'), ' ')) AS runs
    FROM person_details
    """,
    held="""
    SELECT source, source_id, 'phone' AS kind, digits AS detail FROM details
    WHERE length(digits) = 9 AND digits != repeat(digits[1], 9)
    UNION SELECT source, source_id, 'address', runs FROM details WHERE regexp_matches(runs, '[0-9]')
    """,
    sharing="""
    SELECT a.source_id AS crm_id, b.source_id AS case_id,
           bool_or(kind = 'phone') AS same_phone, bool_or(kind = 'address') AS same_address
    FROM held AS a JOIN held AS b USING (kind, detail) WHERE a.source = 'CRM' AND b.source = 'CASE' GROUP BY ALL
    """,
)

WORD_ORDER_SCORES = with_matching_ctes(
    f"""
    SELECT crm_id, case_id, name_sim AS sorted_sim, {levenshtein_similarity("a.written", "b.written")} AS written_sim,
           match_decision AS old_decision, {_match_decision_sql("greatest(sorted_sim, written_sim)")} AS new_decision,
           coalesce(crm_name = case_name AND a.written != b.written, false) AS order_only
    FROM scored {JOIN_PERSON_RECORDS.replace("persons", "spelled")} WHERE new_decision != 'NO MATCH'
    """,
    spelled=f"SELECT source, source_id, {normalize_name('raw_name')} AS written FROM persons",
)

SIMILAR_NAME_PAIRS = with_ctes(
    f"""
    SELECT a.source_id AS crm_id, b.source_id AS case_id, {levenshtein_similarity("a.name_std", "b.name_std")} AS name_sim
    FROM persons AS a, persons AS b WHERE a.source = 'CRM' AND b.source = 'CASE' AND name_sim >= 0.85
    """,
    persons=PERSONS,
)
