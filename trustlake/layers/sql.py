"""DuckDB reference queries for the silver and gold tables."""

from trustlake.sqltext import (
    initcap,
    is_email,
    lower,
    to_money,
    parse_date_strict,
    trim_to_null,
    upper,
    with_ctes,
    to_utc,
)

_LINEAGE_COLUMNS = f"source_file, {to_utc('ingested_at')} AS ingested_at"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

CLEAN_CUSTOMERS = rf"""
SELECT {upper("customer_id")} AS customer_id,
       {initcap(trim_to_null("first_name"))} AS first_name, {initcap(trim_to_null("last_name"))} AS last_name,
       {parse_date_strict("dob")} AS dob, {lower("email")} AS email, {upper("state")} AS state,
       CASE WHEN regexp_full_match(created_at, ' *{_TIMESTAMP_PATTERN})? *') THEN try_cast(trim(created_at) AS TIMESTAMP)
            WHEN regexp_full_match(created_at, ' *{_TIMESTAMP_PATTERN}(Z|[+-]\d\d(:?\d\d)?)) *')
            THEN {to_utc("try_cast(trim(created_at) AS TIMESTAMPTZ)")} END AS created_at,
       {_LINEAGE_COLUMNS}, sent
FROM crm_customers AS sent
"""


def _clean_transactions_sql(txn_date_expr: str) -> str:
    return f"""
    SELECT {upper("txn_id")} AS txn_id, {upper("customer_id")} AS customer_id, {txn_date_expr} AS txn_date,
           CASE WHEN regexp_full_match(amount, '{_NUMBER_PATTERN}') THEN try_cast(amount AS DECIMAL(12, 2)) END AS amount,
           {upper("currency")} AS currency, {lower("channel")} AS channel, {_LINEAGE_COLUMNS}, sent
    FROM crm_transactions AS sent
    """


CLEAN_TRANSACTIONS = _clean_transactions_sql(parse_date_strict("txn_date"))

CLEAN_CONTACTS = f"""
SELECT {upper("contact_id")} AS contact_id, {trim_to_null("full_name")} AS full_name,
       {parse_date_strict("date_of_birth", "%Y-%m-%d")} AS dob, {lower("email")} AS email,
       {initcap(trim_to_null("suburb"))} AS suburb, {upper("state")} AS state, {_LINEAGE_COLUMNS}, sent
FROM case_contacts AS sent
"""

_CUSTOMER_ORDER = (
    "created_at ingested_at first_name last_name dob email state source_file"
)


def _is_latest_sql(key: str, order_columns: str) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_columns.split()
    )
    return f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


SILVER_CUSTOMERS = f"""
SELECT * EXCLUDE (sent), {is_email("email")} AS is_valid_email, dob IS NOT NULL AS has_valid_dob
FROM ({CLEAN_CUSTOMERS}) WHERE customer_id IS NOT NULL
QUALIFY {_is_latest_sql("customer_id", _CUSTOMER_ORDER)}
"""

IS_KNOWN_CUSTOMER = f"coalesce(customer_id IN (SELECT {upper('known.customer_id')} FROM crm_customers AS known), false)"


def _silver_transactions_sql(clean_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (sent), {IS_KNOWN_CUSTOMER} AS has_known_customer, coalesce(amount > 0, false) AS is_valid_amount
    FROM ({clean_sql}) WHERE txn_id IS NOT NULL
    QUALIFY {_is_latest_sql("txn_id", "ingested_at customer_id txn_date amount currency channel source_file")}
    """


SILVER_TRANSACTIONS = _silver_transactions_sql(CLEAN_TRANSACTIONS)

SILVER_CONTACTS = f"""
SELECT * EXCLUDE (sent) FROM ({CLEAN_CONTACTS}) WHERE contact_id IS NOT NULL
QUALIFY {_is_latest_sql("contact_id", "ingested_at full_name dob email suburb state source_file")}
"""

AGE_BAND = """
CASE WHEN dob IS NULL THEN 'Unknown'
     WHEN floor((DATE '2026-01-01' - dob) / 365.25) < 30 THEN 'Under 30'
     WHEN floor((DATE '2026-01-01' - dob) / 365.25) < 50 THEN '30–49'
     ELSE '50+' END
"""

CUSTOMER_DIMENSION = f"""
SELECT customer_id, concat_ws(' ', first_name, last_name) AS customer_name, dob, {AGE_BAND} AS age_band, state,
       CASE WHEN is_valid_email THEN email END AS email
FROM ({SILVER_CUSTOMERS})
"""

CUSTOMER_HISTORY = with_ctes(
    """
    SELECT customer_id, (row_number() OVER later)::INT AS version, reported.*, valid_from,
           lead(valid_from) OVER later AS valid_to, lead(valid_from) OVER later IS NULL AS is_current
    FROM starts WINDOW later AS (PARTITION BY customer_id ORDER BY valid_from)
    """,
    clean=CLEAN_CUSTOMERS,
    states=f"""
    SELECT customer_id, valid_from,
           struct_pack(customer_name := concat_ws(' ', first_name, last_name), dob, state,
                       email := CASE WHEN {is_email("email")} THEN email END) AS reported
    FROM (SELECT DISTINCT customer_id, ingested_at AS valid_from FROM clean) JOIN clean USING (customer_id)
    WHERE ingested_at <= valid_from QUALIFY {_is_latest_sql("customer_id, valid_from", _CUSTOMER_ORDER)}
    """,
    starts="""
    SELECT * FROM states
    QUALIFY reported IS DISTINCT FROM lag(reported) OVER (PARTITION BY customer_id ORDER BY valid_from)
    """,
)

IS_VALID_TRANSACTION = "has_known_customer AND is_valid_amount AND txn_date IS NOT NULL"


def _valid_transactions_sql(silver_sql: str) -> str:
    return f"SELECT *, date_trunc('month', txn_date)::DATE AS txn_month FROM ({silver_sql}) WHERE {IS_VALID_TRANSACTION}"


def _monthly_spend_sql(silver_sql: str) -> str:
    return f"""
    SELECT customer_id, txn_month, channel, count(*) AS txn_count, {to_money("sum(amount)")} AS total_spend
    FROM ({_valid_transactions_sql(silver_sql)}) GROUP BY ALL
    """


VALID_TRANSACTIONS = _valid_transactions_sql(SILVER_TRANSACTIONS)
MONTHLY_SPEND = _monthly_spend_sql(SILVER_TRANSACTIONS)

REJECTED_TRANSACTIONS = f"""
SELECT txn_id, customer_id, txn_date, amount, channel, source_file,
       if(has_known_customer, [], ['unknown customer']) || if(is_valid_amount, [], ['invalid amount'])
       || if(txn_date IS NOT NULL, [], ['missing date']) AS reasons
FROM ({SILVER_TRANSACTIONS}) WHERE NOT ({IS_VALID_TRANSACTION})
"""


def spend_diff_sql(old_sql: str, new_sql: str) -> str:
    """Build a query for the groups that differ between two fact tables. Measures are null for a missing group."""
    return f"""
    SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, coalesce(a.txn_month, b.txn_month) AS txn_month,
           coalesce(a.channel, b.channel) AS channel, a.txn_count AS old_txn_count, a.total_spend AS old_total_spend,
           b.txn_count AS new_txn_count, b.total_spend AS new_total_spend
    FROM ({old_sql}) AS a FULL JOIN ({new_sql}) AS b
      ON a.customer_id = b.customer_id AND a.txn_month = b.txn_month AND a.channel IS NOT DISTINCT FROM b.channel
    WHERE a.txn_count IS DISTINCT FROM b.txn_count OR a.total_spend IS DISTINCT FROM b.total_spend
    """


_WIDE_DATE = parse_date_strict(
    "trim(txn_date, ' ')", "%Y-%m-%d", "%d/%m/%Y", "%Y/%m/%d", "%Y%m%d"
)

SPEND_CHANGED_BY_WIDER_DATES = f"""
SELECT customer_id, txn_month, channel,
       coalesce(old_txn_count, 0) AS old_txn_count, {to_money("old_total_spend")} AS old_total_spend,
       coalesce(new_txn_count, 0) AS new_txn_count, {to_money("new_total_spend")} AS new_total_spend
FROM ({spend_diff_sql(MONTHLY_SPEND, _monthly_spend_sql(_silver_transactions_sql(_clean_transactions_sql(_WIDE_DATE))))})
"""

_FILES = f"""
SELECT file_name, split_part(file_name, '_', 1) AS feed, min(line_no) AS header_no,
       regexp_replace(arg_min(line, line_no), '^' || chr(65279), '') AS header, {to_utc("max(landed_at)")} AS arrived_at
FROM landing_lines WHERE feed IN ('customers', 'transactions', 'contacts') GROUP BY file_name
"""

DELIVERY_CALENDAR = f"""
SELECT expected.feed, day::DATE AS landing_day, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (line_no > header_no AND line != '') AS data_lines,
       CASE WHEN file_count = 0 THEN 'missing' WHEN data_lines = 0 THEN 'empty' ELSE 'ok' END AS status
FROM unnest(['customers', 'transactions', 'contacts']) AS expected(feed)
CROSS JOIN generate_series(DATE '2026-01-01', DATE '2026-01-10', INTERVAL 1 DAY) AS days(day)
LEFT JOIN ({_FILES}) AS files ON files.feed = expected.feed AND arrived_at::DATE = day::DATE
LEFT JOIN landing_lines USING (file_name)
GROUP BY expected.feed, day
"""


def _fields(line: str) -> str:
    field_pattern = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
    return f"""
    CASE WHEN regexp_full_match({line}, '{field_pattern}(?:,{field_pattern})*')
    THEN [if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:])
          FOR field IN regexp_extract_all(',' || {line}, ',{field_pattern}')] END
    """


PARSED_LINES = f"""
SELECT feed, file_name, line_no, line, arrived_at, {_fields("line")} AS texts,
       [lower(trim(name, ' ')) FOR name IN {_fields("header")}] AS names,
       CASE WHEN names IS NULL THEN 'broken header' WHEN texts IS NULL THEN 'broken quote'
            WHEN len(texts) < len(names) THEN 'too few fields'
            WHEN len(texts) > len(names) THEN 'too many fields' END AS reason
FROM landing_lines JOIN ({_FILES}) USING (file_name) WHERE line_no > header_no AND line != ''
"""

MALFORMED_LINES = f"SELECT file_name, line_no, line, reason FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"
