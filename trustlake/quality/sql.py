"""DuckDB reference SQL for the data quality reports."""

from trustlake.layers.sql import (
    CLEAN_CONTACTS,
    CLEAN_CUSTOMERS,
    CLEAN_TRANSACTIONS,
    IS_KNOWN_CUSTOMER,
    IS_VALID_TRANSACTION,
    MONTHLY_SPEND,
    SILVER_CONTACTS,
    SILVER_CUSTOMERS,
    SILVER_TRANSACTIONS,
    VALID_TRANSACTIONS,
)
from trustlake.sqltext import (
    to_money,
    safe_divide,
    parse_date_strict,
    trim_to_null,
    union,
    with_ctes,
    to_utc,
)

_CLEAN_SQL_BY_FEED = {
    "customers": CLEAN_CUSTOMERS,
    "transactions": CLEAN_TRANSACTIONS,
    "contacts": CLEAN_CONTACTS,
}
_SILVER_SQL_BY_FEED = {
    "customers": SILVER_CUSTOMERS,
    "transactions": SILVER_TRANSACTIONS,
    "contacts": SILVER_CONTACTS,
}
_KEY_BY_FEED = {
    "customers": "customer_id",
    "transactions": "txn_id",
    "contacts": "contact_id",
}
_CONTENT_COLUMNS = {
    "customers": ["created_at", "dob", "email", "first_name", "last_name", "state"],
    "transactions": ["amount", "channel", "currency", "customer_id", "txn_date"],
    "contacts": ["dob", "email", "full_name", "state", "suburb"],
}

# Each entry is (feed, rule name, pass condition, checked column).
_RULES = [
    ("customers", "is_valid_email", "is_valid_email", "email"),
    ("customers", "has_valid_dob", "has_valid_dob", "dob"),
    ("transactions", "has_known_customer", "has_known_customer", "customer_id"),
    ("transactions", "is_valid_amount", "is_valid_amount", "amount"),
    ("transactions", "has_valid_date", "silver.txn_date IS NOT NULL", "txn_date"),
]


def _failure_count_sql(feed: str, rule: str, condition: str, _: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, '{rule}' AS rule, count(*) AS checked, count(*) FILTER (NOT ({condition})) AS failed,
           {safe_divide("failed", "checked")} AS failed_share
    FROM {feed} AS silver
    """


def _failing_records_sql(feed: str, rule: str, condition: str, column: str) -> str:
    join_keys = [
        _KEY_BY_FEED[feed],
        *_CONTENT_COLUMNS[feed],
        "source_file",
        "ingested_at",
    ]
    return f"""
    SELECT '{feed}' AS feed, silver.{_KEY_BY_FEED[feed]} AS record_id, '{rule}' AS rule, max(sent.{column}) AS raw_value,
           silver.source_file, silver.ingested_at
    FROM {feed} AS silver JOIN ({_CLEAN_SQL_BY_FEED[feed]}) AS clean
      ON {" AND ".join(f"silver.{name} IS NOT DISTINCT FROM clean.{name}" for name in join_keys)}
    WHERE NOT ({condition}) GROUP BY ALL
    """


FAILURE_COUNTS = with_ctes(
    union(*[_failure_count_sql(*rule) for rule in _RULES]), **_SILVER_SQL_BY_FEED
)
FAILING_RECORDS = with_ctes(
    union(*[_failing_records_sql(*rule) for rule in _RULES]), **_SILVER_SQL_BY_FEED
)

CHECKED_TRANSACTIONS = f"""
SELECT sent.txn_id, sent.customer_id, sent.txn_date, sent.amount, sent.currency, sent.channel, source_file, ingested_at,
       if(txn_id IS NOT NULL, [], ['has_id']) || if({IS_KNOWN_CUSTOMER}, [], ['has_known_customer'])
       || if(txn_date IS NOT NULL, [], ['has_valid_date']) || if(amount > 0, [], ['is_valid_amount'])
       || if(channel IN ('online', 'branch', 'mobile'), [], ['has_allowed_channel']) AS failed_rules
FROM ({CLEAN_TRANSACTIONS})
"""

QUARANTINED_TRANSACTIONS = (
    f"SELECT * FROM ({CHECKED_TRANSACTIONS}) WHERE len(failed_rules) > 0"
)


def _duplicate_ids_sql(feed: str) -> str:
    content = f"struct_pack({', '.join(_CONTENT_COLUMNS[feed])})"
    recency_order = (
        "created_at DESC NULLS LAST, ingested_at DESC"
        if feed == "customers"
        else "ingested_at DESC"
    )
    differing_columns = " || ".join(
        f"if(count(DISTINCT [{name}]) > 1, ['{name}'], [])"
        for name in _CONTENT_COLUMNS[feed]
    )
    return f"""
    SELECT '{feed}' AS feed, {_KEY_BY_FEED[feed]} AS record_id, count(*) AS row_count,
           count(DISTINCT {content}) AS version_count, {differing_columns} AS differing_columns,
           count(DISTINCT {content}) FILTER (place = 1) > 1 AS undecided
    FROM (SELECT *, rank() OVER (PARTITION BY {_KEY_BY_FEED[feed]} ORDER BY {recency_order}) AS place FROM ({_CLEAN_SQL_BY_FEED[feed]}))
    WHERE record_id IS NOT NULL GROUP BY record_id HAVING row_count > 1
    """


DUPLICATE_IDS = union(*map(_duplicate_ids_sql, _CLEAN_SQL_BY_FEED))


def _spellings(feed: str, column: str, allowed_condition: str = "NULL::BOOLEAN") -> str:
    return f"""
    SELECT '{feed}.{column}' AS field, {column} AS code, count(*) AS row_count,
           list_sort(list_distinct(list(sent.{column}))) AS spellings, {allowed_condition} AS allowed
    FROM ({_CLEAN_SQL_BY_FEED[feed]}) GROUP BY {column}
    """


SPELLINGS = union(
    _spellings(
        "transactions",
        "channel",
        "coalesce(channel IN ('online', 'branch', 'mobile'), false)",
    ),
    _spellings("transactions", "currency"),
    _spellings("customers", "state"),
    _spellings("contacts", "state"),
)

DATE_FORMAT_PROFILE = with_ctes(
    rf"""
    SELECT feed, date_trunc('month', {to_utc("ingested_at")})::DATE AS load_month,
           CASE WHEN {trim_to_null("written")} IS NULL THEN 'missing'
                WHEN {parse_date_strict("written", "%Y-%m-%d")} IS NOT NULL THEN 'iso'
                WHEN {parse_date_strict("written", "%d/%m/%Y")} != {parse_date_strict("written", "%m/%d/%Y")} THEN 'ambiguous'
                WHEN {parse_date_strict("written", "%d/%m/%Y")} IS NOT NULL THEN 'day first'
                WHEN regexp_full_match(written, '\d\d\d\d-\d\d-\d\d|\d\d/\d\d/\d\d\d\d') THEN 'impossible'
                ELSE 'other' END AS form,
           count(*) AS row_count
    FROM dates GROUP BY ALL
    """,
    dates="""
    SELECT 'customers' AS feed, dob AS written, ingested_at FROM crm_customers
    UNION ALL SELECT 'transactions', txn_date, ingested_at FROM crm_transactions
    UNION ALL SELECT 'contacts', date_of_birth, ingested_at FROM case_contacts
    """,
)

LAYER_TOTALS = with_ctes(
    f"""SELECT *, {to_money("total - (SELECT total FROM layers WHERE layer = 'gold')")} AS gap_to_gold FROM layers""",
    silver=SILVER_TRANSACTIONS,
    layers=f"""
    SELECT 'raw silver' AS layer, count(*) AS txn_count, {to_money("sum(amount)")} AS total FROM silver
    UNION ALL SELECT 'valid silver', count(*), {to_money("sum(amount)")} FROM silver WHERE {IS_VALID_TRANSACTION}
    UNION ALL SELECT 'gold', coalesce(sum(txn_count), 0)::BIGINT, {to_money("sum(total_spend)")} FROM ({MONTHLY_SPEND})
    """,
)

FILE_CONTRIBUTIONS = f"""
SELECT source_file, loaded_at, delivered_rows, count(txn_id) AS silver_rows,
       count(*) FILTER ({IS_VALID_TRANSACTION}) AS gold_rows, {to_money(f"sum(amount) FILTER ({IS_VALID_TRANSACTION})")} AS gold_spend
FROM (SELECT source_file, {to_utc("max(ingested_at)")} AS loaded_at, count(*) AS delivered_rows
      FROM crm_transactions GROUP BY ALL)
LEFT JOIN ({SILVER_TRANSACTIONS}) USING (source_file) GROUP BY ALL
"""

UNKNOWN_CUSTOMERS = f"""
SELECT customer_id, count(*) AS txn_count,
       {to_money("sum(amount) FILTER (is_valid_amount AND txn_date IS NOT NULL)")} AS withheld_spend,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM ({SILVER_TRANSACTIONS}) WHERE NOT has_known_customer AND customer_id IS NOT NULL GROUP BY customer_id
"""

LATE_SPEND = f"""
SELECT txn_month, count(*) AS txn_count, {to_money("sum(amount)")} AS total_spend,
       count(*) FILTER (delay > 7) AS late_txn_count, {to_money("sum(amount) FILTER (delay > 7)")} AS late_spend,
       max(delay)::INT AS last_load_after_days
FROM (
    SELECT kept.txn_id, txn_month, kept.amount, min(copy.ingested_at)::DATE - last_day(txn_month) AS delay
    FROM ({VALID_TRANSACTIONS}) AS kept
    JOIN ({CLEAN_TRANSACTIONS}) AS copy USING (txn_id, customer_id, txn_date, amount)
    WHERE kept.currency IS NOT DISTINCT FROM copy.currency AND kept.channel IS NOT DISTINCT FROM copy.channel
    GROUP BY kept.txn_id, txn_month, kept.amount
) GROUP BY txn_month
"""


def _row_reconciliation_sql(feed: str, valid_condition: str) -> str:
    key = _KEY_BY_FEED[feed]
    return f"""
    SELECT '{feed}' AS feed, count(*) AS bronze_rows, count(*) - count({key}) AS keyless_rows,
           count({key}) - count(DISTINCT {key}) AS duplicate_rows, count(DISTINCT {key}) AS silver_rows,
           (SELECT count(*) FROM ({_SILVER_SQL_BY_FEED[feed]}) WHERE NOT ({valid_condition})) AS flagged_rows
    FROM ({_CLEAN_SQL_BY_FEED[feed]})
    """


ROW_RECONCILIATION = union(
    _row_reconciliation_sql("customers", "is_valid_email AND has_valid_dob"),
    _row_reconciliation_sql("transactions", "has_known_customer AND is_valid_amount"),
    _row_reconciliation_sql("contacts", "true"),
)

DAILY_ALERTS = with_ctes(
    f"""
    SELECT load_day, row_count, bad_rows,
           {safe_divide("sum(bad_rows) OVER usual", "sum(row_count) OVER usual")} AS usual_share,
           CASE WHEN row_count = 0 THEN 'missing'
                WHEN bad_rows >= 5 AND bad_rows * sum(row_count) OVER usual > 3 * row_count * sum(bad_rows) OVER usual
                THEN 'spike' END AS alert
    FROM days WINDOW usual AS (ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    """,
    loaded=f"SELECT *, ingested_at::DATE AS load_day FROM ({CLEAN_TRANSACTIONS})",
    days="""
    SELECT load_day, count(ingested_at) AS row_count,
           count(ingested_at) FILTER (txn_date IS NULL OR NOT coalesce(amount > 0, false)) AS bad_rows
    FROM (SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day FROM loaded)
    LEFT JOIN loaded USING (load_day) GROUP BY load_day
    """,
)
