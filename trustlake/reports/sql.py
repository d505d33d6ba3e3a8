"""DuckDB reference SQL for the spend reports."""

from trustlake.entities.sql import CONNECTED_RECORDS, CROSS_REFERENCE, GOLDEN_RECORDS
from trustlake.layers.sql import (
    AGE_BAND,
    CUSTOMER_DIMENSION,
    MONTHLY_SPEND,
    SILVER_CONTACTS,
    VALID_TRANSACTIONS,
)
from trustlake.sqltext import SPEND_TOTALS, to_money, with_ctes

_STAR_JOIN = f"({MONTHLY_SPEND}) JOIN ({CUSTOMER_DIMENSION}) USING (customer_id)"

DASHBOARD = f"SELECT customer_name, state, age_band, txn_month, channel, txn_count, total_spend FROM {_STAR_JOIN}"
SPEND_BY_STATE = f"SELECT state, count(DISTINCT customer_id) AS customers, {SPEND_TOTALS} FROM {_STAR_JOIN} GROUP BY ALL"
SPEND_OVER_TIME = (
    f"SELECT txn_month, channel, {SPEND_TOTALS} FROM ({MONTHLY_SPEND}) GROUP BY ALL"
)

RANKED_CUSTOMERS = f"""
SELECT *, rank() OVER (ORDER BY total_spend DESC) AS spend_rank
FROM (SELECT customer_id, customer_name, state, {SPEND_TOTALS} FROM {_STAR_JOIN} GROUP BY ALL)
"""

FILTER_TOTALS = f"""
SELECT by_state, if(by_state, state, NULL) AS state, by_age_band, if(by_age_band, age_band, NULL) AS age_band,
       txn_month, channel, count(DISTINCT customer_id) AS customers, {SPEND_TOTALS}
FROM {_STAR_JOIN}, unnest([true, false]) AS a(by_state), unnest([true, false]) AS b(by_age_band) GROUP BY ALL
"""

SPEND_BY_CURRENCY = f"""
SELECT customer_id, txn_month, channel, currency, count(*) AS txn_count, {to_money("sum(amount)")} AS total_spend,
       count(*) OVER (PARTITION BY customer_id, txn_month, channel) > 1 AS mixed
FROM ({VALID_TRANSACTIONS}) GROUP BY customer_id, txn_month, channel, currency
"""

ENTITY_SPEND = f"""
SELECT entity_id, display_name, record_count, {SPEND_TOTALS}
FROM ({MONTHLY_SPEND}) JOIN ({CROSS_REFERENCE}) ON source = 'CRM' AND source_id = customer_id
JOIN ({GOLDEN_RECORDS}) USING (entity_id) GROUP BY ALL
"""

RANKED_PEOPLE = f"""
SELECT *, rank() OVER (ORDER BY total_spend DESC) AS spend_rank
FROM (SELECT entity_id, count(*) AS accounts, {SPEND_TOTALS}, max(total_spend) AS top_account_spend
      FROM (SELECT customer_id, {SPEND_TOTALS} FROM ({MONTHLY_SPEND}) GROUP BY ALL)
      JOIN ({CONNECTED_RECORDS}) ON source = 'CRM' AND source_id = customer_id GROUP BY entity_id)
"""

ENTITY_PROFILES = with_ctes(
    f"""
    SELECT entity_id, display_name, record_count, {AGE_BAND} AS age_band, coalesce(suburbs, []) AS suburbs,
           count(txn_id) AS txn_count, {to_money("sum(amount)")} AS total_spend,
           min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
           first(channel ORDER BY channel_spend DESC, channel) FILTER (channel IS NOT NULL) AS main_channel
    FROM ({GOLDEN_RECORDS}) LEFT JOIN places USING (entity_id) LEFT JOIN spending USING (entity_id) GROUP BY ALL
    """,
    xref=CROSS_REFERENCE,
    places=f"""
    SELECT entity_id, list_sort(list_distinct(list(suburb))) AS suburbs
    FROM ({SILVER_CONTACTS}) JOIN xref ON source = 'CASE' AND source_id = contact_id GROUP BY ALL
    """,
    spending=f"""
    SELECT *, sum(amount) OVER (PARTITION BY entity_id, channel) AS channel_spend
    FROM ({VALID_TRANSACTIONS}) JOIN xref ON source = 'CRM' AND source_id = customer_id
    """,
)
