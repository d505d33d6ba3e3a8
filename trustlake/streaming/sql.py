"""DuckDB reference queries for the expected contents of the streaming tables once all input is processed."""

from trustlake.entities.sql import RESOLVED_RECORDS
from trustlake.layers.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_TRANSACTIONS,
    SILVER_TRANSACTIONS,
)
from trustlake.quality.sql import CHECKED_TRANSACTIONS

TRANSACTION_VERSIONS = f"""
SELECT DISTINCT txn_id, customer_id, txn_date, amount, currency, channel
FROM ({CLEAN_TRANSACTIONS}) WHERE txn_id IS NOT NULL
"""

DAILY_RULE_FAILURES = f"""
SELECT ingested_at::DATE AS load_day, count(*) AS row_count, count(*) FILTER ('has_id' IN failed_rules) AS no_id,
       count(*) FILTER ('has_known_customer' IN failed_rules) AS unknown_customer,
       count(*) FILTER ('has_valid_date' IN failed_rules) AS bad_date,
       count(*) FILTER ('is_valid_amount' IN failed_rules) AS bad_amount,
       count(*) FILTER ('has_allowed_channel' IN failed_rules) AS bad_channel,
       count(*) FILTER (len(failed_rules) > 0) AS quarantined
FROM ({CHECKED_TRANSACTIONS}) GROUP BY load_day
"""

HELD_TRANSACTIONS = f"""
SELECT txn_id, customer_id, amount, ingested_at AS held_since, released_at,
       if(released_at IS NULL, 'waiting', 'released') AS status
FROM ({SILVER_TRANSACTIONS})
LEFT JOIN (SELECT customer_id, min(ingested_at) AS released_at FROM ({CLEAN_CUSTOMERS}) GROUP BY ALL)
USING (customer_id)
WHERE customer_id IS NOT NULL AND NOT coalesce(released_at <= ingested_at, false)
"""

CONTACT_ASSIGNMENTS = f"""
SELECT source_id AS case_id, entity_id, crm_id, name_sim, match_decision FROM ({RESOLVED_RECORDS}) WHERE source = 'CASE'
"""
