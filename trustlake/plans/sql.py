"""DuckDB reference SQL for the incremental loads. Expected results are the diff between two full builds."""

from trustlake.entities.sql import CROSS_REFERENCE, GOLDEN_RECORDS
from trustlake.layers.sql import (
    MONTHLY_SPEND,
    SILVER_CUSTOMERS,
    SILVER_TRANSACTIONS,
    spend_diff_sql,
)
from trustlake.sqltext import as_of_day, union, with_ctes

_SINCE = "2025-10-01"
_RUNS = ["2024-07-01", "2025-01-01", "2025-07-01", "2026-01-01"]


def _upsert_result_sql(
    table_sql: str, key: str, content_columns: str, recovered: str = "false"
) -> str:
    updated = " OR ".join(
        f"was.{column} IS DISTINCT FROM now.{column}"
        for column in content_columns.split()
    )
    return f"""
    SELECT now.*, CASE WHEN was.{key} IS NULL THEN 'inserted' WHEN {updated} THEN 'updated'
                       WHEN {recovered} THEN 'recovered' ELSE 'unchanged' END AS change
    FROM ({table_sql}) AS now LEFT JOIN ({as_of_day(_SINCE, table_sql)}) AS was ON was.{key} = now.{key}
    """


UPSERTED_CUSTOMERS = _upsert_result_sql(
    SILVER_CUSTOMERS, "customer_id", "first_name last_name dob email state created_at"
)

UPSERTED_TRANSACTIONS = _upsert_result_sql(
    SILVER_TRANSACTIONS,
    "txn_id",
    "customer_id txn_date amount currency channel",
    recovered="now.has_known_customer AND NOT was.has_known_customer",
)

SPEND_CHANGES = f"""
SELECT customer_id, txn_month, channel,
       CASE WHEN old_txn_count IS NULL THEN 'insert' WHEN new_txn_count IS NULL THEN 'delete' ELSE 'update' END
       AS action,
       old_txn_count, old_total_spend, new_txn_count, new_total_spend
FROM ({spend_diff_sql(as_of_day(_SINCE, MONTHLY_SPEND), MONTHLY_SPEND)})
"""

REASSIGNED_RECORDS = f"""
SELECT source, source_id, now.entity_id, was.entity_id AS previous_entity_id,
       CASE WHEN was.entity_id IS NULL THEN 'new' WHEN was.entity_id != now.entity_id THEN 'moved' ELSE 'same' END
       AS change
FROM ({CROSS_REFERENCE}) AS now LEFT JOIN ({as_of_day(_SINCE, CROSS_REFERENCE)}) AS was USING (source, source_id)
"""

GOLDEN_RECORD_HISTORY = with_ctes(
    f"""
    SELECT entity_id, {_RUNS}[min(run)]::DATE AS valid_from, {_RUNS}[max(run) + 1]::DATE AS valid_to,
           max(run) = {len(_RUNS)} AS is_current, unnest(content)
    FROM (SELECT *, run - row_number() OVER (PARTITION BY entity_id, content ORDER BY run) AS streak FROM states)
    GROUP BY entity_id, content, streak
    """,
    runs=union(
        *[
            f"SELECT {run} AS run, * FROM ({as_of_day(day, GOLDEN_RECORDS)})"
            for run, day in enumerate(_RUNS, 1)
        ]
    ),
    states="""
    SELECT run, entity_id,
           struct_pack(display_name, crm_name, case_name, dob, emails, states, source_records, record_count) AS content
    FROM runs
    """,
)
