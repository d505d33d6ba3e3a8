"""Lakehouse table definitions, except for the raw, silver and keyless tables that each feed defines."""

from trustlake.matching.scoring import EXPAND_AUDIT_LOG_SQL
from trustlake.sources.lakehouse import Table

PERSON_SOURCE = Table("silver", "person_source", key=("source", "source_id"))
ALL_PERSONS = Table("silver", "all_persons", key=("record_key",))
BLOCKING_KEYS = Table("silver", "er_blocking_keys")
SKIPPED_KEYS = Table("silver", "er_skipped_keys")
SCORED_PAIRS = Table(
    "silver",
    "er_scored_pairs",
    key=("crm_id", "case_id"),
    of_pairs=True,
    unfolded=EXPAND_AUDIT_LOG_SQL,
)
PAIR_PROBABILITIES = Table("silver", "er_pair_probabilities")
PERSON_LINKS = Table("silver", "er_person_links")
CONTACT_ASSIGNMENTS = Table("silver", "er_contact_assignments", key=("case_id",))
TRANSACTION_VERSIONS = Table("silver", "transaction_versions")
LATEST_TRANSACTIONS = Table(
    "silver", "latest_transactions", key=("txn_id",), sorted_by="txn_id"
)
CUSTOMER_ARRIVALS = Table(
    "silver", "customer_arrivals", key=("customer_id",), sorted_by="customer_id"
)
HELD_TRANSACTIONS = Table("silver", "held_transactions", key=("txn_id",))

DIM_CUSTOMER = Table("gold", "dim_customer", key=("customer_id",))
DIM_CUSTOMER_HISTORY = Table(
    "gold", "dim_customer_history", key=("customer_id", "version")
)
MONTHLY_SPEND = Table(
    "gold",
    "fct_monthly_spend",
    key=("customer_id", "txn_month", "channel"),
    partition="txn_month",
)
ENTITY_XREF = Table("gold", "entity_xref", key=("source", "source_id"))
ENTITY_MASTER = Table("gold", "entity_master", key=("entity_id",))
ENTITY_MASTER_HISTORY = Table(
    "gold", "entity_master_history", key=("entity_id", "valid_from")
)
CONNECTED_XREF = Table("gold", "connected_xref", key=("record_key",))
CONNECTED_MASTER = Table("gold", "connected_master", key=("entity_id",))
DIM_PERSON = Table("gold", "dim_person", key=("entity_id",))
PERSON_SPEND = Table(
    "gold",
    "fct_person_spend",
    key=("entity_id", "txn_month", "channel"),
    partition="txn_month",
)

MALFORMED_LINES = Table(
    "quality", "malformed_lines", key=("file_name", "line_no", "line")
)
QUARANTINED_TRANSACTIONS = Table("quality", "quarantined_transactions")
PASSED_TRANSACTIONS = Table("quality", "passed_transactions")
RULE_FAILURES = Table("quality", "rule_failures")
DAILY_RULE_FAILURES = Table("quality", "daily_rule_failures", key=("load_day",))
RUN_METRICS = Table("quality", "run_metrics")
MODEL_METRICS = Table("quality", "model_metrics")

REVIEW_QUEUE = Table("review", "queue")
REVIEW_REQUESTS = Table("review", "requests")
UNCERTAIN_PAIRS = Table("review", "uncertain_pairs")
