"""Streaming jobs for customers and contacts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from trustlake import tables
from trustlake.entities.anchors import XREF_COLUMNS, entity_id
from trustlake.layers.feeds import CONTACTS, CUSTOMERS
from trustlake.layers.silver import upsert_silver
from trustlake.matching.persons import CASE, CRM, build_person_table
from trustlake.matching.scoring import DEFAULT_MATCH_RULES, MatchRules
from trustlake.plans.increments import assign_contacts
from trustlake.sources.lakehouse import Lakehouse
from trustlake.streaming.runner import start_batches


def maintain_customers(
    lake: Lakehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw customers into the silver table. Rows may arrive out of order."""
    return start_batches(
        lake, "customers", raw, partial(upsert_silver, lake, CUSTOMERS), every
    )


def match_contacts(
    lake: Lakehouse,
    raw: DataFrame,
    customers: DataFrame,
    rules: MatchRules = DEFAULT_MATCH_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Assign each new or updated contact to an entity by matching it against the silver ``customers``.

    Updates the entity cross-reference and records the pair that determined each assignment.
    """
    anchors_df = build_person_table({CRM: customers})
    if not lake.exists(tables.ENTITY_XREF):
        lake.overwrite(
            tables.ENTITY_XREF,
            anchors_df.withColumn("entity_id", entity_id("source_id")).select(
                *XREF_COLUMNS
            ),
        )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        changed_df = build_person_table(
            {CASE: upsert_silver(lake, CONTACTS, batch_name, batch_df).added}
        )
        assignments_df = assign_contacts(
            changed_df, anchors_df, rules
        ).withColumnRenamed("source_id", "case_id")
        assignments_df = assignments_df.select(
            "case_id", "entity_id", "crm_id", "name_sim", "match_decision"
        )
        stored_df = lake.upsert(tables.CONTACT_ASSIGNMENTS, batch_name, assignments_df)
        lake.upsert(
            tables.ENTITY_XREF,
            batch_name,
            stored_df.select("entity_id", lit(CASE.tag), "case_id").toDF(*XREF_COLUMNS),
        )

    return start_batches(lake, "contacts", raw, process_batch, every)
