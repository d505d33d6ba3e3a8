"""Entity resolution queries over a directory of raw exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trustlake import tables
from trustlake.entities import anchors, golden, review
from trustlake.entities.constraints import cluster_with_constraints
from trustlake.entities.graph import with_record_count
from trustlake.entities.paths import shortest_paths
from trustlake.exports import Exports
from trustlake.matching.best import find_best_matches
from trustlake.matching.persons import CRM, RECORD_ID_COLUMNS, build_person_table
from trustlake.matching.scoring import DEFAULT_MATCH_RULES, MatchRules
from trustlake.session import run_concurrently
from trustlake.sources.lakehouse import Lakehouse
from trustlake.sources.scratch import materialize


def entity_xref(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: MatchRules = DEFAULT_MATCH_RULES,
) -> DataFrame:
    """Map customers and contacts to entities. A contact gets its best match's entity, or its own if unmatched."""
    persons = Exports(spark, data_dir).persons
    records = anchors.resolve_entities(persons, find_best_matches(persons, rules))
    return Lakehouse(spark, target).overwrite(
        tables.ENTITY_XREF, records.select(*anchors.XREF_COLUMNS)
    )


def entity_master(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one golden record per person, with both name variants, all emails and states, and source record ids."""
    return Lakehouse(spark, target).overwrite(
        tables.ENTITY_MASTER, Exports(spark, data_dir).master
    )


def id_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entity id for each phone and address row in ``person_details``."""
    exports = Exports(spark, data_dir)
    return anchors.lookup_entity_ids(
        exports.table("person_details").select("detail_id", *RECORD_ID_COLUMNS),
        exports.resolved,
    )


def shared_email_guard(
    spark: SparkSession, data_dir: str, minimum: float = 0.50
) -> DataFrame:
    """Resolve contacts, requiring a minimum name similarity on email matches to guard against shared mailboxes."""
    return anchors.guard_shared_emails(Exports(spark, data_dir).persons, minimum)


def person_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return all matching record pairs across the three sources, including duplicates within a source."""
    return Lakehouse(spark, target).overwrite(
        tables.PERSON_LINKS, Exports(spark, data_dir).graph.links()
    )


def connected_entities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster records from the three sources into entities using the match graph's connected components."""
    return Lakehouse(spark, target).overwrite(
        tables.CONNECTED_XREF, Exports(spark, data_dir).graph.cross_reference()
    )


def golden_record_by_priority(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    priority: Sequence[str] = golden.SOURCE_PRIORITY,
    survivors: Sequence[golden.SurvivorshipRule] = golden.SURVIVORSHIP_RULES,
) -> DataFrame:
    """Build golden records across the three sources, applying a survivorship rule to each attribute."""
    records = golden.apply_survivorship(
        Exports(spark, data_dir).graph.entities, priority, survivors
    )
    return Lakehouse(spark, target).overwrite(tables.CONNECTED_MASTER, records)


def merge_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each record's entity assignment with its shortest path of matches to the entity's root."""
    return shortest_paths(Exports(spark, data_dir).graph)


def review_queue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the name-only pairs awaiting manual review, in priority order."""
    lakehouse = Lakehouse(spark, target)
    exports = Exports(spark, data_dir)
    return lakehouse.overwrite(
        tables.REVIEW_QUEUE,
        review.get_pending_reviews(exports.persons, exports.verdicts),
    )


def entity_xref_reviewed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the cross-reference with data steward verdicts overriding the match rules."""
    lakehouse = Lakehouse(spark, target)
    exports = Exports(spark, data_dir)
    return lakehouse.overwrite(
        tables.ENTITY_XREF,
        review.build_reviewed_xref(exports.persons, exports.verdicts),
    )


def constrained_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records from the three sources, treating ``separate`` verdicts as cannot-link constraints."""
    exports = Exports(spark, data_dir)
    records = cluster_with_constraints(exports.graph, exports.verdicts)
    return with_record_count(records.select("record_key", "entity_id"))
