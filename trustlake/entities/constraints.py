"""Multi-source entity resolution in which transitive matches never merge a pair that a data steward separated.

Merge verdicts are applied first, then matches by descending similarity, skipping any edge that would violate a
cannot-link constraint. Order only matters in entities containing a cannot-link pair, so only those are reclustered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, lit, struct

from trustlake.entities.graph import MatchGraph, prepare_self_join, assign_entity_ids
from trustlake.entities.review import MERGE, SEPARATE, filter_known_pairs
from trustlake.functions.similarity import name_similarity
from trustlake.functions.text import valid_email
from trustlake.limits import TILE_ROWS
from trustlake.matching.persons import CASE, CRM, COMPARISON_COLUMNS, record_key
from trustlake.matching.scoring import MatchRules
from trustlake.operators.components import connected_components
from trustlake.operators.constrained import select_constrained_edges
from trustlake.operators.joins import salted_join
from trustlake.operators.sweep import NO_SCORE, find_nearest_per_group
from trustlake.sources.scratch import materialize, materialize_counted

# Merge verdicts take priority over matches of any similarity.
_VERDICT_SCORE = 2.0

# Lower bounds of the similarity bands, processed in order, for matches on high-frequency emails.
_SCORE_BANDS = (0.7, 0.5, 0.35, NO_SCORE)


def cluster_with_constraints(graph: MatchGraph, verdicts: DataFrame) -> DataFrame:
    """Assign an ``entity_id`` to each person record based on the matches and the current verdicts."""
    endpoints = [
        record_key(lit(CRM.tag), "crm_id").alias("a"),
        record_key(lit(CASE.tag), "case_id").alias("b"),
    ]
    merges, separations = (
        filter_known_pairs(verdicts, graph.persons, verdict).select(*endpoints)
        for verdict in (MERGE, SEPARATE)
    )
    records = materialize(assign_entity_ids(graph.persons, graph.edges.union(merges)))

    cannot_link, violation_count = materialize_counted(
        _filter_intra_entity_pairs(separations, records)
    )
    if not violation_count:
        return records
    conflicting_ids = cannot_link.selectExpr("part AS entity_id").distinct()
    conflicting_df, unaffected_df = (
        salted_join(records, conflicting_ids, ["entity_id"], how)
        for how in ("semi", "anti")
    )
    conflicting_df = _with_representatives(
        conflicting_df, merges.union(cannot_link.select("a", "b"))
    )

    accepted_edges = _select_accepted_edges(
        conflicting_df.filter("record_key = stand_in"), merges, cannot_link, graph.rules
    )
    edges = accepted_edges.union(conflicting_df.select("record_key", "stand_in"))
    return unaffected_df.unionByName(
        assign_entity_ids(conflicting_df.drop("entity_id", "stand_in"), edges)
    )


def _filter_intra_entity_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the pairs ``(a, b)`` whose records belong to the same entity, with its ID in ``part``."""
    entity_lookup = records.select("record_key", "entity_id")
    pairs_with_entity = salted_join(pairs, entity_lookup.toDF("a", "part"), ["a"])
    return salted_join(
        pairs_with_entity, entity_lookup.toDF("b", "part"), ["b", "part"]
    )


def _with_representatives(records: DataFrame, reviewed_pairs: DataFrame) -> DataFrame:
    """Add ``stand_in``, the smallest key among a record's duplicates. Records with a verdict represent themselves.

    Duplicates match the same records in the same order, so they always share a cluster and one can represent them all.
    """
    reviewed_keys = reviewed_pairs.select(
        explode(array("a", "b")).alias("named")
    ).distinct()
    flagged_df = records.join(reviewed_keys, col("record_key") == col("named"), "left")
    flagged_df = materialize(
        flagged_df.select(
            *records.columns,
            struct("entity_id", *COMPARISON_COLUMNS, "named").alias("likeness"),
        )
    )
    representatives = flagged_df.groupBy("likeness").agg(
        F.min("record_key").alias("stand_in")
    )
    return materialize(
        salted_join(flagged_df, representatives, ["likeness"]).drop("likeness")
    )


def _select_accepted_edges(
    records: DataFrame, merges: DataFrame, cannot_link: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return edges whose connected components are the final clusters of the greedy merge sequence.

    All records sharing an email match each other, so pairs for high-frequency emails are generated one similarity
    band at a time. Each band leaves fewer, larger clusters, and only the first match between two clusters matters.
    """
    email_counts = (
        records.groupBy(valid_email(col("email")).alias("email")).count().dropna()
    )
    hot_emails, hot_email_count = materialize_counted(
        email_counts.filter(f"count > {TILE_ROWS.of(records)}")
    )
    if not hot_email_count:
        return select_constrained_edges(
            _enumerate_edges(records, merges, rules), cannot_link
        )

    hot_email_records, other_records = (
        salted_join(records, hot_emails, ["email"], how) for how in ("semi", "anti")
    )
    with_hot_emails_nulled = other_records.unionByName(
        hot_email_records.drop("email"), allowMissingColumns=True
    )
    base_edges = materialize(_enumerate_edges(with_hot_emails_nulled, merges, rules))
    clusters = hot_email_records.selectExpr("record_key AS node", "record_key AS root")
    for min_score in _SCORE_BANDS:
        band_edges = base_edges.unionByName(
            _best_email_edges(hot_email_records, clusters, min_score)
        ).filter(col("score") >= min_score)
        clusters = connected_components(
            clusters.union(select_constrained_edges(band_edges, cannot_link, clusters))
        )
    return clusters


def _enumerate_edges(
    records: DataFrame, merges: DataFrame, rules: MatchRules
) -> DataFrame:
    matches = (
        MatchGraph(records, rules).links().select("left_key", "right_key", "name_sim")
    )
    return _with_merge_order(
        _filter_intra_entity_pairs(
            merges.withColumn("score", lit(_VERDICT_SCORE)).union(matches), records
        )
    )


def _best_email_edges(
    hot_email_records: DataFrame, clusters: DataFrame, min_score: float
) -> DataFrame:
    """Return email matches scoring at least ``min_score``, including the top-ranked one between any two clusters."""
    members = hot_email_records.join(clusters, col("record_key") == col("node"))
    members = members.selectExpr(
        "entity_id AS part",
        "email",
        "record_key AS key",
        "name_std AS name",
        "root AS group",
    )
    join_keys = ["part", "email"]
    pairs = find_nearest_per_group(
        *prepare_self_join(members, join_keys), join_keys, min_score
    )
    endpoints = [
        least("left_key", "right_key").alias("a"),
        greatest("left_key", "right_key").alias("b"),
    ]
    score = name_similarity("left_name", "right_name").alias("score")
    return _with_merge_order(pairs.select("part", *endpoints, score))


def _with_merge_order(edges: DataFrame) -> DataFrame:
    return edges.fillna(NO_SCORE, "score").selectExpr(
        "*", "struct(-score AS later, a, b) AS turn"
    )
