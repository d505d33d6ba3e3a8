"""Explain entity membership with the shortest path of matches from each record to its entity's root."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from trustlake.entities.anchors import entity_id
from trustlake.entities.graph import EMAIL_CLIQUE_PREFIX, MatchGraph
from trustlake.limits import TASK_ROWS
from trustlake.matching.scoring import DOB_MATCH, EMAIL_MATCH
from trustlake.operators.groups import map_small_groups, union_all
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize, materialize_counted

_PATH_STEP_SCHEMA = "key string, hops int, via_key string, by_dob boolean"


def shortest_paths(graph: MatchGraph) -> DataFrame:
    """Return each record's ``hops`` from its root, its smallest predecessor key, and the rule that links the two.

    Runs a breadth-first search (BFS) over cliques. One join finds the records adjacent to a root, which completes
    most entities. Remaining entities that fit in one task are searched locally, regardless of path length. Larger
    ones are searched together, with one distributed iteration per hop.
    """
    entities = materialize(
        graph.cross_reference().select("record_key", "entity_id", "record_count")
    )
    linked = entities.filter("record_count > 1").selectExpr(
        "record_key AS key", "entity_id"
    )
    bridges = graph.bridges.selectExpr(
        "left_hub AS key", "left_clique AS clique", "right_clique AS neighbour"
    )
    rows = graph.members.select("key", "clique").unionByName(
        bridges, allowMissingColumns=True
    )
    rows = materialize(
        rows.join(linked, "key").select("entity_id", "key", "clique", "neighbour")
    )

    is_root = col("entity_id") == entity_id("key")
    first_hop = materialize(
        _expand_frontier(rows, linked.filter(is_root), linked.filter(is_root), 1)
    )
    pending_entities = (
        linked.filter(~is_root)
        .join(first_hop, "key", "anti")
        .select("entity_id")
        .distinct()
    )
    rows = materialize(salted_join(rows, pending_entities, ["entity_id"], "semi"))

    large_entities, large_count = materialize_counted(
        rows.groupBy("entity_id").count().filter(f"count > {TASK_ROWS.of(rows)}")
    )
    local_steps = map_small_groups(
        rows.join(large_entities, "entity_id", "anti"),
        "entity_id",
        [],
        _local_bfs,
        _PATH_STEP_SCHEMA,
    )
    steps = [first_hop, local_steps.filter("hops > 1")]
    if large_count:
        steps += _distributed_bfs(
            materialize(rows.join(large_entities, "entity_id", "semi")),
            linked.filter(is_root),
            first_hop,
        )

    decision = (
        when(col("by_dob"), DOB_MATCH)
        .when(~col("by_dob"), EMAIL_MATCH)
        .alias("match_decision")
    )
    paths = entities.join(
        union_all(steps).withColumnRenamed("key", "record_key"), "record_key", "left"
    ).fillna(0)
    return paths.select("record_key", "entity_id", "hops", "via_key", decision)


def _local_bfs(rows: list[tuple]) -> Iterator[tuple]:
    members = defaultdict(list)
    cliques_by_key = defaultdict(list)
    neighbours = defaultdict(list)
    for key, clique, neighbour in rows:
        if neighbour is None:
            members[clique].append(key)
            cliques_by_key[key].append(clique)
        else:
            neighbours[clique].append(neighbour)
            neighbours[neighbour].append(clique)

    frontier = [min(cliques_by_key)]
    visited, hops = set(frontier), 0
    while frontier:
        prev_frontier, frontier, hops = sorted(frontier), [], hops + 1
        for via_key in prev_frontier:
            for by_dob, via_clique in sorted(
                (not clique.startswith(EMAIL_CLIQUE_PREFIX), clique)
                for clique in cliques_by_key[via_key]
            ):
                for clique in (via_clique, *neighbours.pop(via_clique, ())):
                    new_keys = set(members.pop(clique, ())) - visited
                    visited |= new_keys
                    frontier += new_keys
                    yield from ((key, hops, via_key, by_dob) for key in new_keys)


def _distributed_bfs(
    rows: DataFrame, prev_frontier: DataFrame, frontier: DataFrame
) -> Iterator[DataFrame]:
    """Yield BFS frontiers from hop 2 on. An edge spans at most one level, so only the last two can be revisited."""
    for hops in count(2):
        visited = prev_frontier.select("key").union(frontier.select("key"))
        next_frontier, row_count = materialize_counted(
            _expand_frontier(rows, frontier, visited, hops)
        )
        if not row_count:
            return
        yield next_frontier
        prev_frontier, frontier = frontier, next_frontier


def _expand_frontier(
    rows: DataFrame, frontier: DataFrame, visited: DataFrame, hops: int
) -> DataFrame:
    """Return the records adjacent to ``frontier`` and not in ``visited``, each with its smallest predecessor key."""
    members = rows.filter("neighbour IS NULL").select("key", "clique")
    bridges = rows.select("clique", "neighbour").dropna()
    frontier_cliques = (
        members.join(frontier, "key", "semi")
        .groupBy("clique")
        .agg(F.min("key").alias("via_key"))
    )
    adjacent_cliques = frontier_cliques.join(
        bridges.union(bridges.select("neighbour", "clique")), "clique"
    ).select("neighbour", "via_key")
    reachable_cliques = (
        frontier_cliques.union(adjacent_cliques)
        .groupBy("clique")
        .agg(F.min("via_key").alias("via_key"))
    )
    best_predecessor = F.min(
        struct(
            "via_key", (~col("clique").startswith(EMAIL_CLIQUE_PREFIX)).alias("by_dob")
        )
    )
    candidates = salted_join(members, reachable_cliques, ["clique"]).join(
        visited, "key", "anti"
    )
    return (
        candidates.groupBy("key")
        .agg(best_predecessor.alias("offer"))
        .select("key", lit(hops).alias("hops"), "offer.*")
    )
