"""Greedy clustering with cannot-link constraints."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
)

from trustlake.limits import TASK_ROWS
from trustlake.operators.components import connected_components
from trustlake.operators.groups import map_small_groups
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize, materialize_counted


def select_constrained_edges(
    edges_df: DataFrame, cannot_link_df: DataFrame, clusters_df: DataFrame | None = None
) -> DataFrame:
    """Return edges ``(a, b)`` that span the clusters produced by greedy constrained merging.

    ``edges_df`` (part, a, b, turn) is processed by ascending ``turn``, which must be distinct. Each edge merges
    the clusters of its endpoints, unless the result would contain a pair from ``cannot_link_df`` (part, a, b).
    Each node belongs to a single ``part``. Nodes start as singletons, or with their root in ``clusters_df``
    (node, root).

    A part that fits in one task is processed sequentially. A larger one is contracted first, by resolving in
    parallel all edges whose outcome is independent of the other edges.
    """
    # Cannot-link constraints are edges with a null turn, so they sort first.
    graph_df = materialize(
        edges_df.unionByName(cannot_link_df, allowMissingColumns=True).select(
            "part", "a", "b", "turn"
        )
    )
    if clusters_df is not None:
        graph_df = materialize(_contract_graph(graph_df, clusters_df))
    accepted_df = graph_df.select("a", "b").limit(0)
    while True:
        sizes_df = graph_df.groupBy("part").count()
        large_parts_df, count = materialize_counted(
            sizes_df.filter(col("count") > TASK_ROWS.of(graph_df)).select("part")
        )
        small_parts_df = graph_df.join(large_parts_df, "part", "anti").withColumn(
            "keep_apart", isnull("turn")
        )
        accepted_df = accepted_df.union(
            map_small_groups(
                small_parts_df,
                "part",
                ["turn"],
                _constrained_union_find,
                "a string, b string",
            )
        )
        if not count:
            return accepted_df
        graph_df = graph_df.join(large_parts_df, "part", "semi")
        safe_edges_df = materialize(_find_safe_edges(graph_df))
        accepted_df = accepted_df.union(safe_edges_df.select("a", "b"))
        pending_df = graph_df.join(
            safe_edges_df.select("part").distinct(), "part", "semi"
        )
        graph_df = materialize(
            _contract_graph(
                pending_df, connected_components(safe_edges_df.select("a", "b"))
            )
        )


def _constrained_union_find(rows: list[tuple]) -> Iterator[tuple[str, str]]:
    parent: dict[str, str] = {}
    constraints: dict[str, set[int]] = defaultdict(set)

    def find_root(node: str) -> str:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for index, (a, b, is_cannot_link) in enumerate(rows):
        source_root, target_root = sorted(
            (find_root(a), find_root(b)), key=lambda root: len(constraints[root])
        )
        if is_cannot_link:
            constraints[a].add(index)
            constraints[b].add(index)
        elif source_root != target_root and constraints[source_root].isdisjoint(
            constraints[target_root]
        ):
            parent[source_root] = target_root
            constraints[target_root] |= constraints.pop(source_root)
            yield a, b


def _find_safe_edges(graph_df: DataFrame) -> DataFrame:
    """Return edges that the greedy algorithm is guaranteed to accept.

    A node's first edge is safe if the node is unconstrained or the edge is also the other endpoint's first.
    Every part with an unresolved edge has at least one safe edge.
    """
    directed_df = graph_df.select(
        "part", "turn", inline(expr("array(struct(a, b), struct(b AS a, a AS b))"))
    )
    cannot_link_df = directed_df.filter("turn IS NULL").select("a", "b")
    first_edges_df = (
        directed_df.filter("turn IS NOT NULL")
        .join(cannot_link_df, ["a", "b"], "anti")
        .groupBy("part", "a")
        .agg(min_by("b", "turn").alias("b"))
        .join(
            cannot_link_df.select("a", lit(True).alias("bound")).distinct(), "a", "left"
        )
    )
    return (
        first_edges_df.groupBy(
            "part", least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        .agg(((F.count("*") == 2) | bool_or(isnull("bound"))).alias("certain"))
        .filter("certain")
    )


def _contract_graph(graph_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Contract each cluster to its root.

    Two clusters inherit any cannot-link constraint between their members. Otherwise their first edge is kept.
    """
    relabelled_df = graph_df
    for endpoint in ("a", "b"):
        joined_df = salted_join(
            relabelled_df,
            roots_df.withColumnRenamed("node", endpoint),
            [endpoint],
            "left",
            like=graph_df,
        )
        relabelled_df = joined_df.withColumn(endpoint, coalesce("root", endpoint)).drop(
            "root"
        )
    return (
        relabelled_df.filter("a != b")
        .groupBy("part", least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(when(bool_and(isnotnull("turn")), F.min("turn")).alias("turn"))
    )
