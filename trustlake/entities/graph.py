"""Entities for any number of systems: records that a chain of matches connects are one person."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit

from trustlake.entities.anchors import entity_id
from trustlake.functions.similarity import name_similarity
from trustlake.functions.text import valid_email
from trustlake.matching.persons import RECORD_ID_COLUMNS
from trustlake.matching.scoring import (
    DOB_MATCH,
    EMAIL_MATCH,
    DEFAULT_MATCH_RULES,
    MatchRules,
)
from trustlake.operators.blocks import block_join
from trustlake.operators.components import connected_components
from trustlake.operators.fuzzy import similarity_join
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize

EMAIL_CLIQUE_PREFIX = "email:"


def prepare_self_join(rows: DataFrame, on: Sequence[str]) -> list[DataFrame]:
    """The rows twice, for joining with themselves: all columns but ``on`` as ``left_...`` and as ``right_...``."""
    rows = rows.dropna(subset=list(on))
    return [
        rows.toDF(*[name if name in on else f"{side}_{name}" for name in rows.columns])
        for side in ("left", "right")
    ]


class MatchGraph:
    """The matches among ``persons`` of any system, held without listing every matching pair.

    Records with one valid email all match each other, and so do those with one birthday and name. These are
    the graph's cliques, and a bridge joins two cliques with one birthday and similar names. Two records match
    exactly if they share a clique or a bridge joins theirs, so a mailbox that a million records share takes a
    million rows, not half a trillion.
    """

    def __init__(self, persons: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES):
        self.persons = persons
        self.rules = rules
        self.records = persons.select(
            col("record_key").alias("key"),
            col("name_std").alias("name"),
            "dob",
            valid_email(col("email")).alias("email"),
        )

    @cached_property
    def members(self) -> DataFrame:
        """Each record's ``key`` with each ``clique`` it is in; for a name's clique also its ``dob`` and ``name``."""
        mailboxes = self.records.select(
            "key", concat(lit(EMAIL_CLIQUE_PREFIX), "email").alias("clique")
        ).dropna()
        names = self.records.filter("dob IS NOT NULL AND name != ''").select(
            "key",
            concat_ws(":", lit("name"), "dob", "name").alias("clique"),
            "dob",
            "name",
        )
        return mailboxes.unionByName(names, allowMissingColumns=True)

    @cached_property
    def cliques(self) -> DataFrame:
        """Each clique with its ``size`` and its ``hub``, the smallest of its records."""
        groups = self.members.groupBy("clique", "dob", "name")
        return materialize(
            groups.agg(F.min("key").alias("hub"), count("*").alias("size"))
        )

    @cached_property
    def bridges(self) -> DataFrame:
        """The pairs of cliques, as ``left_...`` and ``right_...``, whose records all match each other."""
        return self._similar(self.cliques, ["dob"]).filter("left_name < right_name")

    @cached_property
    def edges(self) -> DataFrame:
        """Few edges that connect the same records as all matches do: record to hub, and hub to hub."""
        hubs = self.cliques.filter("size > 1").select("clique", "hub")
        spokes = salted_join(
            self.members.select("key", "clique"), hubs, ["clique"]
        ).filter("key != hub")
        return (
            spokes.select("key", "hub")
            .union(self.bridges.select("left_hub", "right_hub"))
            .toDF("a", "b")
        )

    @cached_property
    def entities(self) -> DataFrame:
        """The person records with the ``entity_id`` that their matches give them."""
        return assign_entity_ids(self.persons, self.edges)

    def cross_reference(self) -> DataFrame:
        """Each record's keys, ``entity_id`` and the entity's ``record_count``. Only linked records need counting."""
        roots = connected_components(self.edges).withColumnRenamed("node", "record_key")
        sizes = roots.groupBy("root").agg(count("*").alias("record_count"))
        linked = salted_join(roots, sizes, ["root"], counted_in="record_count")
        records = self.persons.join(linked, "record_key", "left")
        entity = entity_id(coalesce("root", "record_key")).alias("entity_id")
        return records.select(
            "record_key", *RECORD_ID_COLUMNS, entity, "record_count"
        ).fillna(1, "record_count")

    def links(self) -> DataFrame:
        """Every matching pair spelled out, the smaller key on the left, with its score and decision."""
        by_email = block_join(
            *prepare_self_join(self.records.drop("dob"), ["email"]), ["email"]
        )
        by_dob = self._similar(self.records, ["dob"]).filter(
            "(left_email = right_email) IS NOT TRUE"
        )
        columns = [
            "left_key",
            "right_key",
            name_similarity("left_name", "right_name").alias("name_sim"),
        ]
        pairs = by_email.select(*columns, lit(EMAIL_MATCH).alias("match_decision"))
        return pairs.union(by_dob.select(*columns, lit(DOB_MATCH))).filter(
            "left_key < right_key"
        )

    def link_counts(self) -> DataFrame:
        """Numbers of ``links``, each booked on a ``record_key`` of its entity, that add up to the entity's matches.

        They are those by email, plus those by birthday and name, less those by both.
        """

        def sizes(*columns: str) -> DataFrame:
            groups = self.records.dropna(subset=list(columns)).groupBy(*columns)
            return groups.agg(F.min("key").alias("hub"), count("*").alias("size"))

        def by_name(*on: str) -> DataFrame:
            pairs = self._similar(materialize(sizes(*on, "name")), on).filter(
                "left_name <= right_name"
            )
            links = "if(left_name = right_name, left_size * (left_size - 1) DIV 2, left_size * right_size) AS links"
            return pairs.selectExpr("left_hub", links)

        by_email = sizes("email").selectExpr(
            "hub AS record_key", "size * (size - 1) DIV 2 AS links"
        )
        return by_email.union(by_name("dob")).union(
            by_name("dob", "email").selectExpr("left_hub", "-links")
        )

    def _similar(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        both = prepare_self_join(rows, on)
        return similarity_join(
            *both, "left_name", "right_name", self.rules.with_dob, on, self_join=True
        )


def assign_entity_ids(persons: DataFrame, edges: DataFrame) -> DataFrame:
    """The records with an ``entity_id`` named after the smallest record that the edges connect them to."""
    roots = connected_components(edges).withColumnRenamed("node", "record_key")
    entity = entity_id(coalesce("root", "record_key")).alias("entity_id")
    return persons.join(roots, "record_key", "left").select(*persons.columns, entity)


def with_record_count(records: DataFrame) -> DataFrame:
    """Add the size of each record's entity."""
    records = materialize(records)
    sizes = records.groupBy("entity_id").agg(count("*").alias("record_count"))
    return salted_join(records, sizes, ["entity_id"]).select(
        *records.columns, "record_count"
    )
