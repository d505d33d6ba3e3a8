"""Declarative data quality rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from trustlake.functions.reuse import built_once


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` that a cleaned row must satisfy, and the ``column`` that failures are attributed to."""

    name: str
    condition: str
    column: str

    @property
    @built_once
    def holds(self) -> Column:
        """Whether the row passes the rule. Never null: a null condition counts as a failure."""
        return coalesce(expr(self.condition), lit(False))


def failed_rule_labels(rules: Mapping[str, Rule]) -> Column:
    """Return the labels of the rules that a row fails, in the order given."""
    return array_compact(
        array(*[when(~rule.holds, label) for label, rule in rules.items()])
    )


def count_rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the ``checked`` and ``failed`` rows for each ``rule`` in a single pass."""
    counts = [
        struct(
            lit(rule.name).alias("rule"),
            count("*").alias("checked"),
            count_if(~rule.holds).alias("failed"),
        )
        for rule in rules
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))
