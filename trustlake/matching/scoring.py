"""Score candidate pairs with prioritized match rules and build the audit log of their decisions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.types import ByteType, ShortType

from trustlake.functions.name_matrices import jaro_winklers, name_similarities
from trustlake.functions.reuse import built_once
from trustlake.functions.similarity import jaro_winkler, name_similarity
from trustlake.matching.blocking import KEY_COLUMNS, prepare_keyed_sides, shares
from trustlake.matching.persons import NAME_COLUMNS
from trustlake.operators.overlaps import (
    Measure,
    equal_pairs,
    folded_overlap_join,
    measured_overlap_join,
)

# Possible match decisions.
EMAIL_MATCH = "MATCH: exact email"
DOB_MATCH = "MATCH: dob + fuzzy name"
NEEDS_REVIEW = "REVIEW: name only"
NO_MATCH = "NO MATCH"

# Stored tiles encode each decision as its 1-based index in this tuple, so new decisions must be appended.
DECISIONS = (EMAIL_MATCH, DOB_MATCH, NEEDS_REVIEW, NO_MATCH)

# Expands ``build_compact_audit_log`` output into ``build_audit_log`` rows. Whole-stage codegen fuses plain generators
# into one loop that buffers all of a tile's pairs before emitting any. The lambda prevents this fusion, so a task
# buffers only one customer's pairs at a time.
EXPAND_AUDIT_LOG_SQL = f"""
    SELECT * EXCEPT (tile) FROM {{folded}} WHERE match_decision IS NOT NULL
    UNION ALL
    SELECT
        * EXCEPT (rights, decisions, thousandths, place, contact), contact.*,
        thousandths[place] / 1000, elt(decisions[place], {", ".join(map(repr, DECISIONS))})
    FROM (
        SELECT customer.*, rights, decisions, thousandths
        FROM (SELECT tile.* FROM {{folded}} WHERE match_decision IS NULL)
        LATERAL VIEW inline(transform(lefts, (one, line) -> struct(one, match_decision[line], name_sim[line])))
            AS customer, decisions, thousandths
    )
    LATERAL VIEW posexplode(rights) AS place, contact
    WHERE decisions[place] IS NOT NULL
"""

NAME_SIM = Measure("name_sim", *NAME_COLUMNS, name_similarity, name_similarities)
JARO_WINKLER = Measure("jaro_winkler", *NAME_COLUMNS, jaro_winkler, jaro_winklers)


@dataclass(frozen=True)
class MatchRules:
    """Name similarity thresholds: ``with_dob`` to match given the same date of birth, ``name_only`` to flag for review."""

    with_dob: float = 0.70
    name_only: float = 0.85

    @built_once
    def decide(self, score_col: str = "name_sim") -> Column:
        """Return the decision of the first applicable rule, reading the name similarity from ``score_col``."""
        return self.decide_from(shares("email"), shares("dob"), col(score_col))

    def decide_from(
        self, same_email: Column, same_dob: Column, similarity: Column
    ) -> Column:
        """Like ``decide``, but takes the comparison expressions directly."""
        conditions = self.conditions()(same_email, same_dob, similarity)
        return coalesce(
            *[when(condition, decision) for decision, condition in conditions.items()],
            lit(NO_MATCH),
        )

    def conditions[T: (Column, np.ndarray)](self) -> Callable[[T, T, T], dict[str, T]]:
        """Return a serializable function that builds the rule conditions, in priority order, from columns or matrices."""
        with_dob = self.with_dob
        name_only = self.name_only
        return lambda same_email, same_dob, similarity: {
            EMAIL_MATCH: same_email,
            DOB_MATCH: same_dob & (similarity >= with_dob),
            NEEDS_REVIEW: similarity >= name_only,
        }


DEFAULT_MATCH_RULES = MatchRules()


@built_once
def is_merge() -> Column:
    """Check whether a scored pair's decision allows its records to be merged."""
    return col("match_decision").isin(EMAIL_MATCH, DOB_MATCH)


def score_pairs(pairs: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES) -> DataFrame:
    """Add ``name_sim`` and ``match_decision`` to customer-contact pairs."""
    with_similarity = pairs.withColumn(
        "name_sim", name_similarity("crm_name", "case_name")
    )
    return with_similarity.withColumn("match_decision", rules.decide())


def score_candidates(
    customers: DataFrame,
    contacts: DataFrame,
    *extra_cols: str,
    rules: MatchRules = DEFAULT_MATCH_RULES,
    also: Sequence[Measure] = (),
) -> DataFrame:
    """Score candidate pairs of one person table's customers and another's contacts, adding the measures in ``also``."""
    pairs = measured_overlap_join(
        *prepare_keyed_sides(customers, contacts, *extra_cols),
        *KEY_COLUMNS,
        [NAME_SIM, *also],
    )
    return pairs.withColumn("match_decision", rules.decide())


def build_audit_log(
    persons: DataFrame,
    rules: MatchRules = DEFAULT_MATCH_RULES,
    also: Sequence[Measure] = (),
) -> DataFrame:
    """Return every candidate pair, including non-matches, with its compared values, scores and decision."""
    return score_candidates(persons, persons, rules=rules, also=also)


def build_compact_audit_log(
    persons: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Build the audit log in its compact storage format.

    Writing both records for every pair would cost far more than scoring it, so pairs from hot keys are packed
    into rows with only ``tile`` populated. A tile holds a batch of customers, a batch of contacts, and each
    pair's decision and similarity in thousandths.
    """
    evaluate_rules = rules.conditions()

    def score_tile(
        customers: pa.StructArray, contacts: pa.StructArray
    ) -> list[np.ndarray]:
        def get_field_arrays(field: str) -> tuple[pa.Array, pa.Array]:
            return customers.field(f"crm_{field}"), contacts.field(f"case_{field}")

        similarity = name_similarities(
            *[names.to_pylist() for names in get_field_arrays("name")]
        )
        rule_masks = evaluate_rules(
            equal_pairs(*get_field_arrays("email")),
            equal_pairs(*get_field_arrays("dob")),
            similarity,
        )
        *decision_codes, no_match_code = (
            np.int8(DECISIONS.index(decision) + 1)
            for decision in (*rule_masks, NO_MATCH)
        )
        scaled_similarity = np.fmax(similarity * 1000 + 0.5, -1).astype(np.int16)
        return [
            np.select(list(rule_masks.values()), decision_codes, no_match_code),
            scaled_similarity,
        ]

    output_types = {"match_decision": ByteType(), "name_sim": ShortType()}
    pairs, tiles = folded_overlap_join(
        *prepare_keyed_sides(persons, persons), *KEY_COLUMNS, score_tile, output_types
    )
    audit_log = score_pairs(pairs, rules)
    return (
        audit_log.unionByName(
            tiles.selectExpr("struct(*) AS tile"), allowMissingColumns=True
        )
        if tiles
        else audit_log
    )


def sort_audit_log(audit_log: DataFrame) -> DataFrame:
    """Sort the audit log for review: by contact, then descending name similarity, then customer ID."""
    return audit_log.sort("case_id", desc("name_sim"), "crm_id")
