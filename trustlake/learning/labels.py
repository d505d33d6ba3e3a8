"""Comparison features for manually labelled pairs of person records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from trustlake.functions.dates import utc_midnight
from trustlake.functions.text import upper_code
from trustlake.matching.blocking import is_candidate
from trustlake.matching.persons import PAIR_ID_COLUMNS, split_by_source
from trustlake.matching.scoring import DEFAULT_MATCH_RULES, MatchRules, score_pairs
from trustlake.operators.groups import latest_per_key
from trustlake.operators.joins import salted_join

NOT_A_CANDIDATE = "NOT A CANDIDATE"

# Attributes compared by exact match.
ATTRIBUTES = ("email", "dob", "state")


def attribute_matches(attribute: str) -> Column:
    """Check whether a pair matches on an attribute. A missing value is inconclusive and yields null."""
    return col(f"crm_{attribute}") == col(f"case_{attribute}")


def join_person_records(pairs: DataFrame, persons: DataFrame) -> DataFrame:
    """Join id pairs to their customer and contact records, dropping pairs where either is unknown."""
    customers, contacts = split_by_source(persons, "state")
    return salted_join(
        salted_join(pairs, customers, ["crm_id"]), contacts, ["case_id"], like=pairs
    )


def build_labelled_comparisons(
    labels: DataFrame, persons: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES
) -> DataFrame:
    """Return each pair's latest label with its person records, comparison features and rule-based match decision."""
    clean_labels = labels.dropna(subset="is_match").withColumns(
        {name: upper_code(name) for name in PAIR_ID_COLUMNS}
    )
    latest_labels = latest_per_key(
        clean_labels, PAIR_ID_COLUMNS, ["labelled_at", "label_id"]
    ).drop("label_id")
    decision = when(is_candidate(), col("match_decision")).otherwise(NOT_A_CANDIDATE)
    comparisons = {
        f"same_{attribute}": attribute_matches(attribute) for attribute in ATTRIBUTES
    }
    return score_pairs(join_person_records(latest_labels, persons), rules).withColumns(
        {**comparisons, "match_decision": decision}
    )


def split_by_time(
    labelled_pairs: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split pairs chronologically into train and test sets, since a production model scores newer data."""
    is_train = col("labelled_at") < utc_midnight(holdout_start)
    return labelled_pairs.filter(is_train), labelled_pairs.filter(~is_train)
