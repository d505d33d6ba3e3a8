"""Test column expressions on synthetic values, most of them deliberately malformed."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.samples import at
from tests.support import evaluate
from trustlake.functions import dates, names, similarity, text


def test_date_format_requires_day_month_and_year(spark):
    with pytest.raises(ValueError, match="yy-M"):
        dates.parse_date(col("day"), ["yy-M"])


@pytest.fixture(scope="module")
def name_pairs():
    rng = random.Random(3)
    sample_names = [None, "", "A", "李𠀋", "MARTHA", "MARHTA"]
    sample_names += [
        "".join(rng.choices("ABC ", k=rng.randrange(1, 18))) for _ in range(30)
    ]
    return [(left, right) for left in sample_names for right in sample_names]


def test_name_similarity_rounds_half_up(spark, name_pairs):
    rounding_ties = [("A" * 16, "A" * 15), ("A" * 80, "A" * 79), ("A" * 400, "A" * 201)]
    for pair, score in evaluate(
        spark, similarity.name_similarity, name_pairs + rounding_ties
    ).items():
        assert score == by_hand.similarity(*pair), pair


@pytest.mark.parametrize("minimum", [0.0, 0.5, 0.667, 0.7, 1.0])
def test_is_similar_matches_score_threshold(spark, name_pairs, minimum):
    for pair, result in evaluate(
        spark, partial(similarity.is_similar, minimum=minimum), name_pairs
    ).items():
        assert bool(result) == by_hand.meets_threshold(*pair, minimum), pair


def test_jaro_winkler(spark, name_pairs):
    scores = evaluate(spark, similarity.jaro_winkler, name_pairs)
    assert scores["MARTHA", "MARHTA"] == pytest.approx(0.9611, abs=1e-4)
    assert scores == pytest.approx(
        {pair: by_hand.jaro_winkler(*pair) for pair in name_pairs}
    )
