import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql, tuples
from trustlake.llm import sql
from trustlake.llm.queries import nearest_vectors
from trustlake.llm.top_k import summarize_segments, top_k
from trustlake.operators.groups import create_literal_df


def test_finer_segments_tighten_distance_lower_bound():
    a, b = np.random.default_rng(14).normal(size=(2, 500, 32))
    bounds = [
        np.square(summarize_segments(a, width) - summarize_segments(b, width)).sum(
            axis=1
        )
        for width in (16, 4, 2)
    ]
    assert (np.diff([*bounds, np.square(a - b).sum(axis=1)], axis=0) > -1e-9).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_top_k_matches_brute_force(spark, metric, kind):
    vectors = np.random.default_rng(15).integers(-2, 3, size=(400, 21)).cumsum(axis=1)
    vectors[::3], vectors[1] = vectors[0], 0
    vectors = vectors if kind == "long" else vectors / 8
    df = create_literal_df(
        spark,
        list(enumerate(vectors.tolist())),
        f"vec_id long, embedding array<{kind}>",
    )
    expected = []
    for query_id in range(60):
        scores = (
            vectors @ vectors[query_id]
            if metric == "inner_product"
            else -np.square(vectors - vectors[query_id]).sum(1)
        )
        nearest = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores.tolist())
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    result_df = top_k(
        df.filter("vec_id < 60"),
        df,
        5,
        metric=metric,
        query_block=25,
        candidate_block=150,
    )
    assert_same_rows(tuples(result_df), expected)


def test_top_k_handles_edge_case_rows_and_column_name_collisions(spark):
    vectors = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (2, [0.0]),
        (3, []),
        (4, [1.0] * 50_000),
        (None, [9.0]),
    ]
    vectors += [(5, None), (6, [1.0, None]), (7, [float("nan")]), (8, [float("-inf")])]
    schema = "vec_id int, embedding array<float>, id int, score int"
    df = create_literal_df(spark, [(*row, 1, None) for row in vectors], schema)
    result_df = top_k(df.filter("vec_id IN (1, 5, 6, 7, 8)"), df, 10)
    assert_same_rows(
        tuples(result_df), [(1, 1, 2, 3.0), (1, 2, 4, 3.0), (1, 3, 3, 0.0)]
    )
    assert tuples(top_k(df.limit(0), df, 3)) == tuples(top_k(df, df.limit(0), 3)) == []


def test_nearest_vectors_match_sql_on_embeddings_table(spark, data_dir):
    assert_same_rows(
        nearest_vectors(spark, data_dir), run_sql(sql.HIGHEST_INNER_PRODUCTS, data_dir)
    )
