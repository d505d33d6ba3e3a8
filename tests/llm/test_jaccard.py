import random

import pytest

from tests.llm.corpus import (
    brute_force_jaccard_pairs,
    mutate_text,
    random_text,
    shingle_set,
    component_labels,
)
from tests.support import assert_same_rows, run_sql, tuples
from trustlake.llm import sql
from trustlake.llm.jaccard import JaccardJoin
from trustlake.llm.queries import jaccard_components
from trustlake.operators.groups import create_literal_df

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Build a corpus for near-duplicate detection, keyed by document id.

    It includes variants above and below the similarity threshold, a transitive chain, many exact duplicates,
    and otherwise unrelated texts that share a passage.
    """
    rng = random.Random(2)
    bases = [random_text(rng, n) for n in (30, 60, 100)]
    passage = random_text(rng, 40)
    chain = [random_text(rng, 60)]
    while len(chain) < 25:
        chain.append(mutate_text(rng, chain[-1], 1))
    variants = [
        mutate_text(rng, base, rng.randint(1, 4)) for base in bases for _ in range(40)
    ]
    truncated = [" ".join(bases[2].split()[:n]) for n in range(60, 100, 3)]
    overlapping = [
        f"{passage} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    short_texts = [
        " ".join(rng.choices("abAB", k=rng.randint(1, 9))) for _ in range(60)
    ]
    corpus = [
        *chain,
        *variants,
        *truncated,
        *overlapping,
        *short_texts,
        *[random_text(rng, 20)] * 100,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


def test_components_match_brute_force(cramped, texts):
    shingles = {id: shingle_set(text, 3) for id, text in texts.items()}
    labels = component_labels(list(shingles), brute_force_jaccard_pairs(shingles, 80))
    result = JaccardJoin(words=3).components(
        create_literal_df(cramped, list(texts.items()), SCHEMA)
    )
    assert_same_rows(
        tuples(result.drop("class_id")),
        [(id, len(shingles[id]), labels[id]) for id in shingles],
    )


def test_links_between_classes_match_brute_force(cramped, texts):
    shingles = {id: shingle_set(text, 2) for id, text in texts.items()}
    class_ids = {
        id: min(other_id for other_id in shingles if shingles[other_id] == shingles[id])
        for id in shingles
    }
    links, members = JaccardJoin(words=2, threshold=0.7).links(
        create_literal_df(cramped, list(texts.items()), SCHEMA)
    )
    expected = brute_force_jaccard_pairs(
        {id: shingles[id] for id in class_ids.values()}, 70
    )
    assert_same_rows(
        tuples(links),
        [
            (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
            for a, b in expected
        ],
    )
    assert_same_rows(tuples(members), list(class_ids.items()))


def test_handles_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(3)
    numbers = [str(number) for number in range(24)]
    long_text = random_text(rng, 100_000)
    retained = [
        (1, long_text),
        (3, " ".join(numbers)),
        (6, None),
        (7, ""),
        (8, " \t\n"),
        (9, "É b"),
        (11, "é b"),
        (None, long_text),
    ]
    retained += [(12, "x" * 99 + "a"), (13, "x" * 99 + "b"), (5, " ".join(numbers[5:]))]
    duplicates = [
        (2, mutate_text(rng, long_text, 50)),
        (4, " ".join(numbers[:20])),
        (9, "É b"),
        (9, ""),
        (10, "É\x0bB "),
    ]
    rows = [(*row, 1, None, "c") for row in retained + duplicates]
    docs = create_literal_df(
        spark, rows, f"{SCHEMA}, id int, row string, component_id string"
    )
    assert_same_rows(
        tuples(JaccardJoin().drop_near_duplicates(docs)),
        [(*row, 1, None, "c") for row in retained],
    )


def test_empty_input_returns_no_rows(spark):
    assert tuples(JaccardJoin().components(create_literal_df(spark, [], SCHEMA))) == []


def test_components_match_sql_on_documents_table(spark, data_dir):
    assert_same_rows(
        jaccard_components(spark, data_dir), run_sql(sql.SHINGLE_COMPONENTS, data_dir)
    )
