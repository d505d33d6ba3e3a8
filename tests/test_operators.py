"""Test the generic operators against brute-force results, using both small-table and large-table plans."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import levenshtein, spark_partition_id

from tests import by_hand
from tests.support import assert_same_rows, tuples
from trustlake.operators import blocks, fuzzy
from trustlake.operators.components import connected_components
from trustlake.operators.constrained import select_constrained_edges
from trustlake.operators.containment import containment_join
from trustlake.operators.groups import latest_per_key, create_literal_df
from trustlake.operators.joins import build_key_filter, salted_join
from trustlake.operators.ranking import with_rank


def largest_task_share(df) -> float:
    rows_per_partition = Counter(tuples(df.select(spark_partition_id())))
    return max(rows_per_partition.values()) / rows_per_partition.total()


def test_latest_per_key_is_independent_of_row_order(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", None, "z"),
        ("b", None, None),
        ("b", None, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        latest = latest_per_key(
            create_literal_df(spark, ordered_rows, "id string, age int, note string"),
            ["id"],
            ["age"],
        )
        assert_same_rows(tuples(latest), [("a", 2, "b"), ("b", None, None)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    df = create_literal_df(
        cramped,
        list(enumerate(["hot"] * 150 + [None] * 90 + ["cold", "lone"])),
        "id int, key string",
    )
    lookup = create_literal_df(
        cramped,
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
        "key string, value int",
    )
    assert_same_rows(salted_join(df, lookup, ["key"], how), df.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(cramped):
    df = cramped.range(3000).selectExpr("id", "string(id DIV 5000) AS key")
    assert (
        largest_task_share(
            salted_join(df, cramped.range(3).selectExpr("string(id) AS key"), ["key"])
        )
        < 0.7
    )


@pytest.mark.parametrize(
    "wanted", [[None, 3], [None, *range(200)]], ids=["broadcast", "shuffled"]
)
def test_key_filter_is_null_safe(cramped, wanted):
    keys = [None, None, 3, 3, 700]
    key_filter = build_key_filter(
        create_literal_df(cramped, [(key,) for key in wanted * 2], "key int"), ["key"]
    )
    filtered_df = key_filter(
        create_literal_df(cramped, [(key,) for key in keys], "key int")
    )
    assert_same_rows(tuples(filtered_df), [(key,) for key in keys if key in wanted])


def test_block_join_distributes_skewed_block_and_returns_exact_pairs(session):
    left_rows = list(
        enumerate(["hot"] * 40 + ["wide"] * 20 + ["one-sided"] * 9 + ["cold", None])
    )
    right_rows = list(enumerate(["hot"] * 30 + ["wide", "cold", "cold", None]))
    inputs = create_literal_df(
        session, left_rows, "a int, key string"
    ), create_literal_df(session, right_rows, "b int, key string")
    pairs = blocks.block_join(*inputs, ["key"])
    assert_same_rows(
        tuples(pairs),
        [
            (key, a, b)
            for a, key in left_rows
            for b, right_key in right_rows
            if key and key == right_key
        ],
    )
    assert largest_task_share(pairs) < 0.7


def generate_mutated_names(seed: int) -> list[tuple]:
    """Generate names a few edits from shared stems, with lengths extending past the segmentation limit."""
    stem_rng = random.Random(0)
    rng = random.Random(seed)
    names = [None, ""]
    for length in [*range(1, 22), 30, 40, 44, 47, 48, 49, 52, 64, 70]:
        stem = stem_rng.choices("ABCD", k=length)
        for _ in range(3):
            name = list(stem)
            for _ in range(rng.randrange(length // 4 + 2)):
                position = rng.randrange(len(name) + 1)
                name[position : position + rng.randrange(2)] = rng.choice(
                    ["", "A", "E"]
                )
            names.append("".join(name))
    return [
        (row_id, rng.choice(["hot"] * 8 + ["cold", None]), name)
        for row_id, name in enumerate(names + names[:9])
    ]


@pytest.mark.parametrize(
    ("minimum", "on"), [(0.5, []), (0.7, []), (0.85, []), (1.0, []), (0.7, ["key"])]
)
def test_similarity_join_matches_brute_force(cramped, minimum, on):
    left_rows = generate_mutated_names(1)
    right_rows = generate_mutated_names(2)
    left = create_literal_df(cramped, left_rows, "a int, key string, one string")
    right = create_literal_df(cramped, right_rows, "b int, key string, other string")
    pairs = fuzzy.similarity_join(
        left, right if on else right.drop("key"), "one", "other", minimum, on
    )
    expected = [
        (a, b)
        for a, left_key, left_name in left_rows
        for b, right_key, right_name in right_rows
        if (not on or (left_key and left_key == right_key))
        and by_hand.meets_threshold(left_name, right_name, minimum)
    ]
    assert_same_rows(tuples(pairs.select("a", "b")), expected)


def test_self_join_finds_each_pair_in_both_directions(spark):
    names = {name for _, _, name in generate_mutated_names(1)}
    df = create_literal_df(spark, [(name,) for name in names], "one string")
    pairs = fuzzy.find_similar_name_pairs(
        df, df.toDF("other"), "one", "other", 0.7, self_join=True
    )
    assert_same_rows(
        tuples(pairs),
        [pair for pair in product(names, names) if by_hand.meets_threshold(*pair, 0.7)],
    )


def test_nearest_neighbor_join_includes_all_top_two_ties(cramped):
    left_rows = generate_mutated_names(1)
    right_rows = generate_mutated_names(2)
    left = create_literal_df(cramped, left_rows, "a int, key string, one string")
    right = create_literal_df(cramped, right_rows, "b int, key string, other string")
    actual = set(
        tuples(
            fuzzy.nearest_neighbor_join(left, right, "one", "other", ["key"], 2).select(
                "a", "b"
            )
        )
    )
    for b, key, right_name in right_rows:
        scores = {
            a: by_hand.similarity(left_name, right_name)
            for a, left_key, left_name in left_rows
            if key and left_key == key
        }
        scores = {a: -1 if score is None else score for a, score in scores.items()}
        top_scores = sorted(scores.values())[-2:]
        assert {(a, b) for a, score in scores.items() if score in top_scores} <= actual


def test_containment_join(session):
    texts = ["", "banana", "ban", "a" * 40 + "b", "a" * 40 + "c", "ñandú 李"]
    fragments = ["", None, "a", "ana", "banana", "bananas", "a" * 39 + "b", "ú 李", "%"]
    left = create_literal_df(
        session,
        [(1, text) for text in texts] + [(2, "banana")],
        "field int, text string",
    )
    right = create_literal_df(
        session, [(1, fragment) for fragment in fragments], "field int, fragment string"
    )
    actual = containment_join(left, right, "text", "fragment", ["field"]).select(
        "field", "text", "fragment"
    )
    expected = {
        (1, text, fragment)
        for text in texts
        for fragment in fragments
        if fragment is not None and fragment in text
    }
    assert set(tuples(actual)) == expected


def test_ties_share_rank_across_range_partitions(session):
    values = [5] * 60 + list(range(20)) + [19, 0]
    ranked = with_rank(
        create_literal_df(session, list(enumerate(values)), "id int, value int"),
        "place",
        ["value"],
    )
    expected = [
        (n, value, 1 + sum(other > value for other in values))
        for n, value in enumerate(values)
    ]
    assert_same_rows(tuples(ranked), expected)


def test_connected_components_on_chain_star_and_random_edges(session):
    rng = random.Random(5)
    chain = [f"c{i}" for i in rng.sample(range(1000), 200)]
    edges = [
        *zip(chain, chain[1:]),
        *[("hub", f"s{i}") for i in range(100)],
        ("self", "self"),
        ("é", "z"),
    ]
    edges += [(f"r{rng.randrange(90)}", f"r{rng.randrange(90)}") for _ in range(50)]
    expected = by_hand.groups({node for edge in edges for node in edge}, edges)
    roots = connected_components(
        create_literal_df(session, edges, "a string, b string")
    )
    assert_same_rows(
        tuples(roots), [(node, min(component)) for node, component in expected.items()]
    )


def test_constrained_edges_match_sequential_greedy_clustering(session):
    rng = random.Random(9)
    nodes = {
        component: [f"{component}{i}" for i in range(size)]
        for component, size in {"large": 35, "small": 6}.items()
    }
    edges = [
        (component, *rng.sample(members, 2))
        for component, members in nodes.items()
        for _ in range(2 * len(members))
    ]
    cannot_link = [
        (component, *rng.sample(members, 2))
        for component, members in nodes.items()
        for _ in range(len(members) // 4)
    ]
    ordered_edges = [(*edge, merge_order) for merge_order, edge in enumerate(edges)]
    accepted_edges = select_constrained_edges(
        create_literal_df(
            session, ordered_edges, "part string, a string, b string, turn int"
        ),
        create_literal_df(session, cannot_link, "part string, a string, b string"),
    )
    all_nodes = [*nodes["large"], *nodes["small"]]
    expected = by_hand.groups(
        all_nodes, [edge[1:] for edge in edges], [pair[1:] for pair in cannot_link]
    )
    assert by_hand.groups(all_nodes, tuples(accepted_edges)) == expected


def test_bigram_bound_never_exceeds_edit_distance_and_prunes_most_dissimilar_names(
    spark,
):
    # Synthetic names, each with a deletion, an insertion and a substitution variant.
    rng = random.Random(3)
    names = [
        "".join(rng.choices("ABCDEFGHIJKLMNO é", k=length))
        for length in (0, 1, 2, 3, 80, *[15] * 25)
    ]
    names += [
        variant
        for name in names
        for variant in (name[1:], name + "Z", name[:4] + "Z" + name[5:])
    ]
    df = create_literal_df(spark, list(zip(names)), "name string").select(
        "name", fuzzy.bigram_bitmask("name")
    )
    pairs = df.toDF("one", "ours").crossJoin(df.toDF("other", "theirs"))
    results = tuples(
        pairs.select(
            fuzzy.edit_distance_lower_bound("ours", "theirs"),
            levenshtein("one", "other"),
        )
    )
    assert all(lower_bound <= distance for lower_bound, distance in results)
    assert sum(lower_bound > 4 for lower_bound, _ in results) > 0.9 * sum(
        distance > 4 for _, distance in results
    )
