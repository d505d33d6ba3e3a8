import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import random_text, read_table_rows, split_words
from tests.support import assert_same_rows, records, tuples
from trustlake.llm.mixing import (
    Mixer,
    allocate_budget,
    permute_indices,
    compute_shard_allocation,
)
from trustlake.llm.queries import rotating_weights, source_mix
from trustlake.operators.groups import create_literal_df

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_budget_from_capped_sources():
    # An equal split is 250 each. Source "a" is capped at 30, and redistributing its excess pushes "b" over its 300 cap.
    sizes = {"a": 10, "b": 100, "c": 400, "d": 490, "unweighted": 5}
    weights = dict.fromkeys("abcd", 1)
    expected = {"a": 30, "b": 300, "c": 335, "d": 335, "unweighted": 0}
    assert allocate_budget(sizes, weights, Fraction(1000), 3) == expected


def test_shard_allocation_preserves_quotas_and_matches_random_shuffle_variance():
    quotas = np.array([30_000, 0, 9_000, 1_001])
    num_shards = 400
    starts, counts = map(
        np.array,
        zip(
            *[
                compute_shard_allocation(quotas, num_shards, shard, 7)
                for shard in range(num_shards)
            ]
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and set(counts.sum(axis=1)) == {
        100,
        101,
    }
    assert (starts == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.25)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_indices_is_bijective(size):
    values = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 5, np.uint64)
    )
    assert sorted(values) == list(range(size)) and (
        size < 16 or list(values) != sorted(values)
    )


def test_shards_are_balanced_interleaved_and_independent_of_row_order(spark, cramped):
    rng = random.Random(4)
    sources = ["big", "mid", None]
    rows = [
        (id, rng.choices(sources, [20, 5, 1])[0], random_text(rng, rng.randint(1, 20)))
        for id in range(1500)
    ]
    mixer = Mixer({"big": 1, "mid": 1, None: 1}, block_words=40, shard_words=2000)
    mixed = records(mixer.mix(create_literal_df(spark, rows, SCHEMA)))
    assert_same_rows(
        mixer.mix(create_literal_df(cramped, rows[::-1], SCHEMA).repartition(5)), mixed
    )

    input_words = Counter()
    sampled_words = Counter()
    shards = defaultdict(list)
    for _, source, text in rows:
        input_words[source] += len(split_words(text))
    for row in mixed:
        sampled_words[row["source"]] += len(split_words(row["text"]))
        shards[row["shard"]].append(row)
    assert sampled_words[None] == 3 * input_words[None]
    assert all(
        abs(sampled_words[source] - (input_words.total() - sampled_words[None]) / 2)
        <= 11
        for source in ("big", "mid")
    )
    assert set(
        Counter(row["doc_id"] for row in mixed if row["source"] == "mid").values()
    ) == {2, 3}
    for shard in shards.values():
        assert [row["position"] for row in shard] == list(range(len(shard)))
        assert sum(row["words"] for row in shard) == pytest.approx(
            input_words.total() / len(shards), rel=0.1
        )
        assert {"big", "mid"} <= {row["source"] for row in shard[:20]}


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "z"),
        (None, "a", "w"),
        (2, "a", None),
        (3, "b", " \n"),
    ]
    rows = [(*row, 1, None, "s") for row in [*rows, (4, None, "long " * 200_000)]]
    docs = create_literal_df(spark, rows, f"{SCHEMA}, key int, size int, shard string")
    mixer = Mixer(rotating_weights)
    expected = [
        (1, 2, 4, 12.0, 6),
        (1, 1, 4, 12.0, 3),
        (None, 1, 4, 12.0, 3),
        (2, 0, 4, 12.0, 0),
        (3, 0, 0, 0.0, 0),
    ]
    expected += [(4, 200_000, 200_000, 199_992.0, 200_000)]
    assert_same_rows(tuples(mixer.account(docs).drop("copies", "source")), expected)
    sampled = tuples(
        mixer.mix(docs.selectExpr("*", "map(1, 2) AS row")).select(
            "doc_id", "key", "size", "shard"
        )
    )
    assert_same_rows(sampled, [(id, 1, None, 0) for id in [1, 1, None] * 3 + [4]])


def test_duplicate_rows_are_partially_aggregated_before_shuffle(cramped, capsys):
    docs = create_literal_df(
        cramped, [(1, "a", "one two")] * 300 + [(2, "a", "three four")], SCHEMA
    )
    mixed = Mixer({"a": 1}).mix(docs)
    mixed.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    [partial_agg_parent] = [
        parent for parent, child in pairwise(plan_lines) if "partial_max(row" in child
    ]
    assert "Exchange" in partial_agg_parent
    assert_same_rows(
        tuples(mixed.select("doc_id", "text")), [(1, "one two"), (2, "three four")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        tuples(Mixer(rotating_weights).mix(create_literal_df(spark, [], SCHEMA))) == []
    )


def test_source_mix_meets_exact_word_targets_on_documents_table(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    result = records(source_mix(spark, data_dir))
    assert {row["doc_id"]: row["size"] for row in result} == {
        row["doc_id"]: len(split_words(row["text"])) for row in docs
    }
    sources = sorted({row["source"] for row in docs})
    source_groups = [
        [row for row in result if row["source"] == source] for source in sources
    ]
    for rows in source_groups:
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        assert sum(row["taken"] for row in rows) == round(rows[0]["target"])
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
    assert sum(rows[0]["target"] for rows in source_groups) == pytest.approx(
        sum(row["size"] for row in result)
    )
    uncapped = [
        (index, row)
        for index, (row, *_) in enumerate(source_groups)
        if row["target"] < 3 * row["source_size"]
    ]
    assert (
        len({round(row["target"] / (index % 3 + 1), 6) for index, row in uncapped}) == 1
    )
