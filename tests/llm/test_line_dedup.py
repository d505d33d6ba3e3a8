import os.path
import random

import pytest

from tests.llm.corpus import find_duplicate_lines, read_table_rows, remove_lines
from tests.support import assert_same_rows, records, tuples
from trustlake.llm.line_dedup import dedup_lines
from trustlake.llm.queries import deduplicated_lines
from trustlake.llm.suffix_array import SuffixArray
from trustlake.operators.groups import create_literal_df

SCHEMA = "doc_id long, text string"
LONG_LINE = "a line that is long enough to count as a run by itself"


def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark):
    texts = [
        "abaababaab",
        "abaababaab",
        "babaab",
        "aaaaaaa",
        "cabac",
        "ab" * 20 + "c",
        "ab" * 18 + "ba",
    ]
    rows = [
        (doc, 0, pos, ord(line), 0, 1)
        for doc, text in enumerate(texts)
        for pos, line in enumerate(text)
    ]
    lines = create_literal_df(
        spark,
        rows,
        "doc long, version long, pos int, line_hash long, line_crc long, weight int",
    )
    suffix_array = SuffixArray.build(lines, len(rows))

    ordered = sorted(text[pos:] for text in texts for pos in range(len(text)))
    suffixes = records(suffix_array.suffixes)
    assert len(suffixes) == len(ordered)
    assert all(
        row["rank"] == ordered.index(texts[row["doc"]][row["pos"] :])
        for row in suffixes
    )

    locations = {
        row["rank"]: (row["head"], row["doc"], 0, row["pos"]) for row in suffixes
    }
    entries = [
        (rank, ordered.count(ordered[rank]), len(ordered[rank]), *loc)
        for rank, loc in locations.items()
    ]
    schema = (
        "rank long, copies long, length int, head long, doc long, version long, pos int"
    )
    entries = create_literal_df(spark, entries, schema)
    expected = [
        (rank, len(os.path.commonprefix(ordered[rank - 1 : rank + 1])) if rank else 0)
        for rank in locations
    ]
    assert_same_rows(
        tuples(suffix_array.common_prefixes(entries).select("rank", "lcp")), expected
    )


def test_removes_isolated_short_duplicate_line_only_if_it_contains_a_word(spark):
    # Synthetic test data: boilerplate shared by many documents, and shorter lines shared by only two.
    word_lines = ["Subscribe to our weekly letter"] * 25 + ["a", "7", "да", "李"] * 2
    non_word_lines = ["", " ", "}", "---"] * 2
    lines = word_lines + non_word_lines
    rows = [(id, f"before {id}\n{line}\nafter {id}") for id, line in enumerate(lines)]
    duplicate_ids = {
        id for id, line in enumerate(word_lines) if line in word_lines[:id]
    }
    expected = [
        (id, f"before {id}\nafter {id}" if id in duplicate_ids else text)
        for id, text in rows
    ]
    assert_same_rows(
        tuples(
            dedup_lines(create_literal_df(spark, rows, SCHEMA)).select("doc_id", "text")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "longer",
    [["ab", "cde", "fghij", "a longer line"], ["--", "***", "=====", "#" * 13]],
)
def test_matches_brute_force_with_skewed_lines_and_documents(cramped, longer):
    rng = random.Random(1)
    line_pool = ["", "}", *longer]
    lines = [
        rng.choices(
            [*line_pool, f"own {id}"], [9, 3, 3, 2, 2, 1, 2], k=rng.randint(1, 12)
        )
        for id in range(160)
    ]
    texts = dict(
        zip(rng.sample(range(-50, 900), 240), map("\n".join, lines + lines[:1] * 80))
    )
    duplicates = find_duplicate_lines(texts, 9)

    result = records(
        dedup_lines(
            create_literal_df(cramped, list(texts.items()), SCHEMA), min_chars=9
        )
    )
    assert len(result) == len(texts)
    for row in result:
        line_nums, runs = duplicates[row["doc_id"]], row["removed_runs"]
        assert (row["text"], row["lines_removed"]) == (
            remove_lines(texts[row["doc_id"]], line_nums),
            len(line_nums),
        )
        assert [
            run["start"] + offset for run in runs for offset in range(run["lines"])
        ] == sorted(line_nums)
        assert not any(run["start"] - 1 in line_nums for run in runs)


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = "\n".join(f"line {number}" for number in range(60_000))
    cases = [
        (1, f"{LONG_LINE}\nshort\nown", f"{LONG_LINE}\nshort\nown"),
        (1, f"{LONG_LINE}\nshort\nown", f"{LONG_LINE}\nshort\nown"),
        (2, f"short\nfirst\n{LONG_LINE}\nshort", "first"),
        (2, f"{LONG_LINE}\nsecond", "second"),
        (3, LONG_LINE, ""),
        (None, LONG_LINE, LONG_LINE),
        (4, None, None),
        (5, "", ""),
        (6, "", ""),
        (7, f"{long_text}\n{LONG_LINE}", long_text),
    ]
    rows = [(id, text, "x", None, 3, "old") for id, text, _ in cases]
    result = dedup_lines(
        create_literal_df(
            spark,
            rows,
            f"{SCHEMA}, row string, doc int, deleted int, lines_removed string",
        )
    )
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "doc",
        "deleted",
        "lines_removed",
        "removed_runs",
    ]
    expected = [(id, expected_text, "x", None, 3) for id, _, expected_text in cases]
    assert_same_rows(tuples(result.drop("lines_removed", "removed_runs")), expected)
    assert tuples(result.filter("text LIKE '%line 59999'").select("doc_id")) == [(7,)]


@pytest.mark.parametrize("rows", [[], [(1, "nothing\nrepeats")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        tuples(
            dedup_lines(create_literal_df(spark, rows, SCHEMA)).select("doc_id", "text")
        )
        == rows
    )


def test_matches_brute_force_on_documents_table(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    duplicates = find_duplicate_lines(texts, 50)
    assert any(duplicates.values())
    expected = [(id, remove_lines(text, duplicates[id])) for id, text in texts.items()]
    assert_same_rows(
        tuples(deduplicated_lines(spark, data_dir).select("doc_id", "text")), expected
    )
