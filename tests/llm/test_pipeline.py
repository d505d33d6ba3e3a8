import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import mutate_text, random_text
from tests.support import records
from trustlake.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from trustlake.operators.groups import create_literal_df
from trustlake.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, words int, lines_removed int"


def documents(spark, rows: list[tuple]):
    return create_literal_df(
        spark,
        [(*row, len(row[1]) if row[1] else None, 1, None, 3) for row in rows],
        SCHEMA,
    )


def test_each_stage_applies_its_transform_and_preserves_clean_documents(spark):
    rng = random.Random(22)
    clean = [
        (id, random_text(rng, 100, lang), lang, "ab"[id % 3 == 0])
        for id, lang in enumerate(["ka", "ol"] * 15)
    ]
    clean += [
        (30, random_text(rng, 20_000), None, "a"),
        (None, random_text(rng, 100), "ka", None),
    ]
    unique_line = random_text(rng, 50)
    near_dup = (42, mutate_text(rng, clean[2][1], 1), "ka", "a")
    exact_dup = (40, clean[0][1], "ka", "a")
    partial_dup = (41, f"{unique_line}\n{clean[0][1]}", "ka", "b")
    rejected = [
        (50, None, "ka", "a"),
        (51, "", None, None),
        (52, "1 2 3", "ka", "a"),
        (53, "αβγ δεζ " * 40, None, "a"),
    ]
    trimmed = (41, unique_line, "ka", "b")
    expected = [
        [*clean, clean[5], exact_dup, partial_dup, near_dup],
        [*clean, clean[5], trimmed, near_dup],
        [*clean, trimmed],
    ]

    docs = documents(spark, expected[0] + rejected)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    for stage, expected_rows in zip(stages, expected):
        docs = materialize(stage(spark, docs, ""))
        assert Counter(map(str, records(docs))) == Counter(
            map(str, records(documents(spark, expected_rows)))
        )

    mixed = materialize(stages[3](spark, docs, ""))
    assert set(map(str, records(mixed))) < set(map(str, records(docs)))
    sample_counts = Counter((row["doc_id"], row["source"]) for row in records(mixed))
    assert {(source, count) for (_, source), count in sample_counts.items()} == {
        ("a", 1),
        ("b", 3),
        (None, 3),
    }

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    decoded = Counter(
        (row["doc_id"], tokenizer.decode(row["ids"]))
        for row in records(stages[4](spark, mixed, ""))
    )
    assert decoded == Counter((row["doc_id"], row["text"]) for row in records(mixed))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, 2, 3, None]),
        ("line_dedup", [1, 1, 3, None, 4, 5, None]),
        ("near_duplicates", [1, 3, None, 4, 5, None]),
        ("source_mix", [1, 2, None] * 3 + [3]),
        ("sentence_pieces", [1, 1, 2, 3, None, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, kept):
    rng = random.Random(24)
    text = random_text(rng, 30)
    long_text = random_text(rng, 100_000, "ol")
    rows = [
        (1, text, "ka", "a"),
        (1, text, "ka", "a"),
        (2, text, None, None),
        (3, long_text, "ol", "b"),
    ]
    rows += [
        (None, random_text(rng, 30), "ka", "a"),
        (4, None, "ka", "a"),
        (5, "", "ol", "b"),
        (None, None, None, None),
    ]
    result = dict(corpus_pipeline.STAGES)[name](spark, documents(spark, rows), "")
    assert Counter(row["doc_id"] for row in records(result)) == Counter(kept)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
