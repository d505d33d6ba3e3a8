import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import random_text, read_table_rows
from tests.support import assert_same_rows, tuples
from trustlake.llm import tokenizing
from trustlake.llm.queries import WORD_TOKENIZER, token_shards, resolve_tokenizer_path
from trustlake.llm.token_store import TokenStore
from trustlake.llm.wavelet import WaveletMatrix
from trustlake.operators.groups import create_literal_df


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


def expected_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(
    ("length", "bits"), [(0, 3), (1, 1), (511, 4), (512, 4), (513, 17), (100_000, 9)]
)
def test_wavelet_matrix_queries_match_plain_array(length, bits):
    values = (np.random.default_rng(length).zipf(1.5, length) * 5 % 2**bits).astype(
        np.uint32
    )
    matrix = WaveletMatrix.build(values, bits)
    query_values = [-1, 0, 1, 5, 10, 2**bits - 1, 2**bits]
    assert (matrix.values() == values).all() and (
        matrix.access(np.arange(length)) == values
    ).all()
    assert list(matrix.count(np.array(query_values))) == [
        (values == value).sum() for value in query_values
    ]
    assert all(
        list(matrix.locate(value)) == list(np.flatnonzero(values == value))
        for value in query_values
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_WORDS", 500)
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = tokenizing.TextEncoder(tokenizer.to_str(), 2)
    parts = [
        *map(chr, range(256)),
        *"  abÀß" * 20,
        *"́ 　İΣς李🧿",
        "'s",
        "'LL",
        "<|endoftext|>",
        "Word",
    ]
    for text in (
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)
    ):
        assert np.frombuffer(
            encoder.encode(text.encode()), encoder.dtype
        ).tolist() == expected_token_ids(tokenizer, text)


def test_token_store_round_trip_and_lookups_with_edge_case_rows(
    session, tmp_path, library
):
    rng = random.Random(8)
    rows = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, random_text(rng, 30_000)),
    ]
    rows += [
        (doc_id, random_text(rng, rng.randint(1, 60), "ol"))
        for doc_id in range(5, 500, 5)
    ]
    docs_df = create_literal_df(
        session,
        [(*row, 1, None) for row in rows[::-1]],
        "doc_id long, text string, id int, shard int",
    )
    store = TokenStore.write(
        docs_df,
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        shard_tokens=1000,
    )

    corpus, doc_offsets, expected = [], [], []
    for doc_id, text in rows:
        ids = expected_token_ids(library, text)
        expected.append((doc_id, len(corpus), len(ids), np.array(ids, "<u4").tobytes()))
        corpus, doc_offsets = corpus + ids, doc_offsets + [
            (doc_id, offset) for offset in range(len(ids))
        ]
    assert_same_rows(tuples(store.documents()), expected)
    assert len(list(tmp_path.glob("store/shards/*.parquet"))) > 10

    token = corpus[-3]
    query_positions = [0, 7, 7, *rng.sample(range(len(corpus)), 50), len(corpus) - 1]
    assert dict(tuples(store.counts([2, token, 70_000]))) == {
        2: corpus.count(2),
        token: corpus.count(token),
        70_000: 0,
    }
    expected_occurrences = [
        (pos, *doc_offsets[pos])
        for pos, token_id in enumerate(corpus)
        if token_id == token
    ]
    assert_same_rows(tuples(store.occurrences(token)), expected_occurrences)
    positions_df = create_literal_df(
        session,
        [(pos,) for pos in [*query_positions, -1, None, len(corpus)]],
        "position long",
    )
    assert_same_rows(
        tuples(store.tokens_at(positions_df)),
        [(pos, corpus[pos]) for pos in set(query_positions)],
    )


def test_token_store_handles_empty_input(spark, tmp_path):
    docs_df = create_literal_df(spark, [], "doc_id long, text string")
    assert (
        tuples(
            TokenStore.write(
                docs_df,
                str(tmp_path / "store"),
                resolve_tokenizer_path(WORD_TOKENIZER),
                2,
            ).documents()
        )
        == []
    )


def test_token_shards_match_reference_on_documents_table(spark, data_dir, library):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = expected_token_ids(library, row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_same_rows(tuples(token_shards(spark, data_dir)), expected)
