import random
import struct
from collections import Counter
from itertools import product

import pytest
import sentencepiece
from pyspark.sql.functions import col

from tests.llm.corpus import random_text, read_table_rows
from tests.support import records, tuples
from trustlake.llm.pieces import SentencePieceCodec, piece_scores, expand_segmentations
from trustlake.llm.queries import (
    PIECE_MODEL,
    piece_segmentations,
    resolve_tokenizer_path,
)
from trustlake.operators.groups import create_literal_df


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def codec(spark) -> SentencePieceCodec:
    return SentencePieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))


def top_segmentation_scores(text: str, pieces: dict, count: int) -> list[int]:
    """Return the ``count`` highest segmentation scores, tracking that many at each position (n-best Viterbi)."""
    top_scores = [[0]]
    for end in range(1, len(text) + 1):
        edges = [
            (start, pieces.get(text[start:end]))
            for start in range(max(end - 16, 0), end)
        ]
        top_scores.append(
            sorted(
                (
                    score + edge[1]
                    for start, edge in edges
                    if edge
                    for score in top_scores[start]
                )
            )[-count:]
        )
    return top_scores[-1][::-1]


def collect_segmentations(
    spark, codec: SentencePieceCodec, texts: list, n_best: int
) -> list[tuple]:
    df = create_literal_df(spark, [(text, 1) for text in texts], "text string, ids int")
    df = df.withColumn("encoded", codec.encode("text", n_best))
    return tuples(
        df.select("text", expand_segmentations(col("encoded")), "encoded.round_trip")
    )


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_returns_highest_scoring_segmentations(spark, codec, library, n_best):
    rng = random.Random(5)
    pieces = piece_scores(library)
    texts = [
        "a",
        "hello",
        "the the the the",
        "### ###",
        "  two  spaces ",
        "a" * 150,
        "unbelievably, 42 times.",
    ]
    texts += [
        random_text(rng, rng.randint(1, 40), language)
        for language in ("ka", "ol", "ру") * 8
    ]
    score_by_id = dict(pieces.values())
    for text, paths, _ in collect_segmentations(spark, codec, texts, n_best):
        expected = top_segmentation_scores(library.normalize(text), pieces, n_best)
        assert [round(path["score"] * 1e6) for path in paths] == expected
        assert [
            sum(score_by_id[piece_id] for piece_id in path["ids"]) for path in paths
        ] == expected
        assert len({tuple(path["ids"]) for path in paths}) == len(paths)
        assert {library.decode(path["ids"]) for path in paths} == {text}


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    def encode_proto_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Synthetic model in SentencePiece's protobuf format: each piece has a score and a type (normal or unknown).
    rng = random.Random(23)
    pieces = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("▁ab", repeat=length)
    ]
    entries = [("<unk>", 0, 2), *[(piece, rng.uniform(-9, -1), 1) for piece in pieces]]
    serialized = [
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in entries
    ]
    (model_path := tmp_path / "unigram.model").write_bytes(
        b"".join(encode_proto_field(1, entry) for entry in serialized)
    )

    unigram = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    texts = [
        " ".join("".join(rng.choices("ab", k=4)) for _ in range(num_words))
        for num_words in (1, 2, 5, 15)
    ]
    for text, paths, _ in collect_segmentations(
        spark, SentencePieceCodec(spark, str(model_path)), texts, 8
    ):
        expected = [
            sum(map(unigram.get_score, ids))
            for ids in unigram.nbest_encode_as_ids(text, 8)
        ]
        assert [path["score"] for path in paths] == pytest.approx(expected, abs=1e-3)


def test_best_bpe_segmentation_closely_matches_sentencepiece(
    spark, codec, library, data_dir
):
    texts = [row["text"] for row in read_table_rows(data_dir, "documents")]
    pairs = [
        (paths[0]["ids"], library.encode(text))
        for text, paths, _ in collect_segmentations(spark, codec, texts, 1)
    ]
    overlap = sum(
        (Counter(actual_ids) & Counter(expected_ids)).total()
        for actual_ids, expected_ids in pairs
    )
    assert overlap > 0.99 * sum(len(expected_ids) for _, expected_ids in pairs)

    tie_cases = [f"1{letter * length}" for letter in "az" for length in (3, 5, 101)]
    assert [
        paths[0]["ids"]
        for _, paths, _ in collect_segmentations(spark, codec, tie_cases, 4)
    ] == library.encode(tie_cases)


def test_handles_edge_cases(spark, codec, library):
    texts = ["", " ", "\n\t\x00", "a𓀀b 🧿 梦", "<s> </s>", "twice", "twice"]
    texts += ["x" * 20_000, random_text(random.Random(6), 100_000)]
    actual = collect_segmentations(spark, codec, [*texts, None, "a▁b"], 3)
    assert [(text, round_trip) for text, _, round_trip in actual[-2:]] == [
        (None, None),
        ("a▁b", False),
    ]
    assert actual[0][1] == [{"score": 0.0, "ids": []}] and actual[5] == actual[6]
    for text, paths, round_trip in actual[:-2]:
        assert round_trip and {library.decode(path["ids"]) or "" for path in paths} == {
            text
        }
    assert collect_segmentations(spark, codec, [], 3) == []
    assert collect_segmentations(spark, codec, [None], 3) == [(None, None, None)]


def test_decode_matches_sentencepiece(spark, codec, library):
    id_lists = [library.encode(text) for text in ("Hello  wörld\n", " lead", "🧿")] + [
        [1, *library.encode("a b"), 2]
    ]
    edge_cases = {
        None: None,
        (): "",
        (258,): "�",
        (0,): " ⁇ ",
        (99_999,): " ⁇ ",
        (None,): " ⁇ ",
    }
    df = create_literal_df(
        spark, [(ids,) for ids in [*id_lists, *edge_cases]], "ids array<int>"
    )
    assert [text for (text,) in tuples(df.select(codec.decode("ids")))] == [
        *library.decode(id_lists),
        *edge_cases.values(),
    ]


def test_encoding_round_trips_on_documents_table(spark, data_dir, library):
    result = records(piece_segmentations(spark, data_dir))
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert {row["doc_id"]: library.decode(row["ids"]) for row in result} == texts
    assert all(row["round_trip"] for row in result)
