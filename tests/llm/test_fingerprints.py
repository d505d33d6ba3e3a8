import random

import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import random_text
from tests.support import evaluate, tuples
from trustlake.llm.fingerprints import GEAR_TABLE, containment, fingerprint
from trustlake.operators.groups import create_literal_df


def reference_chunks(text: str | None) -> set[bytes]:
    """Split the text into content-defined chunks byte by byte, resetting the rolling hash at each boundary."""
    chunks, chunk, rolling_hash = set(), b"", 0
    for byte in (text or "").encode():
        chunk = chunk + bytes([byte])
        rolling_hash = (rolling_hash * 2 + int(GEAR_TABLE[byte])) % 65536
        if (
            len(chunk) == 256
            or len(chunk) >= 16
            and rolling_hash < (512 if len(chunk) < 64 else 2048)
        ):
            chunks.add(chunk)
            chunk, rolling_hash = b"", 0
    return chunks | {chunk} - {b""}


def contained(part, whole):
    return containment(fingerprint(part), fingerprint(whole))


def test_fingerprint_matches_reference_chunking(spark):
    rng = random.Random(12)
    texts = [
        None,
        "",
        "x",
        "a" * 1000,
        *[random_text(rng, num_words, "ol") for num_words in (3, 10, 50, 400, 40_000)],
    ]
    for text, fingerprint_hex in evaluate(spark, fingerprint, texts).items():
        entries = (
            f"{xxh3_64_intdigest(chunk) >> 16:012x}{len(chunk):04x}"
            for chunk in reference_chunks(text)
        )
        assert fingerprint_hex == "".join(sorted(entries))


def test_containment_is_length_weighted_and_shift_resistant(spark):
    rng = random.Random(13)
    text = random_text(rng, 2000)
    other = random_text(rng, 2000)
    expected = {
        (text, f"x{text}"): 1,
        (text, other + text): 1,
        (other + text, text): 0.5,
        (text, other): 0,
    }
    for (part, whole), score in evaluate(spark, contained, list(expected)).items():
        assert score == sum(
            map(len, reference_chunks(part) & reference_chunks(whole))
        ) / sum(map(len, reference_chunks(part)))
        assert score == pytest.approx(expected[part, whole], abs=0.05)


def test_handles_edge_cases(spark):
    expected = {(None, ""): 1.0, ("", "a"): 0.0, ("a", None): 0.0, ("a", "a"): 1.0}
    assert evaluate(spark, contained, list(expected)) == expected
    docs = create_literal_df(spark, [("twice", 1)] * 2, "text string, fingerprint int")
    first, second = tuples(docs.select(fingerprint("text")))
    assert first == second and tuples(docs.limit(0).select(fingerprint("text"))) == []
