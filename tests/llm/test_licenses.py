import random
import re
import textwrap

import numpy as np

from tests.llm.corpus import mutate_text, random_text, read_table_rows
from tests.support import evaluate, records, tuples
from trustlake.llm.license_texts import TEMPLATES
from trustlake.llm.licenses import align, license_matches, winnow
from trustlake.llm.queries import license_scan
from trustlake.operators.groups import create_literal_df


def test_winnow_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(17).integers(0, 50, 400)
    expected = {
        max(range(start, start + 4), key=lambda index: (-hashes[index], index))
        for start in range(397)
    }
    assert set(winnow(hashes, 4)) == expected and len(expected) < 200


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(18)
    for template, words in (
        (rng.choices(range(4), k=12), rng.choices(range(4), k=20)) for _ in range(100)
    ):
        scores = np.zeros((13, 21), int)
        for row, column in np.ndindex(12, 20):
            diagonal = scores[row, column] + (
                2 if template[row] == words[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
        assert align(template, words, 0, 20)[0] == scores.max()


def test_distinguishes_similar_license_templates(spark):
    rng = random.Random(19)
    commented = {
        textwrap.indent(textwrap.fill(template.text.upper(), 50), " * "): template
        for template in TEMPLATES
    }
    texts = {
        f"{random_text(rng, 30, 'ol')}\n{text}\n{random_text(rng, 30)}": template
        for text, template in commented.items()
    }
    for text, matches in evaluate(spark, license_matches, list(texts)).items():
        assert [
            (match["license"], match["kind"], match["coverage"]) for match in matches
        ] == [(*texts[text][:2], 1.0)]


def test_reports_coverage_and_spans(spark):
    rng = random.Random(20)
    mit_text = " ".join(TEMPLATES[0].text.split())
    # Synthetic test data: a license with ten words changed and a clause added, half a license, and a fictional one.
    altered = mutate_text(rng, mit_text, 10).replace(
        " without ", " on any day of the week without ", 1
    )
    two_notices = "Ünï 李🧿 “All rights reserved.” é\nLicensed under CC BY-NC 4.0."
    texts = [
        altered,
        mit_text[: len(mit_text) // 2],
        "Released under the Walrus License.",
        two_notices,
    ]
    actual = evaluate(spark, license_matches, texts)
    assert [
        (match["license"], 0.9 < match["coverage"] < 0.95) for match in actual[altered]
    ] == [("MIT", True)]
    assert [
        (match["license"], 0.45 < match["coverage"] < 0.55)
        for match in actual[texts[1]]
    ] == [("MIT", True)]
    assert actual[texts[2]] == []
    spans = [
        two_notices[match["start"] : match["end"]] for match in actual[two_notices]
    ]
    assert spans == ["All rights reserved", "Licensed under CC BY-NC 4.0"]


def test_matches_full_license_across_long_inserted_clauses(spark):
    rng, expected = random.Random(25), {}
    # Synthetic test data: licenses with one or two clauses of random words inserted, each alone and twice in a row.
    for template in TEMPLATES[:4]:
        words = template.text.rstrip(".").split()
        for first_len, second_len in [(17, 0), (60, 0), (25, 25)]:
            text = " ".join(
                [
                    *words[:45],
                    random_text(rng, first_len),
                    *words[45:75],
                    random_text(rng, second_len),
                    *words[75:],
                ]
            )
            expected[text] = [(template.license, 1.0, 0, len(text))]
            expected[f"{text} {text}"] = [
                *expected[text],
                (template.license, 1.0, len(text) + 1, 2 * len(text) + 1),
            ]
    for text, matches in evaluate(spark, license_matches, list(expected)).items():
        actual = [
            (match["license"], match["coverage"], match["start"], match["end"])
            for match in matches
        ]
        assert actual == expected[text]


def test_reports_long_fragments_and_nested_notices(spark):
    rng = random.Random(26)
    mit_text = TEMPLATES[0].text
    grant = mit_text[: mit_text.index("THE SOFTWARE IS")]
    disclaimer = mit_text[mit_text.index("THE SOFTWARE IS") :]
    coverages = [
        ("MIT", len(re.findall(r"\w+", part)) / len(re.findall(r"\w+", mit_text)))
        for part in (grant, disclaimer)
    ]
    # Synthetic test data: a license split into distant fragments, and one with a notice inside an inserted clause.
    fragmented = f"{grant} {random_text(rng, 1000)} {disclaimer}"
    nested = f"{grant} 李 {random_text(rng, 20)} All rights reserved. é {random_text(rng, 20)} {disclaimer}"
    expected = {
        grant: coverages[:1],
        fragmented: coverages,
        nested: [("MIT", 1.0), ("All-Rights-Reserved", 1.0)],
    }
    actual = evaluate(spark, license_matches, list(expected))
    assert {
        text: [(match["license"], match["coverage"]) for match in actual[text]]
        for text in actual
    } == expected
    assert [nested[match["start"] : match["end"]] for match in actual[nested]] == [
        nested[:-1],
        "All rights reserved",
    ]


def test_handles_edge_cases(spark):
    counts = {
        None: 0,
        "": 0,
        "all rights": 0,
        "reserved": 0,
        "All rights reserved. " * 2000: 2000,
    }
    counts[
        f"{random_text(random.Random(21), 300_000)} Released under the MIT License"
    ] = 1
    assert {
        text: len(matches)
        for text, matches in evaluate(spark, license_matches, list(counts)).items()
    } == counts
    docs = create_literal_df(
        spark, [("All rights reserved", 1)] * 2, "text string, license int"
    )
    first, second = tuples(docs.select(license_matches("text")))
    assert (
        first == second and tuples(docs.limit(0).select(license_matches("text"))) == []
    )


def test_license_scan_matches_phrase_search_on_documents_table(spark, data_dir):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license",
        "MIT": "mit license",
    }
    phrases |= {
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "general public license, version 3",
    }
    expected = {
        row["doc_id"]: sorted(
            license
            for license, phrase in phrases.items()
            if phrase in row["text"].lower()
        )
        for row in read_table_rows(data_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["licenses"] for row in records(license_scan(spark, data_dir))
    } == expected
