import random
import zlib
from statistics import mean

import pytest

from tests.llm.corpus import SYLLABLES, random_text, read_table_rows
from tests.support import records
from trustlake.llm.language import LanguageModel
from trustlake.llm.queries import language_predictions
from trustlake.operators.groups import create_literal_df

SCHEMA = "text string, lang string, position int"


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(9)
    rows = [
        (random_text(rng, 80, language), language, 1)
        for language in [*SYLLABLES, "ka"] * 30
    ]
    return [
        *rows,
        *rows[:5],
        (None, "ka", 1),
        ("123", "digits", None),
        ("unlabelled", None, 1),
    ]


@pytest.fixture(scope="module")
def model(spark, labelled) -> LanguageModel:
    return LanguageModel.fit(create_literal_df(spark, labelled, SCHEMA), samples=25)


def verdicts(spark, model: LanguageModel, texts: list, **kwargs) -> list[dict]:
    df = create_literal_df(spark, [(text, "ol", 1) for text in texts], SCHEMA)
    return records(
        df.select(model.identify("text", **kwargs).alias("found")).select("found.*")
    )


def test_identifies_unseen_texts_regardless_of_length_case_and_punctuation(
    spark, model
):
    rng = random.Random(10)
    cases = [
        (random_text(rng, n, language), language)
        for language in SYLLABLES
        for n in (12, 200, 100_000)
    ]
    cases += [
        (text.upper().replace(" ", "!! 7 "), language) for text, language in cases[1::3]
    ]
    predictions = verdicts(spark, model, [text for text, _ in cases])
    assert [(row["lang"], row["accepted"]) for row in predictions] == [
        (language, True) for _, language in cases
    ]


def test_rejects_low_margin_predictions(spark, model):
    rng = random.Random(11)
    greek_text = " ".join("".join(rng.choices("αβγδεζηθ", k=5)) for _ in range(200))
    unknown, tie = verdicts(spark, model, [greek_text, "q"])
    assert not unknown["accepted"] and tie == {
        "lang": "ka",
        "margin": 0.0,
        "accepted": False,
    }
    mixed, monolingual = verdicts(
        spark,
        model,
        [f"{random_text(rng, 90)} {random_text(rng, 90, 'ol')}", random_text(rng, 180)],
        min_margin=0.1,
    )
    assert monolingual["accepted"] and not mixed["accepted"]


def test_texts_without_letters_are_undetermined(spark, model):
    undetermined = {"lang": "und", "margin": 0.0, "accepted": False}
    assert verdicts(spark, model, [None, "", " 12, 3 — 🧿", None]) == [undetermined] * 4
    assert verdicts(spark, model, []) == []
    assert verdicts(
        spark, LanguageModel.fit(create_literal_df(spark, [], SCHEMA)), ["kari"]
    ) == [undetermined]


def test_fit_is_independent_of_row_order(spark, model, labelled):
    assert list(model.dictionaries) == ["ka", "ol", "ру"]
    assert (
        LanguageModel.fit(create_literal_df(spark, labelled[::-1], SCHEMA), samples=25)
        == model
    )


def test_held_out_accuracy_on_documents_table(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    result = records(language_predictions(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in result} == {
        id: zlib.crc32(b"%d" % id) % 5 == 0 for id in labels
    }
    assert (
        mean(
            row["lang_pred"] == labels[row["doc_id"]]
            for row in result
            if row["held_out"]
        )
        >= 0.95
    )
    assert all(0 <= row["score"] <= 1 for row in result)
