"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from collections import Counter
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, min_by, pmod, xxhash64

from trustlake.llm.batches import WorkerSingleton, map_texts, encode_utf8

UNDETERMINED = "und"

# A column with more distinct labels is not a language column. This also bounds what is collected and broadcast.
MAX_LANGUAGES = 500

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "margin": pa.float64(), "accepted": pa.bool_()}
)

# A long text would mostly match itself, so it is compressed in chunks of this size and the sizes are summed.
_CHUNK_BYTES = 2048

# Shorter matches occur by chance in any language, and cost about as much as the literals they replace.
_MIN_MATCH_LENGTH = 5

_ASCII_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content Zstandard dictionary for each language, the most common language first.

    A dictionary holds distinct words rather than running text. This keeps the model from memorising a foreign-language
    passage quoted in a sampled document and then misclassifying every other text that quotes it.
    """

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        text: str = "text",
        lang: str = "lang",
        samples: int = 256,
        excerpt: int = 512,
    ) -> Self:
        """Fit on a bounded sample: the middle ``excerpt`` characters of up to ``samples`` texts per language.

        Texts are hashed into ``samples`` buckets, each keeping the text with the lowest hash. The sample is therefore
        reduced map-side and is unaffected by row order and duplicates. Rows with a null label or no letters are
        ignored. An empty table gives a model with no languages.
        """
        docs = labelled.select(col(lang).alias("lang"), col(text).alias("text")).filter(
            "lang IS NOT NULL"
        )
        languages = (
            docs.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{lang} holds more than {MAX_LANGUAGES} languages")

        excerpt_expr = f"substring(text, int(greatest(length(text) - {excerpt}, 0) div 2 + 1), {excerpt}) AS text"
        excerpts = docs.selectExpr("lang", excerpt_expr).filter(
            col("text").rlike(r"\p{L}")
        )
        buckets = excerpts.groupBy("lang", pmod(xxhash64("text"), lit(samples)))
        sample = buckets.agg(min_by("text", xxhash64("text")).alias("text")).toArrow()
        counts = {row.lang: Counter() for row in languages}
        for language, words in zip(
            sample["lang"].to_pylist(),
            _extract_vocabularies(sample["text"].combine_chunks()),
        ):
            counts[language].update(words)
        # Put the most frequent words last, where back-references to them are cheapest.
        return cls(
            {
                name: b" ".join(sorted(sorted(freqs), key=freqs.get))
                for name, freqs in counts.items()
                if freqs
            }
        )

    def identify(
        self, text: Column | str, *, min_margin: float = 0.01, level: int = 6
    ) -> Column:
        """Predict the language of each full text as a struct of ``lang``, ``margin`` and ``accepted``.

        The margin, from 0 to 1, is the fraction of compressed bytes the best language saves over the second best.
        A prediction is accepted if its margin is at least ``min_margin``. Ties go to the more common language, with
        a margin of 0; a single-language model gives a margin of 1. The result is ``und`` and not accepted if the
        text is null or has no letters, or if the model has no languages.
        """
        classifier = WorkerSingleton(
            SparkSession.active(), _LanguageClassifier, self.dictionaries, level
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
            predict = classifier.get().best
            preds = [
                predict(words) if has_letter else None
                for words, has_letter in zip(_extract_vocabularies(texts), letter_mask)
            ]
            rows = [
                (*pred, pred[1] >= min_margin) if pred else (UNDETERMINED, 0.0, False)
                for pred in preds
            ]
            return pa.array(rows, _PREDICTION_TYPE)

        return map_texts(text, predict_batch, _PREDICTION_TYPE)


def _extract_vocabularies(texts: pa.Array) -> list[list[bytes]]:
    """Return each text's distinct lowercase words. Digits, punctuation and repetition carry no language signal."""
    return [
        list(dict.fromkeys(text.translate(_ASCII_LETTERS_ONLY).split()))
        for text in encode_utf8(pc.utf8_lower(texts))
    ]


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes], level: int):
        self._languages = list(dictionaries)
        self._compressors = []
        for content in dictionaries.values():
            params = zstandard.ZstdCompressionParameters.from_level(
                level,
                source_size=_CHUNK_BYTES,
                dict_size=len(content),
                min_match=_MIN_MATCH_LENGTH,
            )
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )

    def best(self, words: list[bytes]) -> tuple[str, float] | None:
        """Return the language whose dictionary compresses the words best, and its margin."""
        if len(self._languages) < 2:
            return (self._languages[0], 1.0) if self._languages else None
        text = b" ".join([b"", *words, b""])
        chunks = [
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]
        best_size, second_best_size = sorted(sizes)[:2]
        return self._languages[sizes.index(best_size)], 1 - best_size / second_best_size
