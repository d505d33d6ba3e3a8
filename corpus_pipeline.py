"""Turn raw documents into training tokens: filter by language, deduplicate, mix the sources and tokenize.

Each stage consumes the full output of the previous one. All stages except the last preserve the input schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from trustlake.llm.jaccard import JaccardJoin
from trustlake.llm.language import LanguageModel
from trustlake.llm.line_dedup import dedup_lines
from trustlake.llm.mixing import Mixer
from trustlake.llm.pieces import SentencePieceCodec
from trustlake.llm.queries import (
    PIECE_MODEL,
    read_table,
    rotating_weights,
    resolve_tokenizer_path,
)
from trustlake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents without a confident language prediction, using a model trained on the rows that have a ``lang``.

    Null texts and texts without letters are dropped, as is every row if no document is labelled.
    Duplicate rows get the same prediction.
    """
    return docs.filter(LanguageModel.fit(docs).identify("text")["accepted"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Rows with no lines removed, including null and empty texts,
    are unchanged.
    """
    deduped = dedup_lines(docs.select("doc_id", "text", _pack_row(docs)))
    deduped = deduped.filter(r"lines_removed = 0 OR text RLIKE '\\S'")
    n_chars = expr("if(lines_removed = 0, row.n_chars, length(text))")
    return _unpack_row(
        deduped.withColumn("row", col("row").withField("n_chars", n_chars))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words and rows with a null id are all kept. Rows that share an id are deduplicated to one.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input's word count as the budget. Emit one row per draw.

    Texts without words are dropped. A null source is treated as a separate source, and duplicate rows count as
    one document.
    """
    return _unpack_row(
        Mixer(rotating_weights).mix(
            docs.select("doc_id", "source", "text", _pack_row(docs))
        )
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece ``ids`` and the next best segmentations. Both are null for a null text."""
    encoded = SentencePieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL)).encode(
        "text"
    )
    return docs.select("doc_id", "lang", "source", encoded.alias("best")).select(
        "doc_id", "lang", "source", "best.*"
    )


def _pack_row(docs: DataFrame) -> Column:
    """Pack the row into a struct so that its column names can't collide with those an operator adds."""
    return struct(docs["*"]).withField("text", lit("")).alias("row")


def _unpack_row(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``. What each hands on is stored under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
