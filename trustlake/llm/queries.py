"""Run the corpus operators with production settings on a directory of ``documents`` and ``embeddings`` tables."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from trustlake.llm.jaccard import JaccardJoin
from trustlake.llm.language import LanguageModel
from trustlake.llm.licenses import license_matches
from trustlake.llm.line_dedup import dedup_lines
from trustlake.llm.mixing import Mixer, Source
from trustlake.llm.pieces import SentencePieceCodec
from trustlake.llm.token_store import TokenStore
from trustlake.llm.top_k import top_k
from trustlake.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# Token id that marks the end of each document in a token store.
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path under ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether its text round-trips."""
    encoded = SentencePieceCodec(
        spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).encode("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", encoded.alias("best"))
        .select("doc_id", "best.*")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document quotes or references, with the span and coverage of every match."""
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", license_matches("text").alias("matches")
    )
    return scanned.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(words=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with at most three passes per source."""
    return Mixer(rotating_weights, whole_documents=False).account(
        read_table(spark, data_dir, "documents")
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to ``output_dir`` and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    store = TokenStore.write(
        docs, output_dir or new_scratch_path(spark), tokenizer, EOS_TOKEN_ID
    )
    return store.summarise(
        lambda df: df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 5 = 0 AS held_out"
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    scored = docs.select("doc_id", "held_out", model.identify("text").alias("found"))
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.margin AS score",
        "found.accepted",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for every 20th embedding, with components quantized in steps of 1/64."""
    quantize_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(64 * double(x)), NULL)) AS embedding"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across documents, keeping first occurrences and reporting the removed lines."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
