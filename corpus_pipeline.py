"""Prepare a document corpus for language-model training, from raw documents to token ids.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and applies every stage; the tables
``labels`` and ``benchmark`` are read from the same folder.

Each stage takes what the one before it kept, whole. All but the last return the columns of
``documents``, so stages can be left out or run on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsheet.llm import bpe, decontamination, repeats, similar_texts, toxicity
from capsheet.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, fitted on the labelled ones, finds toxic."""
    model = toxicity.fit_from_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model, score="__toxicity").where(f"__toxicity < {toxicity.THRESHOLD}").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies (five-word shingles, 80 % alike)."""
    return similar_texts.keep_one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that stand elsewhere too."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.expr("CAST(char_length(text) AS BIGINT)")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers), ``n_tokens``, and whether decoding gives the text again."""
    decoded = bpe.encode_and_decode(docs, bpe.load_vocabulary())
    return decoded.selectExpr(*[f"`{c}`" for c in docs.columns], "token_ids", "CAST(octet_length(token_ids) / 4 AS BIGINT) AS n_tokens",
                              "decoded_text = coalesce(text, '') AS round_trips")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
