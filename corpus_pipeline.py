"""Prepare a table of documents for training: five stages, each written before the next reads it.

``run(spark, base_dir)`` reads ``<base_dir>/documents.parquet`` and returns the
packed sequences; each stage can also be called by itself with the documents it
shall work on. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm.chosen_path import drop_similar
from catalink.llm.jobs import tokenizer_file
from catalink.llm.line_quality import add_quality, train
from catalink.llm.site_spread import remove_spread_lines
from catalink.llm.string_tiling import drop_leaking
from catalink.llm.token_ids import encode_documents
from catalink.llm.window_packing import pack_documents
from catalink.sources.tables import fresh_dir, read_table, unused_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents whose quality is more likely bad than good."""
    model = train(docs, read_table(spark, base_dir, "labels", ["doc_id", "quality"]))
    quality = unused_name(docs, "quality")
    return add_quality(docs, model, quality).where(F.col(quality) >= 0.5).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that many sources repeat. Every document stays."""
    cleaned = remove_spread_lines(docs, removed_col=unused_name(docs, "removed_lines")).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_similar(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return pack_documents(encode_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-").lower())
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
