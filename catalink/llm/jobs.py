"""Jobs over the ``documents`` table, each ``run_<name>(spark, base_dir)``.

They apply the operators of this package with production parameters to whole
tables. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm.bottom_k import resemblance, sketch_texts, to_string
from catalink.llm.chosen_path import similar_documents
from catalink.llm.fill_middle import fill_in_middle, restored_text
from catalink.llm.line_quality import add_quality, train
from catalink.llm.next_documents import apply_with_next
from catalink.llm.ngram_trie import score_texts
from catalink.llm.packed_ids import read_packed_ids, write_packed_ids
from catalink.llm.personal_data import KINDS, find_personal_data
from catalink.llm.site_spread import remove_spread_lines
from catalink.llm.source_audit import source_divergence
from catalink.llm.source_mix import mix_sources, plain_share, word_count
from catalink.llm.string_tiling import find_leaks
from catalink.llm.suffix_repeats import repeated_passages
from catalink.llm.token_ids import encode_documents
from catalink.llm.window_packing import pack_documents
from catalink.operators.scan import running_total
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir, read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    pieces = pack_documents(encode_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packed_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as bit-packed token files in ascending ``doc_id`` order, read back."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    path = fresh_dir(spark, "token-files")
    write_packed_ids(encode_documents(ordered, tokenizer_file("byte_bpe_50k.json"), end_id=0), path, vocabulary=50257)
    back = read_packed_ids(spark, path)
    return back.select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability under the n-gram model and under word counts alone.

    Both learn from six sevenths of the documents, chosen by a checksum of the
    id; ``held_out`` marks the others.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_texts(docs.select("doc_id", "text", (~held_out).alias("training")))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, whole or in shuffled parts."""
    return find_leaks(read_table(spark, base_dir, "documents", ["doc_id", "text"]), read_table(spark, base_dir, "benchmark"))


def run_spread_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that many sources repeat."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "source", "text"])
    return remove_spread_lines(docs).select("doc_id", "removed_lines", "text")


def _edited_fingerprints(rows: pa.Table, own: int) -> pa.Table:
    """Fingerprints of the first ``own`` rows, of their edited texts, and how alike they are."""
    texts = rows["text"].to_pylist()
    edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts[:own], [*texts[1:], texts[0]], strict=False)]
    sketches, changed = sketch_texts(rows["text"].combine_chunks()), sketch_texts(pa.array(edited, pa.string()))
    following = [*sketches[1:], sketches[0]]
    return pa.table({
        "doc_id": rows["doc_id"].slice(0, own),
        "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [to_string(s) for s in sketches[:own]],
        "edited_fingerprint": [to_string(s) for s in changed],
        "near_edited": [resemblance(a, b) for a, b in zip(sketches, changed, strict=False)],
        "near_next": [resemblance(a, b) for a, b in zip(sketches[:own], following, strict=False)],
    })


def run_document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    The edit replaces the last third of a text by the beginning of the document
    with the next lower id; it shows how the fingerprints follow a change.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return apply_with_next(docs, _edited_fingerprints, schema)


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that shares a passage of 50 words or more with another, and where."""
    return repeated_passages(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def run_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near copies and how many it has."""
    return similar_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def run_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled ones.

    A checksum of the id chooses the third that ``held_out`` marks.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out), read_table(spark, base_dir, "labels", ["doc_id", "quality"]))
    scored = add_quality(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_personal_data(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    counts = [F.col(f"base_counts.{k}").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    every = [F.col(f"counts.{k}").alias(f"n_all_{k}") for k in KINDS]
    total = sum((F.col(f"counts.{k}") for k in KINDS), F.lit(0)).alias("n_all")
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans", total, *every)


def run_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored, as checksums."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    made = fill_in_middle(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    restored = F.sha2(restored_text("output", "form"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), restored.alias("restored_sha256"))


def run_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every source differs from the others of its language, and by which terms."""
    return source_divergence(read_table(spark, base_dir, "documents", ["lang", "source", "text"]))


#: Weights of the sources in alphabetical order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a training mix takes from every document, plainer prose first."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "source", "text"])
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), plain_share("text").alias("quality"))
    sized = stage_table(sized, fresh_dir(spark, "document-sizes"))
    place = running_total(sized.select("source").distinct(), [F.asc_nulls_last("source")], F.lit(1), "place")
    weights = place.select("source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("place") % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight"))
    return mix_sources(sized, weights).select("doc_id", "size", "source_size", "target", "taken")
