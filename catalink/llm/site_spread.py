"""Remove lines that many sites repeat: menus, notices, licence lines.

Copied documents repeat all their lines on many sites too. So texts are grouped
with their near copies first, and a group counts as one text: boilerplate is what
stands on enough sites and in enough texts that aren't copies of each other,
however often it is copied and whatever lines surround it.

Near copies are found by min-hashes of five-word shingles. Texts that agree in a
band of them are compared by all of them. Each distinct line has two HyperLogLog
sketches, merged by the aggregation: of its sites and of its groups. A line whose
estimate lies too near the threshold to tell gets exact distinct counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.chosen_path import linked_classes
from catalink.llm.text_arrays import byte_slices, mix, shingles, words
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir, unused_name

#: Sites, and texts that aren't copies of each other, from which on a line is boilerplate.
MIN_SITES = 5
#: Least estimated Jaccard similarity of near copies. Two copies of one text, each
#: four fifths the same as it, are about two thirds the same as each other.
COPY_SIMILARITY = 0.6
#: Bands of min-hashes, and the min-hashes of each.
BANDS, BAND_HASHES = 40, 6

_LOG_K = 10
#: Relative error of a sketch that is left to exact counts: four standard errors.
_MARGIN = 4 * 1.04 / 2 ** (_LOG_K / 2)


def _key(line: str) -> str:
    """SQL for a line's hash without case and outer white space; null for blank lines."""
    return f"CASE WHEN {line} RLIKE '\\\\S' THEN xxhash64(lower(trim(BOTH ' \\t\\r' FROM {line}))) END"


#: The hashes of a text's distinct lines.
_KEYS = f"array_distinct(filter(transform(split(text, '\\n'), x -> {_key('x')}), x -> x IS NOT NULL))"


def min_hashes(grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A row of min-hashes for each text, which must have a shingle: the least hash in each bin."""
    size, n = BANDS * BAND_HASHES, len(firsts) - 1
    none = np.uint64(2**64 - 1)
    least = np.full(n * size, none)
    text = np.repeat(np.arange(n), np.diff(firsts))
    np.minimum.at(least, text * size + (grams % np.uint64(size)).astype(np.int64), grams)
    least = least.reshape(n, size)
    # an empty bin takes the next full one's, changed by the distance
    twice = np.where(np.tile(least != none, 2), np.arange(2 * size), 2 * size)
    full = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :size]
    return mix(np.take_along_axis(least, full % size, 1) + (full - np.arange(size)).astype(np.uint64))


def _sketches(batches):
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for at, data, offsets in byte_slices(batch.column(1)):
            hashes, _, firsts = words(data, offsets)
            grams, starts = shingles(hashes, firsts)
            own = np.flatnonzero(np.diff(starts))
            if not len(own):
                continue
            least = min_hashes(grams, np.append(starts[own], starts[-1]))
            band = np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_HASHES):
                band = mix(band + least[:, k::BAND_HASHES])
            bytes_ = [row.tobytes() for row in least.astype(np.uint8)]
            ends = np.arange(0, band.size + 1, BANDS, dtype=np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(band.ravel().view(np.int64)))
            yield pa.record_batch([pa.array(keys[at + own]), bands, pa.array(bytes_, pa.binary())], ["key", "bands", "sketch"])


def _alike(batches):
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).mean(1) >= COPY_SIMILARITY))


def near_copies(docs: DataFrame) -> DataFrame:
    """``(key, class)`` for texts with near copies: the text's ``xxhash64`` and the least one of its group."""
    spark, schema = docs.sparkSession, "key long, bands array<long>, sketch binary"
    path = fresh_dir(spark, "text-sketches")
    docs.select(F.xxhash64("text").alias("key"), "text").mapInArrow(_sketches, schema).dropDuplicates(["key"]).write.parquet(path)
    sketches = spark.read.schema(schema).parquet(path)
    bands = sketches.select("key", F.explode("bands").alias("band"))
    roots = bands.groupBy("band").agg(F.min("key").alias("root"), F.max("key").alias("last")).where("root < last").select("band", "root")
    met = bands.join(roots, "band").where("key != root").select("key", "root").distinct()
    pairs = met.join(sketches.select("key", F.col("sketch").alias("own")), "key").join(sketches.select(F.col("key").alias("root"), "sketch"), "root")
    return linked_classes(pairs.select("key", "root", "own", "sketch").mapInArrow(_alike, "key long, root long"))


def spread_lines(docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``(line)``: the hashes of boilerplate lines in ``docs (text, <site_col>)``.

    Null sites count for none; null and empty texts have no lines.
    """
    spark = docs.sparkSession
    path, schema = fresh_dir(spark, "text-lines"), "site string, copy long, keys array<long>"
    texts = docs.select(F.col(site_col).cast("string").alias("site"), F.xxhash64("text").alias("key"), F.expr(_KEYS).alias("keys"))
    texts = texts.where("size(keys) > 0").dropDuplicates(["key", "site"]).join(near_copies(docs), "key", "left")
    texts.select("site", F.coalesce("class", "key").alias("copy"), "keys").write.parquet(path)
    lines = spark.read.schema(schema).parquet(path).select("site", "copy", F.explode("keys").alias("line"))
    path = fresh_dir(spark, "line-spread")
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(_LOG_K)))
    least = min_sites * (1 - _MARGIN)
    (
        lines.groupBy("line").agg(estimate("site").alias("sites"), estimate("copy").alias("copies"))
        .where((F.col("sites") >= least) & (F.col("copies") >= least))
        .write.parquet(path)
    )
    found = spark.read.schema("line long, sites long, copies long").parquet(path)
    unsure = F.least("sites", "copies") <= min_sites + F.ceil(F.lit(min_sites * _MARGIN))
    # distinct pairs first, so that no task gathers a common line's rows
    asked = lines.join(found.where(unsure).select("line"), "line").select("line", F.explode(F.array(
        F.struct(F.lit(True).alias("is_site"), F.xxhash64("site").alias("value"), F.col("site").isNotNull().cast("long").alias("one")),
        F.struct(F.lit(False).alias("is_site"), F.col("copy").alias("value"), F.lit(1).cast("long").alias("one")),
    )).alias("x")).select("line", "x.*").distinct()
    exact = asked.groupBy("line").agg(
        F.sum(F.when(F.col("is_site"), F.col("one"))).alias("sites"),
        F.sum(F.when(~F.col("is_site"), F.col("one"))).alias("copies"),
    )
    decided = found.where(~unsure).unionByName(exact)
    return decided.where((F.col("sites") >= min_sites) & (F.col("copies") >= min_sites)).select("line")


def remove_spread_lines(docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES, removed_col: str = "removed_lines") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number (int) in ``removed_col``.

    Every row stays, repeated rows too, also if no line is left (its text is
    then empty). Null texts stay null with none removed. Other columns stay; a
    column of ``docs`` named ``removed_col`` is replaced.
    """
    docs = docs.drop(removed_col)
    spread = spread_lines(docs, site_col, min_sites)
    # equal texts lose the same lines, so each distinct text is looked up once
    own = docs.select(F.xxhash64("text").alias("_text"), F.expr(_KEYS).alias("keys")).dropDuplicates(["_text"])
    lost = own.select("_text", F.explode("keys").alias("line")).join(spread, "line").groupBy("_text").agg(F.collect_set("line").alias("_lost"))
    # as a table, so that adaptive execution can split the copies of a text over tasks
    lost = stage_table(lost, fresh_dir(docs.sparkSession, "lost-lines"))
    key, gone, left = (unused_name(docs, name) for name in ("_text", "_lost", "_left"))
    joined = docs.withColumn(key, F.xxhash64("text")).join(lost.toDF(key, gone), key, "left")
    kept = joined.withColumn(left, F.expr(f"filter(split(text, '\\n'), x -> NOT coalesce(array_contains({gone}, {_key('x')}), false))"))
    removed = F.when(F.col(gone).isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(left))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return kept.withColumn(removed_col, removed).withColumn("text", text).select(*docs.columns, removed_col)
