"""Similarity join of documents on their word shingles, by chosen paths.

Each text is the set of its five-word shingles. In a run, a text goes to the
buckets of a few shingles, drawn by hash so that texts which share a shingle draw
it together; the rarer the shingles two texts share, the less likely they meet. A
bucket with too many texts is split again by further shingles of its texts, drawn
by the path that led there. What meets in a small bucket is compared outright.
Runs repeat until a pair at the threshold has met with the wanted probability.

Near copies by the thousand share all their shingles, and no split parts them.
Such a bucket is compared in blocks of bounded size, each a task's work. A pair
that meets more than once counts in the first of its buckets only, which both
texts' lists of buckets tell, so no list of all pairs is ever made. Exact copies
are one text with a count.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.text_arrays import byte_slices, mix, shingles, words
from catalink.sources.tables import fresh_dir, unused_name

SIMILARITY = 0.8
RECALL = 0.999
LEVELS = 3
#: Most texts of a bucket that isn't split again.
SMALL = 8
#: Most texts of a block that is compared at once.
BLOCK_TEXTS = 400
_COLUMNS = 4096


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair at ``similarity`` has met on every level with probability ``recall``."""
    shared, met = 2 / (1 + similarity), 1.0
    for _ in range(LEVELS):
        met = 1 - math.exp(-shared * met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _shingle_sets(texts: pa.Array):
    """``(first text, distinct shingles, firsts)`` slice by slice, shingles as 32-bit hashes."""
    for at, data, offsets in byte_slices(texts):
        hashes, _, firsts = words(data, offsets)
        grams, starts = shingles(hashes, firsts)
        grams = (grams >> np.uint64(32)).astype(np.uint32)
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        order = np.lexsort((grams, text))
        grams = grams[order]
        new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])]) if len(grams) else np.empty(0, bool)
        yield at, grams[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(starts) - 1))])


def _draw(grams, firsts, text, path, similarity: float):
    """``(rows, paths)``: for each row (a text on a path), the paths that go on from it."""
    size = np.diff(firsts)[text]
    row = np.repeat(np.arange(len(text)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(firsts[text], size)
    drawn = mix(grams[place].astype(np.uint64) ^ path[row])
    limit = np.minimum(1 / (similarity * np.maximum(size, 1)), 1.0) * 2.0**53
    chosen = np.flatnonzero((drawn >> np.uint64(11)).astype(np.float64) < limit[row])
    return row[chosen], mix(drawn[chosen] + path[row[chosen]])


def _paths(batches, runs: int, similarity: float):
    seeds = mix(np.arange(1, runs + 1, dtype=np.uint64))
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for at, grams, firsts in _shingle_sets(batch.column(1)):
            found = []
            for seed in seeds:
                text = np.arange(len(firsts) - 1)
                row, one = _draw(grams, firsts, text, np.full(len(text), seed), similarity)
                text = text[row]
                second, two = _draw(grams, firsts, text, one, similarity)
                third, three = _draw(grams, firsts, text[second], two, similarity)
                # a path that ends early still counts in the buckets before
                levels = [(text[second][third], one[second][third], two[third], three)]
                for level, kept in ((2, np.setdiff1d(np.arange(len(second)), third)), (1, np.setdiff1d(np.arange(len(text)), second))):
                    none = np.zeros(len(kept), np.uint64)
                    levels.append((text[second][kept], one[second][kept], two[kept], none) if level == 2 else (text[kept], one[kept], none, none))
                found += levels
            text, *path = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch([pa.array(keys[at + text]), *(pa.array(p.view(np.int64)) for p in path)], ["key", "one", "two", "three"])


def _leaves(paths: DataFrame, small: int) -> DataFrame:
    """``(leaf, key, size)``: the last bucket of each path, and how many texts it has.

    Near copies often meet again in a bucket of just the same texts; one of these
    buckets stands for all.
    """
    left, rows, ends = paths, [], []
    for level, following in (("one", "two"), ("two", "three"), ("three", None)):
        rows.append(left.select(F.col(level).alias("leaf"), "key").distinct())
        texts = F.struct(F.bit_xor("key"), F.bit_xor(F.xxhash64("key")))
        sizes = rows[-1].groupBy("leaf").agg(F.count(F.lit(1)).alias("size"), texts.alias("texts")).where("size > 1")
        ends.append(sizes.where(F.col("size") <= small) if following else sizes)
        if following:
            full = sizes.where(F.col("size") > small).select(F.col("leaf").alias(level))
            left = left.join(full, level, "left_semi").where(F.col(following) != 0)
    one = reduce(DataFrame.unionAll, ends).groupBy("size", "texts").agg(F.min("leaf").alias("leaf"))
    return reduce(DataFrame.unionAll, rows).join(one.select("leaf", "size"), "leaf")


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``."""
    values = np.concatenate([*a, *b])
    out = np.zeros((len(a), len(b)), np.float32)
    distinct, of, n = np.unique(values, return_inverse=True, return_counts=True)
    column = np.cumsum(n > 1) - 1
    own = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    kept = n[of] > 1
    own, column = own[kept], column[of][kept]
    order = np.argsort(column, kind="stable")
    own, column = own[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(a) + len(b), min(_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        held[own[lo:hi], column[lo:hi] - start] = 1
        out += held[: len(a)] @ held[len(a) :].T
    return out


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """``(key, links, root)`` of the texts in one block of a bucket that have a link which no earlier bucket has."""
    leaf, first, second = (table[c][0].as_py() for c in ("leaf", "low", "high"))
    table = table.sort_by("key")
    keys, copies, block = (table[c].to_numpy() for c in ("key", "copies", "block"))
    links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
    a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
    earlier = [np.array([x for x in found if x < leaf], np.int64) for found in table["leaves"].to_pylist()]
    pick = lambda items, at: [items[k] for k in at]
    new = a[:, None] != b[None, :]
    if new.any():
        new &= _common(pick(earlier, a), pick(earlier, b)) == 0
    if new.any():
        a, b, new = a[new.any(1)], b[new.any(0)], new[new.any(1)][:, new.any(0)]
        sets = [np.frombuffer(s, np.uint32) for s in table["grams"].to_pylist()]
        size = np.array([len(s) for s in sets], np.float32)
        both = _common(pick(sets, a), pick(sets, b))
        new &= both >= np.float32(similarity) * (size[a][:, None] + size[b][None, :] - both) - 1e-3
        links[a] += new @ copies[b]
        if first != second:
            links[b] += copies[a] @ new
        i, j = np.nonzero(new)
        i, j = a[i], b[j]
        while True:  # the least text of each group of linked ones
            before = root.copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            root = root[root]
            if (root == before).all():
                break
    linked = np.flatnonzero(links)
    return pa.table({"key": keys[linked], "links": links[linked], "root": keys[root[linked]]})


def linked_classes(edges: DataFrame) -> DataFrame:
    """``(key, class)``: the least key that each key is linked with over any number of links."""
    spark, schema = edges.sparkSession, "key long, class long"
    both = edges.unionAll(edges.select("root", "key")).toDF("key", "other").where("key != other").distinct()
    path = fresh_dir(spark, "links")
    both.write.parquet(path)
    both = spark.read.schema("key long, other long").parquet(path)
    labels = both.groupBy("key").agg(F.least("key", F.min("other")).alias("class"))
    while True:
        path = fresh_dir(spark, "classes")
        labels.write.parquet(path)
        labels = spark.read.schema(schema).parquet(path)
        near = both.join(labels.toDF("other", "near"), "other").groupBy("key").agg(F.min("near").alias("near"))
        if not labels.join(near, "key").where("near < class").limit(1).count():
            return labels
        closer = labels.join(near, "key").select("key", F.least("class", "near").alias("class"))
        # and on to the label of the label
        labels = closer.join(closer.toDF("class", "next"), "class", "left").select("key", F.least("class", F.coalesce("next", "class")).alias("class"))


def _text_key() -> F.Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, small: int = SMALL) -> DataFrame:
    """``(doc_id, class_id, links)``, one row per row of ``docs (doc_id, text)``.

    ``links`` counts the other rows whose shingles have at least the given Jaccard
    similarity, exact copies included; ``class_id`` is the least ``doc_id`` that a
    row is linked with over any number of links, its own without a link. A text of
    fewer than five words has one shingle of them all; one without words is linked
    with its exact copies only. Null texts count as empty. Rows with a null id take
    part, and a class of such rows alone has a null ``class_id``.
    """
    return _similar_texts(docs, similarity, recall, small).select("doc_id", "class_id", "links")


def _similar_texts(docs: DataFrame, similarity: float, recall: float = RECALL, small: int = SMALL) -> DataFrame:
    """As ``similar_documents``, with the hash of each row's text (``key``) and of one text of its class (``class``)."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", _text_key())
    path = fresh_dir(spark, "texts")
    rows.groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies")).write.parquet(path)
    texts = spark.read.schema("key long, least long, copies long").parquet(path)
    runs = runs_for(similarity, recall)
    path = fresh_dir(spark, "paths")
    schema = "key long, one long, two long, three long"
    rows.select("key", "text").mapInArrow(lambda b: _paths(b, runs, similarity), schema).write.parquet(path)
    paths = spark.read.schema(schema).parquet(path)
    # most texts meet no other in most buckets
    shared = paths.groupBy("one").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("one")
    path = fresh_dir(spark, "shared-paths")
    paths.join(shared, "one", "left_semi").distinct().write.parquet(path)
    path, paths = fresh_dir(spark, "buckets"), spark.read.schema(schema).parquet(path)
    _leaves(paths.select("key", "one", "two", "three"), small).write.parquet(path)
    leaves = spark.read.schema("leaf long, key long, size long").parquet(path)

    def sets(batches):
        for batch in batches:
            for at, grams, firsts in _shingle_sets(batch.column(3)):
                part = batch.slice(at, len(firsts) - 1)
                cut = [grams[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
                yield pa.record_batch([*part.columns[:3], pa.array(cut, pa.binary())], ["key", "copies", "leaves", "grams"])

    # one row of each text that meets another: that with the least id, or any row without an id
    met = leaves.groupBy("key").agg(F.collect_set("leaf").alias("leaves")).join(texts, "key")
    known_schema = "key long, copies long, leaves array<long>, grams binary"
    one = rows.alias("r").join(met.alias("m"), (F.col("r.key") == F.col("m.key")) & F.col("r.doc_id").eqNullSafe(F.col("m.least")))
    one = one.select("r.key", "copies", "leaves", "r.text").dropDuplicates(["key"])
    path = fresh_dir(spark, "shingles")
    one.mapInArrow(sets, known_schema).write.parquet(path)
    known = spark.read.schema(known_schema).parquet(path)

    # a bucket of n blocks has a task for each two of them
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    placed = leaves.withColumn("block", F.pmod(F.xxhash64("key", "leaf"), blocks)).select(
        "leaf", "key", "block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    cells = placed.select("leaf", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    result = "key long, links long, root long"
    path = fresh_dir(spark, "compared")
    cells.join(known, "key").groupBy("leaf", "low", "high").applyInArrow(lambda t: _compare(t, similarity), result).write.parquet(path)
    compared = spark.read.schema(result).parquet(path)
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    classes = linked_classes(compared.select("key", "root"))
    own = texts.join(links, "key", "left").join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    least = own.groupBy("class").agg(F.min("least").alias("class_id"))
    found = own.join(least, "class").select("key", "class", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return rows.select("doc_id", "key").join(found, "key")


def drop_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The row with the least ``doc_id`` of each class of similar documents, with all its columns.

    Rows with a null ``doc_id`` stay. Different documents under one id each stay.
    """
    key = unused_name(docs, "_key")
    rows = _similar_texts(docs, similarity).where("doc_id IS NOT NULL")
    kept = rows.groupBy("class").agg(F.min(F.struct("doc_id", F.col("key").alias(key))).alias("first")).select("first.*")
    first = docs.where("doc_id IS NOT NULL").withColumn(key, _text_key()).join(kept, ["doc_id", key], "left_semi")
    return first.dropDuplicates(["doc_id", key]).select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
