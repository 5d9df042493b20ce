"""How the word use of each source differs from that of other sources in its language.

Every source has a count for each term that its language keeps. The divergence of
two sources adds up ``(p - q)**2 / q`` over all these terms, with smoothed shares
``p`` and ``q`` in billionths, in whole numbers throughout. Most terms are rare in
most sources, so the same few counts meet again and again.

The terms of a language are dealt into blocks. In each, a source's counts are the
leaves of a segment tree over the block's term ids, the most frequent first. Equal
subtrees of any sources are one node. Two trees are compared from the roots down:
each pair of nodes that meet is followed once, with the number of places where it
does, and at the leaves each pair of counts is priced once. Spark adds up the blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir

#: Documents of its language that a term must occur in.
MIN_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Most terms in a block, and most counts of all sources in a block.
BLOCK_TERMS, BLOCK_COUNTS = 16_384, 2_000_000
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 500_000

# letters A-Z in lower case; all other ASCII ends a term
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents; each source also has an empty term."""

    def flush(held: dict):
        for (lang, source), (n, in_docs) in held.items():
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            yield pa.record_batch(
                [pa.array([lang] * len(n)), pa.array([source] * len(n)), terms, pa.array(n.values(), pa.int64()), pa.array([in_docs[t] for t in n], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )

    def run(batches):
        held: dict = defaultdict(lambda: (Counter({b"": 0}), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                n, in_docs = held[lang, source]
                size -= len(n)
                terms = text.encode().translate(_TERMS).split()
                n.update(terms)
                in_docs.update(set(terms))
                size += len(n)
                if size > HELD_TERMS:
                    yield from flush(held)
                    held.clear()
                    size = 0
        yield from flush(held)

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / total)`` by long division, exact up to totals of 9 * 10**15."""
    quotient, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digit
    return quotient + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class SegmentTrees:
    """Segment trees over the rows of a matrix of counts; equal subtrees are one node.

    ``levels[k]`` has the left and right child of each node ``k + 1`` steps above
    the leaves. A leaf is the number of a value in ``values``; the last, -1,
    stands where there is no term.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        self.values, leaves = np.unique(counts, return_inverse=True)
        self.values = np.append(self.values, -1)
        nodes = np.full((len(counts), width), len(self.values) - 1)
        nodes[:, : counts.shape[1]] = leaves.reshape(counts.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        size = len(self.values)
        while nodes.shape[1] > 1:
            keys, up = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append(np.divmod(keys, size))
            nodes, size = up.reshape(len(counts), -1), len(keys)
        self.roots = nodes[:, 0]

    def meetings(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(other, count of one, count of other, places)``: each pair of counts that meets on a term."""
        which, places = np.arange(len(others)), np.ones(len(others), np.int64)
        a, b = np.full(len(others), self.roots[one]), self.roots[others]
        for k in range(len(self.levels) - 1, -1, -1):
            (left, right), below = self.levels[k], len(self.levels[k - 1][0]) if k else len(self.values)
            keys = np.concatenate([(which * below + left[a]) * below + left[b], (which * below + right[a]) * below + right[b]])
            keys, same = np.unique(keys, return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, same, np.concatenate([places, places]))
            places = total
            rest, b = np.divmod(keys, below)
            which, a = np.divmod(rest, below)
        terms = self.values[a] >= 0
        return others[which[terms]], self.values[a[terms]], self.values[b[terms]], places[terms]


def _compare(table: pa.Table, top: int) -> pa.Table:
    """What one block adds to the divergence of each two sources, and each source's most typical terms in it."""
    is_source = pc.is_valid(table["total"])
    sources, rows = table.filter(is_source), table.filter(pc.invert(is_source))
    names, types = sources["source"].combine_chunks(), sources["types"][0].as_py()
    totals = sources["total"].to_numpy()
    terms = rows["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
    counts[pc.index_in(rows["source"].combine_chunks(), names).to_numpy(zero_copy_only=False), terms.indices.to_numpy()] = rows["n"].to_numpy()
    everywhere = counts.sum(axis=0)
    order = np.argsort(-everywhere, kind="stable")  # rare terms side by side have the most subtrees in common
    out = [[], [], [], []]

    def add(source: int, part: str, items: pa.Array, values: np.ndarray) -> None:
        for column, x in zip(out, (pa.repeat(names[source], len(items)), pa.repeat(part, len(items)), items, pa.array(values, pa.int64())), strict=True):
            column.append(x)

    value = np.zeros((len(names), len(names)), np.int64)
    if counts.shape[1]:
        trees = SegmentTrees(counts[:, order])
        for s in range(len(names) - 1):
            other, m, n, places = trees.meetings(s, np.arange(s + 1, len(names)))
            p, q = shares(m, totals[s] + types), shares(n, totals[other] + types)
            np.add.at(value[s], other, _distance(p, q) * places)
            np.add.at(value[:, s], other, _distance(q, p) * places)
    by_name = np.empty(len(terms.dictionary), np.int64)
    by_name[pc.sort_indices(terms.dictionary).to_numpy()] = np.arange(len(by_name))
    typical = shares(everywhere, int(totals.sum()) + types)
    for s in range(len(names)):
        rest = np.flatnonzero(np.arange(len(names)) != s)
        add(s, "pair", names.take(pa.array(rest)), value[s, rest])
        own = np.flatnonzero(counts[s])
        p, q = shares(counts[s, own], totals[s] + types), typical[own]
        own, f = own[p > q], _distance(p, q)[p > q]
        best = np.lexsort([by_name[own], -f])[:top]
        add(s, "term", terms.dictionary.take(pa.array(own[best])), f[best])
    columns = [pa.chunked_array(c) for c in out]
    return pa.table([pa.repeat(table["lang"][0], len(columns[0])), *columns], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language of ``docs (lang, source, text)``.

    Part ``pair`` lists all other sources of the language by divergence. Part
    ``term`` lists the ``top_terms`` terms that set the source apart from its
    language as a whole. Ranks run from the greatest value, ties in the order of
    items. A language keeps the terms, runs of letters and non-ASCII characters
    with A-Z in lower case, of at least ``min_documents`` documents.

    Null values count as empty text; repeated rows count each. A source without
    terms is compared like any other. An empty table gives no rows. Work and
    result grow with the square of a language's sources, each of which meets all others.
    """
    spark = docs.sparkSession
    term = Window.partitionBy("lang", "term")
    counts = _term_counts(docs).withColumn("in_docs", F.sum("docs").over(term))
    counts = counts.withColumn("first", F.row_number().over(term.orderBy("source")) == 1)
    kept = counts.where((F.col("in_docs") >= min_documents) | (F.col("term") == "")).select("lang", "source", "term", "n", "first")
    kept = stage_table(kept, fresh_dir(spark, "term-counts"))

    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum((F.col("first") & (F.col("term") != "")).cast("long")).alias("types"))
    langs = sources.groupBy("lang").agg(F.sum("types").alias("types"), F.count(F.lit(1)).alias("sources"))
    in_block = F.greatest(F.lit(16), F.least(F.lit(BLOCK_TERMS), F.floor(F.lit(BLOCK_COUNTS) / F.col("sources"))))
    langs = langs.select("lang", "types", F.greatest(F.ceil(F.col("types") / in_block), F.lit(1)).alias("blocks"))
    # as a table of known size: if small, the terms of a language needn't meet to learn its number of blocks
    langs = stage_table(langs, fresh_dir(spark, "languages"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    rows = kept.where("term <> ''").join(langs, "lang").select("lang", block.alias("block"), "source", "term", "n", F.lit(None).cast("long").alias("total"), "types")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    heads = sources.drop("types").join(langs, "lang").select("lang", everywhere.alias("block"), "source", F.lit("").alias("term"), F.lit(0).cast("long").alias("n"), "total", "types")
    found = rows.unionByName(heads).groupBy("lang", "block").applyInArrow(
        lambda table: _compare(table, top_terms), "lang string, source string, part string, item string, value long")
    found = stage_table(found, fresh_dir(spark, "divergence"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", rank)
    return pairs.unionByName(found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms))
