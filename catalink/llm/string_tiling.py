"""Find benchmark items in documents by greedy string tiling.

Every run of ``SEED_WORDS`` words has a rolling hash. Documents that share a
hash with an item are compared with that item: the longest common run of words
is marked in both texts, then the longest among the words still unmarked, until
no common run of ``SEED_WORDS`` is left. An item counts as leaked when the
marked words cover enough of it. Their order in the document doesn't matter, so
a passage with shuffled sentences is found like a plain copy.

Items are sent to the tasks in blocks of bounded size, and the documents are
read once for each block. A set of test items normally makes one block.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.text_arrays import PUNCTUATION, WHITE, byte_slices, byte_values, shingles, words

SEED_WORDS = 5
#: Least share of an item's words that a leak covers.
COVERAGE = 0.6
#: Items sent to the tasks at a time, and the most characters they may have together.
BLOCK_ITEMS, BLOCK_CHARS = 20_000, 50_000_000

_WORDS = byte_values(WHITE | PUNCTUATION)
MATCH_SCHEMA = "item_id long, item_words long, covered_words long, coverage double"


def text_words(texts: pa.Array):
    """``(first text, word hashes, firsts)`` slice by slice; words without case or punctuation."""
    for at, data, offsets in byte_slices(pc.utf8_lower(texts.cast(pa.large_string()))):
        hashes, _, firsts = words(data, offsets, _WORDS)
        yield at, hashes, firsts


def tile(item: np.ndarray, text: np.ndarray, shortest: int = SEED_WORDS) -> np.ndarray:
    """Which words of ``item`` are covered by tiles of at least ``shortest`` words shared with ``text``."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    a, b = (_runs(x, shortest) for x in (item, text))
    order = np.argsort(a, kind="stable")
    low, high = np.searchsorted(a[order], b, "left"), np.searchsorted(a[order], b, "right")
    n = high - low
    j = np.repeat(np.arange(len(b)), n)
    i = order[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    while len(i):
        # seeds that follow each other in both texts make one longer match
        by = np.lexsort((i, i - j))
        i, j = i[by], j[by]
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(i - j) != 0) | (np.diff(i) != 1)]))
        length = np.diff(np.append(begins, len(i))) + shortest - 1
        for k in np.argsort(-length, kind="stable").tolist():
            s, t, m = i[begins[k]], j[begins[k]], length[k]
            if free_item[s : s + m].all() and free_text[t : t + m].all():
                free_item[s : s + m] = free_text[t : t + m] = False
            elif m > shortest:
                break  # what is left of this match may be shorter than others: look again
        open_ = _all_free(free_item, shortest)[i] & _all_free(free_text, shortest)[j]
        i, j = i[open_], j[open_]
    return ~free_item


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    return shingles(hashes, np.array([0, len(hashes)]), size)[0] if len(hashes) >= size else hashes[:0]


def _all_free(free: np.ndarray, size: int) -> np.ndarray:
    taken = np.concatenate([[0], np.cumsum(~free)])
    return taken[size:] == taken[:-size]


class ItemIndex:
    """The seeds of a block of items."""

    def __init__(self, ids: list[int], texts: pa.Array):
        self.ids, self.words, seeds, owner = ids, [], [], []
        for _, hashes, firsts in text_words(texts):
            self.words += [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        for k, item in enumerate(self.words):
            found = _runs(item, SEED_WORDS)  # repeated ones too, once for each place
            seeds.append(found)
            owner.append(np.full(len(found), k))
        seed, own = np.concatenate([np.empty(0, np.uint64), *seeds]), np.concatenate([np.empty(0, np.int64), *owner])
        order = np.argsort(seed, kind="stable")
        self.seeds, self.owner = seed[order], own[order]

    def matches(self, texts: pa.Array, coverage: float) -> list[tuple]:
        """``(text number, item id, item words, covered words, coverage)`` of every leak."""
        out: list[tuple] = []
        for at, hashes, firsts in text_words(texts) if len(self.seeds) else ():
            runs, starts = shingles(hashes, firsts, SEED_WORDS)
            place = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
            hit = np.flatnonzero(self.seeds[place] == runs)
            text = np.searchsorted(starts, hit, "right") - 1
            for k in np.unique(text).tolist():
                seen = np.unique(runs[hit[text == k]])
                low, high = np.searchsorted(self.seeds, seen, "left"), np.searchsorted(self.seeds, seen, "right")
                items, shared = np.unique(np.concatenate([self.owner[a:b] for a, b in zip(low, high, strict=True)]), return_counts=True)
                for item, n in zip(items.tolist(), shared.tolist(), strict=True):
                    own = self.words[item]
                    if n * SEED_WORDS < coverage * len(own):
                        continue  # even apart from each other, so few places can't cover enough
                    covered = int(tile(own, hashes[firsts[k] : firsts[k + 1]]).sum())
                    if covered >= coverage * len(own):
                        out.append((at + k, self.ids[item], len(own), covered, covered / len(own)))
        return out


def _blocks(items: DataFrame) -> list[ItemIndex]:
    """The items in blocks, each read from the table on its own."""
    rows = items.select(F.col("item_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    n, chars = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()
    count = max(-(-n // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    for k in range(count):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).toArrow().combine_chunks()
        yield ItemIndex(block["id"].to_pylist(), block["text"].combine_chunks())


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, item_words, covered_words, coverage)`` for each item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns don't matter. Null texts count as empty. Items of
    fewer than five words are never found. Repeated documents and items are
    reported each; no leak gives no row.
    """
    def run(batches, packed):
        for batch in batches:
            found = packed.value.matches(batch.column(1), coverage)
            ids = batch.column(0).to_pylist()
            rows = list(zip(*((ids[k], *rest) for k, *rest in found), strict=True)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.float64()]
            names = ["doc_id", "item_id", "item_words", "covered_words", "coverage"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names)

    spark, rows = docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [rows.mapInArrow(functools.partial(run, packed=spark.sparkContext.broadcast(b)), "doc_id long, " + MATCH_SCHEMA) for b in _blocks(items)]
    return functools.reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "doc_id long, " + MATCH_SCHEMA)


def drop_leaking(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds none of the items; see ``find_leaks``."""
    at = docs.columns.index("text")

    def run(batches, packed):
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[k for k, *_ in packed.value.matches(batch.column(at), coverage)]] = False
            yield batch.filter(pa.array(keep))

    for block in _blocks(items):
        docs = docs.mapInArrow(functools.partial(run, packed=docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs
