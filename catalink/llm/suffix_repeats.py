"""Passages that several documents share, by a sparse suffix array.

Of all suffixes of the corpus, only those are kept that begin at a minimiser: a
run of ``GRAM`` words with the smallest hash in some stretch of the text. Equal
passages of ``least`` words choose the same places, so each keeps at least one
suffix of both. The suffixes are sorted over the cluster by the words that
follow; neighbours from different documents are compared to the right and to the
left, and a match of at least ``least`` words is marked in both. A suffix carries
just the words that such a match can reach, as 16-bit hashes. However many
documents share a passage, each is compared with its neighbours only.

What follows a suffix may be unlike where what precedes it is shared, as in a
passage that ends in a common notice. So suffixes whose first words stand in more
than two documents are sorted a second time, by the words that precede them. A
passage is still missed if at each of its minimisers other documents come between
in both orders: some share all that follows there, others all that precedes.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.text_arrays import byte_slices, shingles, words
from catalink.sources.tables import fresh_dir

LEAST_WORDS = 50
GRAM = 12

#: The two orders of suffixes: by the words that follow first, and by those that precede.
_ORDERS = (["gram", "right", "left", "doc_id", "pos"], ["gram", "left", "right", "doc_id", "pos"])

_ROWS = "gram long, right binary, left binary, doc_id long, pos int"
_MARKS = "doc_id long, start int, stop int, part int, side int, gram long, right binary, left binary, pos int"


def _slide(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """The least (or greatest) of each ``width`` neighbours."""
    pick, done = (np.minimum if least else np.maximum), 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def minimisers(grams: np.ndarray, width: int) -> np.ndarray:
    """Places that have the least hash of some ``width`` neighbours; of equal neighbours the first."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    lows = _slide(grams, width, True)
    edge = np.zeros(width - 1, np.uint64)
    chosen = _slide(np.concatenate([edge, lows, edge]), width, False) == grams
    chosen[1:] &= grams[1:] != grams[:-1]
    return np.flatnonzero(chosen)


def _suffixes(batches, least: int):
    reach = least - GRAM
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, data, offsets in byte_slices(batch.column(1)):
            hashes, _, firsts = words(data, offsets)
            grams = shingles(hashes, np.array([0, len(hashes)]), GRAM)[0] if len(hashes) >= GRAM else hashes[:0]
            short = np.concatenate([np.zeros(reach, np.uint16), (hashes >> np.uint64(48)).astype(np.uint16), np.zeros(reach, np.uint16)])
            place, doc = [], []
            for k, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
                if b - a >= least:
                    found = minimisers(grams[a : b - GRAM + 1], reach + 1) + a
                    place.append(found)
                    doc.append(np.full(len(found), k))
            if not place:
                continue
            place, doc = np.concatenate(place), np.concatenate(doc)
            step = np.arange(reach)
            right, left = place[:, None] + GRAM + step, place[:, None] - 1 - step
            # beyond the text lies 0, which matches nothing
            right = np.where(right < firsts[doc + 1][:, None], np.maximum(short[right + reach], 1), 0).astype(">u2")
            left = np.where(left >= firsts[doc][:, None], np.maximum(short[left + reach], 1), 0).astype(">u2")
            fixed = pa.binary(2 * reach)
            yield pa.record_batch([
                pa.array(grams[place].view(np.int64)),
                pa.FixedSizeBinaryArray.from_buffers(fixed, len(place), [None, pa.py_buffer(right.tobytes())]).cast(pa.binary()),
                pa.FixedSizeBinaryArray.from_buffers(fixed, len(place), [None, pa.py_buffer(left.tobytes())]).cast(pa.binary()),
                pa.array(ids[at + doc]),
                pa.array((place - firsts[doc]).astype(np.int32)),
            ], ["gram", "right", "left", "doc_id", "pos"])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows of context share before they first differ."""
    same = (a == b) & (a != 0)
    return np.where(same.all(1), a.shape[1], same.argmin(1))


def _compare(gram, right, left, doc, pos, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, starts, stops)`` of the passages that sorted suffixes share with neighbours of other documents."""
    n = len(gram)
    if n < 2:
        return (np.empty(0, np.int64),) * 3
    change = np.concatenate([[True], (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1])])
    run = np.cumsum(change) - 1
    first = np.flatnonzero(change)
    last = np.append(first[1:], n) - 1
    found = []
    for other in (first[run] - 1, last[run] + 1):
        row = np.flatnonzero((other >= 0) & (other < n))
        row = row[gram[other[row]] == gram[row]]
        to_left, to_right = (_common(x[row], x[other[row]]) for x in (left, right))
        long = to_left + to_right + GRAM >= least
        found.append((row[long], (pos[row] - to_left)[long], (pos[row] + GRAM + to_right)[long]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _arrays(table, least: int):
    size = least - GRAM
    context = [np.frombuffer(b"".join(table[c].to_pylist()), ">u2").reshape(-1, size) for c in ("right", "left")]
    return table["gram"].to_numpy(), *context, table["doc_id"].to_numpy(), table["pos"].to_numpy()


def _crowded(gram: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows whose gram has a document that isn't next to theirs, or may have one beyond the first or last row."""
    change = np.concatenate([[True], gram[1:] != gram[:-1]])
    other = change | np.concatenate([[True], doc[1:] != doc[:-1]])
    group = np.cumsum(change) - 1
    many = np.bincount(group, other) > 2
    many[[0, -1]] = True
    return np.flatnonzero(many[group])


def _mark(batches, least: int, again: bool):
    """Marks (side -1), the outermost rows of the partition (0 and 1) and, if ``again``, those to sort once more (2)."""
    task = TaskContext.get()
    part, held, first = (task.partitionId() if task else 0), None, True

    def rows(table, keep, side, starts=None, stops=None):
        t = table.take(pa.array(keep))
        whole = starts is None
        n = len(keep)
        none = pa.nulls(n, pa.binary())
        return pa.record_batch([
            t["doc_id"].combine_chunks(),
            pa.array(np.zeros(n, np.int32) if whole else starts.astype(np.int32)), pa.array(np.zeros(n, np.int32) if whole else stops.astype(np.int32)),
            pa.array([part] * n, pa.int32()), pa.array([side] * n, pa.int32()), t["gram"].combine_chunks(),
            t["right"].combine_chunks() if whole else none, t["left"].combine_chunks() if whole else none, t["pos"].combine_chunks(),
        ], ["doc_id", "start", "stop", "part", "side", "gram", "right", "left", "pos"])

    def edge(table, backwards):
        """The outermost row, and the outermost of another document."""
        doc = table["doc_id"].to_numpy()[:: -1 if backwards else 1]
        other = int((doc != doc[0]).argmax())
        keep = np.unique([0, other])
        return np.sort(len(doc) - 1 - keep) if backwards else keep

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        if first:
            yield rows(table, edge(table, False), 0)
            first = False
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        keep, starts, stops = _compare(*_arrays(table, least), least)
        if len(keep):
            yield rows(table, keep, -1, starts, stops)
        if again:
            yield rows(table, _crowded(table["gram"].to_numpy(), table["doc_id"].to_numpy()), 2)
        held = table.take(pa.array(edge(table, True)))
    if held is not None:
        yield rows(held, np.arange(held.num_rows), 1)


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, passages, repeated_words)`` for documents that share a passage with another.

    ``passages`` are ascending ``(start, stop)`` in words, stop exclusive, that
    don't touch; each lies in some other document in pieces of ``least`` words or
    more. Words are split at white space, A-Z in lower case. Rows with equal ids
    are one document and don't match each other; rows with a null id or without
    ``least`` words have no passages. Other columns of ``docs`` don't matter.
    """
    if least <= GRAM:
        raise ValueError(f"least must be over {GRAM}")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    suffixes = texts.mapInArrow(lambda b: _suffixes(b, least), _ROWS)
    marks = []
    for order in _ORDERS:
        path = fresh_dir(spark, "passages")
        again = order is _ORDERS[0]
        ordered = suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        ordered.mapInArrow(lambda b, again=again: _mark(b, least, again), _MARKS).write.parquet(path)
        found = spark.read.schema(_MARKS).parquet(path)
        marks.append(found.where("side = -1").select("doc_id", "start", "stop"))
        # neighbours that lie in different partitions: at most four rows of each
        edges = found.where("side IN (0, 1)").orderBy("part", "side", *order).toArrow()
        if edges.num_rows:
            keep, starts, stops = _compare(*_arrays(edges, least), least)
            across = list(zip(edges["doc_id"].to_numpy()[keep].tolist(), starts.tolist(), stops.tolist(), strict=True))
            marks.append(spark.createDataFrame(across, "doc_id long, start int, stop int"))
        suffixes = found.where("side = 2").select("gram", "right", "left", "doc_id", "pos")
    marks = functools.reduce(DataFrame.unionAll, marks)
    joined = F.expr("""aggregate(spans, cast(array() AS array<struct<start: int, stop: int>>), (done, x) ->
        CASE WHEN size(done) > 0 AND x.start <= element_at(done, -1).stop
        THEN concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start AS start, greatest(element_at(done, -1).stop, x.stop) AS stop)))
        ELSE concat(done, array(x)) END)""")
    spans = marks.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    words_in = F.expr("aggregate(passages, 0L, (n, x) -> n + x.stop - x.start)")
    return spans.select("doc_id", joined.alias("passages")).withColumn("repeated_words", words_in)
