"""Pack token ids of documents into training sequences of a fixed window.

Each partition is read once. A document longer than the window first fills
windows of its own; what is left of it goes to the open window with the least
room that still holds it. When none has room, the fullest open window is
emitted and a new one is opened, so a task keeps a fixed number of windows in
memory whatever it reads. The windows still open at the end of the partitions
are merged: laid end to end over all partitions and cut at multiples of the
window, so that only the very last sequence of them has room left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.sources.tables import fresh_dir

WINDOW = 2048
OPEN_WINDOWS = 64

#: Sequences of merged windows are numbered from here, above those of any partition.
MERGED_FROM = 1 << 62

_PIECE = ["doc_id", "start", "length", "doc_tokens", "ids"]


class OpenWindows:
    """A bounded set of partly filled windows."""

    def __init__(self, window: int, count: int):
        self.window = window
        self.room = np.full(count, window)
        self.pieces: list[list] = [[] for _ in range(count)]

    def place(self, piece: tuple, length: int) -> list | None:
        """Put the piece in place; the pieces of the window emitted for it, if one was."""
        fits = np.where(self.room >= length, self.room, self.window + 1)
        at, out = int(fits.argmin()), None
        if fits[at] > self.window:
            at = int(self.room.argmin())
            out, self.pieces[at], self.room[at] = self.pieces[at], [], self.window
        self.pieces[at].append(piece)
        self.room[at] -= length
        if self.room[at] == 0:  # only a window that held pieces before: a piece is shorter than a window
            out, self.pieces[at], self.room[at] = self.pieces[at], [], self.window
        return out


def _pack_partition(batches, window: int, open_windows: int):
    task = TaskContext.get()
    part = task.partitionId() if task else 0
    opened, done = OpenWindows(window, open_windows), 0
    rows: list[tuple] = []

    def emit(pieces):
        nonlocal done
        offset = 0
        for p in pieces:
            rows.append((*p, part, (part << 32) + done, offset, False))
            offset += p[2]
        done += 1

    def flush():
        columns = list(zip(*rows, strict=True))
        types = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        names = [*_PIECE, "part", "sequence_id", "offset", "open"]
        out = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        rows.clear()
        return out

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = ids.as_buffer() if ids.is_valid else b""
            n = len(ids) // 4
            for start in range(0, n, window):
                length = min(window, n - start)
                piece = (doc_id, start, length, n, bytes(ids[4 * start : 4 * (start + length)]))
                full = [piece] if length == window else opened.place(piece, length)
                if full:
                    emit(full)
            if len(rows) >= 1000:
                yield flush()
    offset = 0
    for p in (p for pieces in opened.pieces for p in pieces):
        rows.append((*p, part, None, offset, True))
        offset += p[2]
    if rows:
        yield flush()


def pack_documents(token_docs: DataFrame, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of packed sequences from ``token_docs (doc_id, ids)``.

    Returns ``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)``:
    ``length`` ids of the document from its id number ``start``, lying at
    ``offset`` in the sequence. Every id lies in exactly one piece, and the
    pieces of a sequence leave no gap. ``ids`` are little-endian unsigned
    32-bit integers. Rows with null or empty ``ids`` give no piece; repeated
    rows are packed each. The pieces are staged in the session's shared folder
    before the merge, so a lost executor never changes sequence numbers.
    """
    spark = token_docs.sparkSession
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, sequence_id long, offset long, open boolean"
    staged = fresh_dir(spark, "packed")
    (
        token_docs.select("doc_id", "ids")
        .mapInArrow(lambda batches: _pack_partition(batches, window, open_windows), schema)
        .write.option("compression", "zstd").parquet(staged)
    )
    pieces = spark.read.schema(schema).parquet(staged)
    left = pieces.where("open")
    # one row for each partition, so the running total is a small job
    totals = left.groupBy("part").agg(F.sum("length").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    at = F.col("base") + F.col("offset")
    room = F.lit(window) - at % window
    cuts = F.when(F.col("length") > room, F.array(F.lit(0).cast("long"), room)).otherwise(F.array(F.lit(0).cast("long")))
    first = F.col("cut") == 0
    merged = (
        left.join(totals.select("part", before.alias("base")), "part")
        .select("*", room.alias("room"), F.explode(cuts).alias("cut"))
        .withColumn("n", F.when(first, F.least("length", "room")).otherwise(F.col("length") - F.col("cut")))
        .select(
            "doc_id",
            (F.col("start") + F.col("cut")).alias("start"),
            F.col("n").alias("length"),
            "doc_tokens",
            F.substring("ids", (F.col("cut") * 4 + 1).cast("int"), (F.col("n") * 4).cast("int")).alias("ids"),
            (F.floor((at + F.col("cut")) / window) + F.lit(MERGED_FROM)).alias("sequence_id"),
            ((at + F.col("cut")) % window).alias("offset"),
        )
    )
    columns = [*_PIECE, "sequence_id", "offset"]
    return pieces.where("NOT open").select(*columns).unionByName(merged.select(*columns))
