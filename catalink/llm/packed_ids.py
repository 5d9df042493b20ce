"""Token ids as files of fixed-width bit-packed shards.

Every id takes the fewest bits that hold the vocabulary. A shard is one binary
value::

    magic "PIDS" | bits u32 | documents u64 | ids u64 | doc_ids i64[documents]
    | ends u64[documents] | block offsets u64[blocks] | packed blocks

``ends`` says where each document ends, counted in ids. A block holds
``BLOCK`` ids, so eight neighbours always begin on a whole byte and numpy can
pack and unpack all groups of eight at once. The block offsets let a reader
decode a range of ids from the blocks that hold it and no others.

Spark writes the shards as rows of Parquet files. This works on any store that
Spark can write to, and commits a task's output once, also when an executor is
lost. Shards follow the documents' ids; each names its partition and how many
ids of the partition lie before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1024
#: A shard is closed once it holds this many ids (more only if one document does).
SHARD_IDS = 2_000_000
SHARD_SCHEMA = "part int, first_id long, n_ids long, shard binary"

_HEAD = np.dtype([("magic", "S4"), ("bits", "<u4"), ("docs", "<u8"), ("ids", "<u8")])


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    if not 1 <= vocabulary <= 1 << 32:
        raise ValueError("vocabulary must lie between 1 and 2**32")
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """``values`` (below ``2**bits``, ``bits`` at most 32) as bytes, lowest bit first."""
    groups = -(-len(values) // 8)
    lanes = np.zeros((groups, 8), np.uint64)
    lanes.reshape(-1)[: len(values)] = values
    out = np.zeros((groups, bits + 5), np.uint8)
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        v = lanes[:, lane] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, at + k] |= (v >> np.uint64(8 * k)).astype(np.uint8)
    return np.ascontiguousarray(out[:, :bits]).reshape(-1)


def unpack_bits(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` values (uint32) of ``pack_bits`` output."""
    groups = -(-count // 8)
    rows = packed[: groups * bits].reshape(groups, bits)
    out = np.empty((groups, 8), np.uint32)
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        v = np.zeros(groups, np.uint64)
        for k in range((shift + bits + 7) // 8):
            v |= rows[:, at + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (v >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


def write_shard(doc_ids: list[int | None], documents: list[np.ndarray], bits: int) -> bytes:
    """The documents' ids as one shard; a null document id becomes the least long."""
    ids = np.concatenate(documents) if documents else np.empty(0, np.uint32)
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    head = np.array([(b"PIDS", bits, len(documents), len(ids))], _HEAD)
    lowest = np.iinfo(np.int64).min
    keys = np.array([lowest if d is None else d for d in doc_ids], "<i8")
    ends = np.cumsum([len(d) for d in documents], dtype="<u8")
    offsets = np.arange(0, len(ids), BLOCK, dtype="<u8") // 8 * bits
    return b"".join(x.tobytes() for x in (head, keys, ends, offsets, pack_bits(ids, bits)))


class Shard:
    """Reads a shard in place, without copying what it isn't asked for."""

    def __init__(self, data):
        head = np.frombuffer(data, _HEAD, 1)[0]
        if head["magic"] != b"PIDS":
            raise ValueError("not a shard of packed ids")
        self.bits, n, self.n_ids = int(head["bits"]), int(head["docs"]), int(head["ids"])
        at = _HEAD.itemsize
        self.doc_ids = np.frombuffer(data, "<i8", n, at)
        self.ends = np.frombuffer(data, "<u8", n, at + 8 * n).astype(np.int64)
        blocks = -(-self.n_ids // BLOCK)
        self.offsets = np.frombuffer(data, "<u8", blocks, at + 16 * n)
        self.packed = np.frombuffer(data, np.uint8, offset=at + 16 * n + 8 * blocks)

    def __len__(self) -> int:
        return len(self.ends)

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids number ``start`` to ``stop`` (exclusive) of the shard."""
        if start >= stop:
            return np.empty(0, np.uint32)
        block = start // BLOCK
        skip = start - block * BLOCK
        return unpack_bits(self.packed[int(self.offsets[block]) :], self.bits, skip + stop - start)[skip:]

    def document(self, k: int) -> np.ndarray:
        """The ids of the shard's document number ``k``."""
        return self.slice(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def _shards(batches, bits: int):
    task = TaskContext.get()
    part, first = (task.partitionId() if task else 0), 0
    keys: list = []
    held: list[np.ndarray] = []
    size = 0

    def close():
        row = [[part], [first], [size], [write_shard(keys, held, bits)]]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(row, types, strict=True)], ["part", "first_id", "n_ids", "shard"])

    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            keys.append(key)
            held.append(np.frombuffer(ids or b"", "<u4"))
            size += len(held[-1])
            if size >= SHARD_IDS:
                yield close()
                keys, held, first, size = [], [], first + size, 0
    if keys:
        yield close()


def write_packed_ids(token_docs: DataFrame, path: str, vocabulary: int) -> None:
    """Write ``token_docs (doc_id, ids)`` as shards under ``path``, partition by partition.

    ``ids`` are little-endian unsigned 32-bit integers; null counts as none.
    The rows' order over the partitions becomes the order of the files.
    """
    bits = bits_for(vocabulary)
    shards = token_docs.select("doc_id", "ids").mapInArrow(lambda batches: _shards(batches, bits), SHARD_SCHEMA)
    # ids packed to the bit don't shrink further
    shards.write.option("compression", "uncompressed").parquet(path)


def read_packed_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` for every document in the shards under ``path``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # one row for each partition that was written
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    placed = shards.join(totals.select("part", before.alias("base")), "part")
    lowest = np.iinfo(np.int64).min

    def run(batches):
        for batch in batches:
            for first, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shard = Shard(data.as_buffer())
                ids = shard.slice(0, shard.n_ids)
                starts = np.concatenate([[0], shard.ends[:-1]])
                for at in range(0, len(shard), 2000):
                    ends = shard.ends[at : at + 2000]
                    docs = [ids[a:b].tobytes() for a, b in zip(starts[at : at + 2000], ends, strict=True)]
                    keys = shard.doc_ids[at : at + 2000]
                    yield pa.record_batch(
                        [pa.array(keys, mask=keys == lowest), pa.array(first + starts[at : at + 2000]), pa.array(docs, pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    return placed.select((F.col("base") + F.col("first_id")).alias("first"), "shard").mapInArrow(run, "doc_id long, start long, ids binary")
