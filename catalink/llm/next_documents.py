"""Give every document its neighbour in the order of ids, without a global sort."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges of ids for each shuffle partition of the session.
RANGES_PER_PARTITION = 2


def apply_with_next(docs: DataFrame, fn: Callable[[pa.Table, int], pa.Table], schema: str) -> DataFrame:
    """Call ``fn(rows, own)`` for runs of ``docs (doc_id, text)`` in descending order of ``doc_id``.

    Row ``k + 1`` of ``rows`` follows row ``k`` in the whole table; ``own`` says
    how many rows to answer for, one row each, the one after them being the next
    run's first. The least document is followed by the greatest. Null ids come
    last, equal ids in the order of their texts, and null texts are empty.

    Ids are cut into ranges, whose number depends on the session's shuffle
    partitions only. A task reads its range in order and keeps one batch of rows in
    memory, so ranges may be of any size.
    """
    spark = docs.sparkSession
    lowest = np.iinfo(np.int64).min
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(lowest)).alias("_key"))
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = np.linspace(0, 1, ranges + 1)[1:-1].tolist()
    bounds = np.unique(np.array(rows.agg(F.percentile_approx("_key", F.array(*map(F.lit, steps)), F.lit(20 * ranges))).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "left")).astype("int32")

    # the greatest id of each range follows the least of the range above: as many rows as ranges
    tops = sorted(tuple(r) for r in rows.groupBy(range_of("_key").alias("r")).agg(F.max("_key")).collect())
    ids = np.array([top for _, top in tops], np.int64)
    above = np.array([r for r, _ in tops[1:] + tops[:1]], np.int32)

    @F.pandas_udf("int")
    def also_in(keys: pd.Series) -> pd.Series:
        at = np.minimum(np.searchsorted(ids, keys.to_numpy()), len(ids) - 1)
        return pd.Series(np.where(ids[at] == keys.to_numpy(), above[at], -1)).astype("int32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []  # the row whose next one is still to come
        for batch in batches:
            table = pa.concat_tables([*last, pa.Table.from_batches([batch])]).combine_chunks()
            own = max(len(table) - 1, 0)
            if own:
                # a range ends with the row that follows it, which is answered for elsewhere
                answers = fn(table.select(["doc_id", "text"]), own)
                yield from answers.filter(pa.compute.invert(table["guest"].slice(0, own))).to_batches()
            last = [table.slice(own)]

    own = F.struct(range_of("_key").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(also_in("_key").alias("range"), F.lit(True).alias("guest"))
    placed = rows.select("*", F.explode(F.array(own, guest)).alias("at")).select("doc_id", "text", "_key", "at.*").where("range >= 0")
    dealt = placed.repartitionById(ranges, "range").sortWithinPartitions("range", "guest", F.desc("_key"), "text")
    return dealt.select("doc_id", "text", "guest").mapInArrow(run, schema)
