"""Sums over preceding rows, within groups or a whole table, without gathering them.

``prefix_aggregate`` adds, to every row, the sum or maximum of an
expression over the rows before it (or up to and including it) in its
group, ordered by a numeric key. It works in two levels, so a group of any
size (for example one delivered file of a billion lines) is never sorted or
held in one task: rows are cut into fixed-size blocks of the order key, a
window runs inside each block, the per-block totals (one row per block) are
prefix-summed in a second, much smaller window, and the two are joined back.

``running_total`` does the same over a whole table and by any columns: it cuts
the table into sorted ranges and sums up one row for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.sources.tables import fresh_dir

BLOCK_ROWS = 4096

_AGG = {"sum": F.sum, "max": F.max}


def prefix_aggregate(df: DataFrame, group_cols: list[str], order_col: str, specs: dict[str, tuple],
                     inclusive: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add one column per ``specs`` entry ``name -> (column, 'sum'|'max')``.

    Each is the aggregate over the preceding rows of the group in
    ``order_col`` order, including the row itself when ``inclusive``.
    Empty prefixes give null. ``order_col`` must be a non-negative integer
    that is unique within a group.
    """
    blk = "_pa_block"
    d = df.withColumn(blk, F.floor(F.col(order_col) / block_rows))
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*group_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    for name, (expr, how) in specs.items():
        d = d.withColumn(f"_pa_in_{name}", _AGG[how](expr).over(within))
    totals = d.groupBy(*group_cols, blk).agg(
        *[_AGG[how](expr).alias(f"_pa_tot_{name}") for name, (expr, how) in specs.items()]
    )
    before = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *group_cols, blk, *[_AGG[how](f"_pa_tot_{name}").over(before).alias(f"_pa_pre_{name}") for name, (_, how) in specs.items()]
    )
    d = d.join(totals, [*group_cols, blk], "left")
    out = []
    for name, (_, how) in specs.items():
        pre, inb = F.col(f"_pa_pre_{name}"), F.col(f"_pa_in_{name}")
        if how == "sum":
            val = F.when(pre.isNull() & inb.isNull(), F.lit(None)).otherwise(F.coalesce(pre, F.lit(0)) + F.coalesce(inb, F.lit(0)))
        else:
            val = F.greatest(pre, inb)
        out.append(val.alias(name))
    drop = [blk] + [f"_pa_{k}_{n}" for n in specs for k in ("in", "pre")]
    return d.select("*", *out).drop(*drop)


def running_total(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows before, 0 for the first.

    Rows that tie in ``order`` follow each other in any order. ``value`` must
    not be null. The table is written once in the shared folder, in ranges.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_rt_value", value).repartitionByRange(parts, *order).withColumn("_rt_part", F.spark_partition_id())
    path = fresh_dir(spark, "ranges")
    ranged.write.parquet(path)
    rows = spark.read.schema(ranged.schema).parquet(path)
    totals = rows.groupBy("_rt_part").agg(F.sum("_rt_value").alias("_rt_before"))  # one row for each range
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_rt_part", F.coalesce(F.sum("_rt_before").over(before), F.lit(0)).alias("_rt_before"))
    within = Window.partitionBy("_rt_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_rt_value").over(within), F.lit(0)) + F.col("_rt_before")
    return rows.join(totals, "_rt_part").withColumn(name, total).drop("_rt_part", "_rt_value", "_rt_before")
