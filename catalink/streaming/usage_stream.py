"""Alerts, while usage reports arrive, for unclaimed assets that have earned a set amount.

Spark's streaming deduplication drops report lines seen before. Each micro-batch
adds its sums for each asset and moment of reporting to a table, and alerts are
worked out anew for the assets it touches. So the alerts depend only on the lines,
not on their order or batches. Both tables are keyed by the micro-batch: one that
is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators.scan import prefix_aggregate
from catalink.streaming.versioned import VersionedTable

#: Ten dollars, in millionths.
ALERT_MICROS = 10_000_000
EARNED_SCHEMA = "asset_id string, reported_at timestamp, micros long"
ALERT_SCHEMA = "asset_id string, reached_at timestamp, revenue_micros long"
_DAY = 86_400_000_000  # microseconds


def first_reached(earned: DataFrame, alert_micros: int = ALERT_MICROS) -> DataFrame:
    """For each asset whose running revenue reaches ``alert_micros``, the first moment
    at which it does and the revenue then.

    ``earned`` may hold several sums for one moment. Days are added up first, so an
    asset's lines don't meet in one task.
    """
    moments = earned.groupBy("asset_id", "reported_at").agg(F.sum("micros").alias("micros")).withColumn("_at", F.unix_micros("reported_at"))
    running = prefix_aggregate(moments, ["asset_id"], "_at", {"revenue_micros": (F.col("micros"), "sum")}, block_rows=_DAY)
    first = F.min(F.struct("reported_at", "revenue_micros")).alias("first")
    reached = running.where(F.col("revenue_micros") >= alert_micros).groupBy("asset_id").agg(first)
    return reached.select("asset_id", F.col("first.reported_at").alias("reached_at"), "first.revenue_micros")


def stream_unclaimed_earnings(spark: SparkSession, source_dir: str, schema, claims: DataFrame, root: str, alert_micros: int = ALERT_MICROS,
                              files_per_batch: int = 1, available_now: bool = True) -> DataFrame:
    """Alerts for the assets of streamed usage reports that ``claims`` doesn't list:
    ``(asset_id, reached_at, revenue_micros)``, one row for each asset.

    A late line or a correction can move or withdraw an alert.
    """
    earned = VersionedTable(spark, f"{root}/earned", EARNED_SCHEMA)
    alerts = VersionedTable(spark, f"{root}/alerts", ALERT_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        v = batch_id + 1
        if alerts.is_committed(v):
            return
        if not earned.is_committed(v):
            sums = batch.groupBy("asset_id", "reported_at").agg(F.sum(F.coalesce("revenue_micros", F.lit(0))).alias("micros"))
            earned.write(sums.join(claims.select("asset_id"), "asset_id", "left_anti"), v)
            earned.commit(v, f"batch={batch_id}")
        touched = earned.read(v).select("asset_id").distinct()
        fresh = first_reached(earned.read_all().join(touched, "asset_id", "left_semi"), alert_micros)
        kept = alerts.read(alerts.latest_before(v)).join(touched, "asset_id", "left_anti")
        alerts.write(kept.unionByName(fresh), v)
        alerts.commit(v, f"batch={batch_id}")

    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    lines = source.where("asset_id IS NOT NULL").dropDuplicates(["usage_id"]).select("asset_id", "reported_at", "revenue_micros")
    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_progress")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination()
    return alerts.read()
