"""Structured Streaming jobs over the platform's asset export.

The export arrives as Parquet files in a folder. Each job reads it with
``readStream``, keeps Spark's own progress in a checkpoint folder, and
writes results through ``foreachBatch`` into versioned tables keyed by the
micro-batch id, so a restarted query resumes where it stopped and a
replayed batch changes nothing.

A micro-batch takes files up to a size, not a number of files, because each one
meets the whole catalog. It writes only the rows that it adds or replaces, and
reading a table keeps the current row of each key. So neither the tables nor any
state in memory is gone through again for every micro-batch.

* :func:`stream_asset_scoring` keeps the scored same-title pairs equal to
  the batch job over all rows seen.
* :func:`stream_confident_by_month` keeps which export lines have a confident
  match, by ``row_index``, and counts them per month; a repeated line counts
  once, and no late line is lost.
* :func:`stream_latest_claims` keeps, per asset, its latest line and the songs
  that line confidently matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.clean import credit_light, title_light
from catalink.plans.linkage import MIN_SCORE
from catalink.plans.reports import confident_keys, confident_pairs
from catalink.sources.csv_io import stage_table
from catalink.streaming.exact_merge import ExactLinkageTable, stage_prepared_catalog
from catalink.streaming.versioned import VersionedTable

LINE_SCHEMA = "row_index bigint, month string, matched boolean"
CLAIM_SCHEMA = "asset_id string, row_index bigint, exported_at timestamp, song_ids array<string>"
#: Size of the files that one micro-batch takes together.
BATCH_BYTES = 1 << 30


def utc_month(ts: str) -> F.Column:
    """``yyyy-MM`` of a timestamp's UTC calendar month, whatever the session
    time zone."""
    return F.expr(f"date_format(date_from_unix_date(CAST(floor(unix_seconds({ts}) / 86400) AS INT)), 'yyyy-MM')")


def _run(stream_writer, checkpoint: str, available_now: bool):
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _source(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    """The files of ``source_dir``, in micro-batches of ``BATCH_BYTES`` or of a number of files."""
    size = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(schema).options(**size).parquet(source_dir)


def stream_asset_scoring(spark: SparkSession, source_dir: str, schema, catalog: DataFrame, root: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Score streamed asset rows against the static catalog; returns the
    current match table (equal to the batch job over all rows seen)."""
    table = ExactLinkageTable(spark, f"{root}/table", catalog)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id + 1, note=f"batch={batch_id}")

    src = _source(spark, source_dir, schema, files_per_batch).select("asset_id", "title", "writers")
    _run(src.writeStream.foreachBatch(merge), f"{root}/_progress", available_now)
    return table.read()


def stream_confident_by_month(spark: SparkSession, source_dir: str, schema, catalog: DataFrame, root: str,
                              files_per_batch: int | None = None, available_now: bool = True,
                              min_score: int = MIN_SCORE) -> DataFrame:
    """Running per-UTC-month counts of distinct export lines and of those with
    a confident catalog match."""
    cat = stage_prepared_catalog(catalog, f"{root}/catalog")
    lines = VersionedTable(spark, f"{root}/lines", LINE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        v = batch_id + 1
        if lines.is_committed(v):
            return
        rows = batch.select(
            "row_index", utc_month("exported_at").alias("month"),
            title_light("title").alias("title"), credit_light("writers").alias("writers"),
        )
        hits = confident_keys(rows, cat, min_score).withColumn("matched", F.lit(True))
        lines.write(rows.join(hits, ["title", "writers"], "left").select("row_index", "month", F.coalesce("matched", F.lit(False)).alias("matched")), v)
        lines.commit(v, f"batch={batch_id}")

    src = _source(spark, source_dir, schema, files_per_batch)
    src = src.filter(F.col("asset_id").isNotNull() & title_light("title").isNotNull())
    _run(src.writeStream.foreachBatch(merge), f"{root}/_progress", available_now)
    return lines.read_all().dropDuplicates(["row_index"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("matched").alias("n_matched"))


def stream_latest_claims(spark: SparkSession, source_dir: str, schema, catalog: DataFrame, root: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         min_score: int = MIN_SCORE) -> DataFrame:
    """Per asset id, its latest export line and the sorted song ids that line
    confidently matches; upserted per micro-batch."""
    cat = stage_prepared_catalog(catalog, f"{root}/catalog")
    claims = VersionedTable(spark, f"{root}/claims", CLAIM_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        v = batch_id + 1
        if claims.is_committed(v):
            return
        latest = batch.groupBy("asset_id").agg(F.max(F.struct("exported_at", "row_index", "title", "writers")).alias("_l"))
        latest = stage_table(latest.select("asset_id", "_l.row_index", "_l.exported_at", title_light("_l.title").alias("title"),
                                           credit_light("_l.writers").alias("writers")), f"{root}/latest/v={v:012d}")
        songs = confident_pairs(latest, cat, min_score).groupBy("title", "writers").agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"))
        claims.write(latest.join(songs, ["title", "writers"], "left").select(
            "asset_id", "row_index", "exported_at",
            F.coalesce(F.col("song_ids"), F.array().cast("array<string>")).alias("song_ids"),
        ), v)
        claims.commit(v, f"batch={batch_id}")

    src = _source(spark, source_dir, schema, files_per_batch).filter(F.col("asset_id").isNotNull())
    _run(src.writeStream.foreachBatch(merge), f"{root}/_progress", available_now)
    # an asset's row is replaced only by a later line
    current = claims.read_all().groupBy("asset_id").agg(F.max(F.struct("exported_at", "row_index", "song_ids")).alias("_l"))
    return current.select("asset_id", "_l.row_index", "_l.exported_at", "_l.song_ids")
