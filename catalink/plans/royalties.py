"""Who gets the claimed revenue: a monthly statement for each writer and the
monthly payments for each song.

A payment run closes with each calendar month (UTC) and pays what a song has
earned by then, less what was paid before. Claims change over time, as assets
are exported again and pairs are reviewed. So each asset has one state for each
month in which something about it changed, and the song of every state is chosen
in one job. An asset has at most one state and one sum of revenue for each month,
however many lines it has, and the job isn't repeated for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.functions.clean import credit_light, title_light
from catalink.plans.claims import choose_songs, run_monthly_revenue_statement
from catalink.plans.linkage import MIN_SCORE
from catalink.plans.reviews import REVIEW_COLUMNS, latest_verdicts
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir, read_catalog, read_table
from catalink.streaming.versioned import VersionedTable

PAYMENT_SCHEMA = "song_id string, run_month int, payment_micros long, earned_micros long"
EXPORT_COLUMNS = ["row_index", "asset_id", "title", "writers", "exported_at"]
REPORT_COLUMNS = ["usage_id", "asset_id", "revenue_micros", "reported_at"]

# a composer that says that there are no writers
NOT_APPLICABLE = r"(?iU)\A\s*N/A\s*\z"


def song_writers(catalog: DataFrame) -> DataFrame:
    """``(song_id, writers)``: the distinct writers of each song in code-point order.

    A writer is a name's words in code-point order, so that ``OKAFOR ADA`` and
    ``Ada Okafor`` are one. Placeholders are no writers.
    """
    names = F.transform(F.split("composer", "[/,]"), credit_light)
    words = lambda name: F.array_join(F.array_sort(F.filter(F.split(name, " "), lambda w: w != "")), " ")
    writers = F.array_sort(F.array_distinct(F.transform(F.filter(names, lambda n: n.isNotNull()), words)))
    none = F.col("composer").isNull() | F.col("composer").rlike(NOT_APPLICABLE)
    return catalog.dropDuplicates(["song_id"]).select("song_id", F.when(none, F.array().cast("array<string>")).otherwise(writers).alias("writers"))


def writer_statement(revenue: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songs and revenue of each writer and month, from the monthly revenue of songs.

    A song's amount is split equally in whole micros; what is left over goes to the
    first writers, one each. Songs without writers count for the null writer.
    Revenue without a song is left out. Each month adds up to its amounts.
    """
    writers = song_writers(catalog).withColumn("writers", F.when(F.size("writers") > 0, F.col("writers")))
    shared = revenue.where("song_id IS NOT NULL").join(writers, "song_id", "left").withColumn("n", F.coalesce(F.size("writers"), F.lit(1)))
    shared = shared.withColumn("n", F.greatest("n", F.lit(1))).select("usage_month", "revenue_micros", "n", F.posexplode_outer("writers").alias("place", "writer"))
    over = F.expr("pmod(revenue_micros, n)")
    part = F.expr("(revenue_micros - pmod(revenue_micros, n)) div n") + F.when(F.coalesce("place", F.lit(0)) < over, 1).otherwise(0)
    return shared.groupBy("writer", "usage_month").agg(F.count(F.lit(1)).alias("n_songs"), F.sum(part).alias("revenue_micros"))


def _run_month(moment: str) -> F.Column:
    """``yyyymm`` of the UTC month that a moment lies in, whatever the session's time zone."""
    day = F.expr(f"date_from_unix_date(CAST(floor(unix_seconds({moment}) / 86400) AS INT))")
    return F.year(day) * 100 + F.month(day)


def claim_history(catalog: DataFrame, assets: DataFrame, reviews: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """``(asset_id, run_month, song_id)``: the song that each asset is claimed for at
    the close of every month in which it was exported or reviewed, null for none.

    It holds until the asset's next row.
    """
    spark = catalog.sparkSession
    line = F.struct("exported_at", "row_index", "title", "writers")
    exported = assets.where("asset_id IS NOT NULL").groupBy("asset_id", _run_month("exported_at").alias("run_month")).agg(F.max(line).alias("line"))
    reviews = reviews.withColumn("reviewed_in", _run_month("reviewed_at"))
    reviewed = reviews.select("asset_id", F.col("reviewed_in").alias("run_month")).distinct()
    months = exported.join(reviewed, ["asset_id", "run_month"], "full")
    so_far = Window.partitionBy("asset_id").orderBy("run_month")
    states = months.withColumn("line", F.max("line").over(so_far)).where("line IS NOT NULL")
    states = states.select("asset_id", "run_month", title_light("line.title").alias("title"), credit_light("line.writers").alias("writers"))
    states = stage_table(states, fresh_dir(spark, "asset-states"))

    state = F.struct("asset_id", "run_month").alias("asset_id")
    known = reviews.join(states.select("asset_id", "run_month"), "asset_id").where("reviewed_in <= run_month")
    verdicts = latest_verdicts(known.select("review_id", "song_id", state, "verdict", "reviewed_at")).select("song_id", "asset_id", "verdict")
    verdicts = stage_table(verdicts, fresh_dir(spark, "verdict-states"))
    chosen = choose_songs(catalog, states.select(state, "title", "writers"), verdicts, min_score).select("asset_id.asset_id", "asset_id.run_month", "song_id")
    return states.select("asset_id", "run_month").join(chosen, ["asset_id", "run_month"], "left")


def earnings_changes(usage: DataFrame, history: DataFrame) -> DataFrame:
    """``(song_id, run_month, micros)``: by how much each run changes what a song has earned.

    An asset's whole revenue so far counts for its current song. If the song
    changes, the old one loses all of it and the new one gains it.
    """
    reported = usage.dropDuplicates(["usage_id"]).where("asset_id IS NOT NULL").groupBy("asset_id", _run_month("reported_at").alias("run_month")).agg(
        F.sum(F.coalesce("revenue_micros", F.lit(0))).alias("micros"))
    months = reported.join(history.withColumn("claim", F.struct("song_id")).drop("song_id"), ["asset_id", "run_month"], "full")
    so_far = Window.partitionBy("asset_id").orderBy("run_month")
    months = months.select("asset_id", "run_month", F.sum("micros").over(so_far).alias("total"), F.last("claim", True).over(so_far)["song_id"].alias("song_id"))
    now = F.struct("song_id", F.coalesce("total", F.lit(0)).alias("micros"))
    before = F.struct(F.lag("song_id").over(so_far).alias("song_id"), (-F.coalesce(F.lag("total").over(so_far), F.lit(0))).alias("micros"))
    changes = months.select("run_month", F.array(now, before).alias("changes")).select("run_month", F.inline("changes"))
    return changes.where("song_id IS NOT NULL").groupBy("song_id", "run_month").agg(F.sum("micros").alias("micros"))


def close_runs(changes: DataFrame, root: str, through: int) -> DataFrame:
    """Close all open runs up to month ``through`` in the ledger at ``root`` and return
    the whole ledger: ``(song_id, run_month, payment_micros, earned_micros)``.

    ``changes`` are those of :func:`earnings_changes` over all data so far. Closed
    runs are never written again. If data that belong to a closed run turn up
    later, the next run pays the difference, so payments always add up to what a
    song has earned.
    """
    ledger = VersionedTable(changes.sparkSession, root, PAYMENT_SCHEMA)
    closed = max(ledger.committed(), default=0)
    if through <= closed:
        return ledger.read_all()
    next_run = closed + (89 if closed % 100 == 12 else 1)
    zero = F.lit(0).cast("long")
    earned = changes.where(F.col("run_month") <= through)
    if closed:
        earned = earned.withColumn("run_month", F.greatest("run_month", F.lit(next_run)))
    paid = ledger.read_all().select("song_id", F.lit(next_run).alias("run_month"), zero.alias("micros"), (-F.col("payment_micros")).alias("payment"))
    runs = earned.select("song_id", "run_month", "micros", F.col("micros").alias("payment")).unionByName(paid)
    runs = runs.groupBy("song_id", "run_month").agg(F.sum("micros").alias("micros"), F.sum("payment").alias("payment_micros"))
    total = F.sum("micros").over(Window.partitionBy("song_id").orderBy("run_month"))
    runs = runs.select("song_id", "run_month", "payment_micros", total.alias("earned_micros")).where("payment_micros <> 0")
    ledger.write(runs, through)
    ledger.commit(through)
    return ledger.read_all()


# ---------------------------------------------------------------- table jobs

def run_writer_revenue_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return writer_statement(run_monthly_revenue_statement(spark, base_dir), read_catalog(spark, base_dir))


def run_royalty_payment_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    history = claim_history(
        read_catalog(spark, base_dir), read_table(spark, base_dir, "asset_export", EXPORT_COLUMNS), read_table(spark, base_dir, "pair_reviews", REVIEW_COLUMNS))
    changes = stage_table(earnings_changes(read_table(spark, base_dir, "asset_usage", REPORT_COLUMNS), history), fresh_dir(spark, "earnings"))
    last = changes.agg(F.max("run_month")).first()[0]
    return close_runs(changes, fresh_dir(spark, "payments"), last or 0)
