"""Reports over the exact-title linkage: per-song status, best candidates,
conflicting claims, unmatched songs, title fan-out and per-source and
per-month match counts.

All of them aggregate with ``groupBy`` (combined map-side) instead of windows,
so a hot song, asset or title never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.clean import credit_light, title_light
from catalink.functions.score import add_credit, agreeing
from catalink.operators.joins import skew_safe_join
from catalink.operators.prepare import prepare_assets, prepare_catalog
from catalink.plans.linkage import MIN_SCORE, OUTCOMES, match_scored, select_confident, with_outcome
from catalink.sources.tables import read_assets, read_catalog, read_table


def song_match_status(catalog_prepared: DataFrame, scored: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Best outcome per prepared song: confident > null_credit > rejected > unmatched."""
    o = with_outcome(scored, min_score)
    per_song = o.groupBy("song_id").agg(
        F.max((F.col("outcome") == "confident").cast("int")).alias("_c"),
        F.max((F.col("outcome") == "null_credit").cast("int")).alias("_n"),
        F.max((F.col("outcome") == "rejected").cast("int")).alias("_r"),
        F.count_distinct("asset_id").alias("_assets"),
    )
    status = (
        F.when(F.col("_c") == 1, "confident")
        .when(F.col("_n") == 1, "null_credit")
        .when(F.col("_r") == 1, "rejected")
        .otherwise("unmatched")
    )
    return catalog_prepared.join(per_song, "song_id", "left").select(
        "song_id", "title", status.alias("status"), F.coalesce(F.col("_assets"), F.lit(0)).cast("bigint").alias("n_assets")
    )


def best_asset_per_song(scored: DataFrame) -> DataFrame:
    """Per song, the candidate with the highest score (ties: smallest
    asset_id, then smallest writers) and the number of candidates."""
    cand = scored.filter(F.col("score").isNotNull())
    best = cand.groupBy("song_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "asset_id", "writers")).alias("_b"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select(
        "song_id", "_b.asset_id", "_b.writers", (-F.col("_b.neg")).cast("int").alias("score"), "n_candidates"
    )


def asset_multi_claims(confident: DataFrame) -> DataFrame:
    """Assets that confidently match two or more distinct songs."""
    per = (
        confident.select("asset_id", "song_id")
        .distinct()
        .groupBy("asset_id")
        .agg(F.count(F.lit(1)).alias("n_songs"), F.array_sort(F.collect_list("song_id")).alias("song_ids"))
    )
    return per.filter(F.col("n_songs") >= 2).select("asset_id", F.col("n_songs").cast("bigint"), "song_ids")


def unmatched_catalog_songs(catalog_prepared: DataFrame, assets_prepared: DataFrame) -> DataFrame:
    """Prepared songs whose title no prepared asset carries."""
    titles = assets_prepared.select("title").distinct()
    return catalog_prepared.join(titles, "title", "left_anti").select("song_id", "title", "composer")


def title_fanout_profile(catalog_prepared: DataFrame, assets_prepared: DataFrame) -> DataFrame:
    """Candidate pairs per shared title and their share of all pairs."""
    songs = catalog_prepared.groupBy("title").agg(F.count(F.lit(1)).alias("n_songs"))
    assets = assets_prepared.groupBy("title").agg(F.count(F.lit(1)).alias("n_assets"))
    per = songs.join(assets, "title").withColumn("n_pairs", F.col("n_songs") * F.col("n_assets"))
    total = per.agg(F.sum("n_pairs")).first()[0] or 0
    return per.select(
        "title",
        F.col("n_songs").cast("bigint"),
        F.col("n_assets").cast("bigint"),
        F.col("n_pairs").cast("bigint"),
        (F.col("n_pairs") / F.lit(float(total)) if total else F.lit(0.0)).alias("share"),
    )


def summary_by_source(scored: DataFrame, catalog: DataFrame, sources: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Pairs per catalog delivery source and outcome, every combination present."""
    song_source = catalog.select("song_id", "source_id").dropDuplicates(["song_id"])
    per = (
        with_outcome(scored, min_score)
        .groupBy("song_id", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(song_source, "song_id", "left")
        .groupBy("source_id", "outcome")
        .agg(F.sum("n").alias("n"))
    )
    frame = sources.select(
        "source_id", "source_name", F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome")
    )
    return frame.join(per, ["source_id", "outcome"], "left").select(
        "source_id", "source_name", "outcome", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_pairs")
    )


def confident_pairs(rows: DataFrame, catalog_prepared: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Distinct light-clean ``(title, writers)`` of ``rows`` with each prepared song
    that they confidently match. ``rows`` has clean ``title`` and ``writers``.

    Distinct keys are scored, not rows, so repeated export lines cost nothing.
    """
    keys = rows.filter(F.col("writers").isNotNull()).select("title", "writers").distinct()
    cat = add_credit(catalog_prepared.filter(F.col("composer").isNotNull()), "composer", "_tc")
    pairs = skew_safe_join(cat, add_credit(keys, "writers", "_tw"), ["title"])
    return agreeing(pairs, "_tc", "_tw", min_score).select("title", "writers", "song_id")


def confident_keys(rows: DataFrame, catalog_prepared: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Those of :func:`confident_pairs`'s ``(title, writers)`` that match any song, once each."""
    return confident_pairs(rows, catalog_prepared, min_score).select("title", "writers").distinct()


def clean_export_rows(assets: DataFrame) -> DataFrame:
    """Distinct export lines with an asset id and a light-clean title."""
    rows = assets.dropDuplicates(["row_index"]).select(
        "row_index", "asset_id", "export_month", "exported_at",
        title_light("title").alias("title"), credit_light("writers").alias("writers"),
    )
    return rows.filter(F.col("asset_id").isNotNull() & F.col("title").isNotNull())


def match_rate_by_export_month(assets: DataFrame, catalog_prepared: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Per export batch: lines, lines with a confident catalog match, rate."""
    rows = clean_export_rows(assets)
    per_key = rows.groupBy("export_month", "title", "writers").agg(F.count(F.lit(1)).alias("n"))
    hits = confident_keys(rows, catalog_prepared, min_score).withColumn("_hit", F.lit(1))
    joined = per_key.join(hits, ["title", "writers"], "left")
    out = joined.groupBy("export_month").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("_hit") == 1, F.col("n")).otherwise(0)).alias("n_matched")
    )
    return out.select(
        "export_month",
        F.col("n_rows").cast("bigint"),
        F.col("n_matched").cast("bigint"),
        (F.col("n_matched") / F.col("n_rows")).alias("rate"),
    )


def latest_asset_rows(assets: DataFrame) -> DataFrame:
    """Per asset id, its latest export line (greatest exported_at, then
    greatest row_index), unchanged, with its number of distinct lines."""
    latest = assets.filter(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.max(F.struct("exported_at", "row_index", "title", "writers", "asset_type", "export_month")).alias("_l"),
        F.count_distinct("row_index").alias("n_rows"),
    )
    return latest.select(
        "asset_id", "_l.row_index", "_l.title", "_l.writers", "_l.asset_type", "_l.exported_at", "_l.export_month",
        F.col("n_rows").cast("bigint"),
    )


# ---------------------------------------------------------------- table jobs

def _prepared(spark, base_dir):
    return prepare_catalog(read_catalog(spark, base_dir), "light"), prepare_assets(read_assets(spark, base_dir), "light")


def run_song_match_status(spark: SparkSession, base_dir: str) -> DataFrame:
    cat, ast = _prepared(spark, base_dir)
    from catalink.plans.linkage import score_exact_pairs

    return song_match_status(cat, score_exact_pairs(cat, ast))


def run_best_asset_per_song(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_asset_per_song(match_scored(read_catalog(spark, base_dir), read_assets(spark, base_dir)))


def run_asset_multi_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = match_scored(read_catalog(spark, base_dir), read_assets(spark, base_dir))
    return asset_multi_claims(select_confident(scored))


def run_unmatched_catalog_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return unmatched_catalog_songs(*_prepared(spark, base_dir))


def run_title_fanout_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_fanout_profile(*_prepared(spark, base_dir))


def run_summary_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog = read_table(spark, base_dir, "song_catalog", ["song_id", "title", "composer", "source_id"])
    scored = match_scored(catalog, read_assets(spark, base_dir))
    return summary_by_source(scored, catalog, read_table(spark, base_dir, "catalog_sources"))


def run_match_rate_by_export_month(spark: SparkSession, base_dir: str) -> DataFrame:
    assets = read_table(spark, base_dir, "asset_export", ["row_index", "asset_id", "title", "writers", "export_month", "exported_at"])
    return match_rate_by_export_month(assets, prepare_catalog(read_catalog(spark, base_dir), "light"))


def run_latest_asset_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["row_index", "asset_id", "title", "writers", "asset_type", "exported_at", "export_month"]
    return latest_asset_rows(read_table(spark, base_dir, "asset_export", cols))
