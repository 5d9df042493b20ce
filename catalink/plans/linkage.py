"""Exact-title linkage: pair catalog songs and platform assets whose lightly
cleaned titles are equal, then compare their writer credits.

Plan shape: each side is cleaned and deduplicated (one map-side-combined
aggregation), credit tokens are computed once per prepared row, the sides
meet in one skew-safe equi-join on the title, and the score is a projection
over the joined rows. Nothing is collected and no best match is picked: a
title shared by m songs and n assets yields all m*n pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.score import add_token_set_score, credit_tokens
from catalink.operators.joins import skew_safe_join
from catalink.operators.prepare import prepared_sides
from catalink.sources.tables import read_assets, read_catalog

MIN_SCORE = 85
PAIR_COLUMNS = ["song_id", "asset_id", "title", "composer", "writers"]
SCORED_COLUMNS = PAIR_COLUMNS + ["score"]


def exact_title_pairs(catalog_prepared: DataFrame, assets_prepared: DataFrame, hot_pairs: int | None = None) -> DataFrame:
    """Every (song row, asset row) with equal clean titles, unscored."""
    return skew_safe_join(catalog_prepared, assets_prepared, ["title"], hot_pairs=hot_pairs).select(*PAIR_COLUMNS)


def score_exact_pairs(catalog_prepared: DataFrame, assets_prepared: DataFrame, hot_pairs: int | None = None) -> DataFrame:
    """Exact-title pairs with the token-set score of their credits.

    Tokens are computed on the prepared sides, before the join multiplies rows.
    """
    cat = catalog_prepared.withColumn("_tc", credit_tokens("composer"))
    ast = assets_prepared.withColumn("_tw", credit_tokens("writers"))
    pairs = skew_safe_join(cat, ast, ["title"], hot_pairs=hot_pairs)
    return add_token_set_score(pairs.select(*PAIR_COLUMNS, "_tc", "_tw"), "_tc", "_tw").select(*SCORED_COLUMNS)


def match_scored(catalog: DataFrame, assets: DataFrame, hot_pairs: int | None = None) -> DataFrame:
    """Raw ``song_catalog`` and ``asset_export`` → scored same-title pairs."""
    return score_exact_pairs(*prepared_sides(catalog, assets), hot_pairs)


def outcome(score: F.Column, composer: F.Column, writers: F.Column, min_score: int = MIN_SCORE) -> F.Column:
    """``null_credit`` when a credit is missing, else ``confident`` at or above
    ``min_score``, else ``rejected``."""
    return (
        F.when(composer.isNull() | writers.isNull(), F.lit("null_credit"))
        .when(score >= min_score, F.lit("confident"))
        .otherwise(F.lit("rejected"))
    )


def with_outcome(scored: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    return scored.withColumn("outcome", outcome(F.col("score"), F.col("composer"), F.col("writers"), min_score))


def select_confident(scored: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Both credits present and score at least ``min_score``; score dropped."""
    both = F.col("composer").isNotNull() & F.col("writers").isNotNull()
    return scored.filter(both & (F.col("score") >= min_score)).select(*PAIR_COLUMNS)


def select_null_credit(scored: DataFrame) -> DataFrame:
    """At least one credit missing; score dropped."""
    return scored.filter(F.col("composer").isNull() | F.col("writers").isNull()).select(*PAIR_COLUMNS)


def select_rejected(scored: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Both credits present but score under ``min_score``; score kept."""
    both = F.col("composer").isNotNull() & F.col("writers").isNotNull()
    return scored.filter(both & (F.col("score") < min_score)).select(*SCORED_COLUMNS)


def scored_pairs_report(scored: DataFrame) -> DataFrame:
    """The original scored-pairs layout: ratio 0 where a credit is missing."""
    ratio = F.when(F.col("composer").isNull() | F.col("writers").isNull(), F.lit(0)).otherwise(F.col("score"))
    return scored.select(
        "song_id",
        ratio.cast("int").alias("ratio"),
        "asset_id",
        "title",
        F.col("composer").alias("catalog_composer"),
        F.col("writers").alias("platform_writers"),
    )


OUTCOMES = ("confident", "null_credit", "rejected")


def match_summary(scored: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Pairs per outcome, all three outcomes present."""
    spark = scored.sparkSession
    counts = with_outcome(scored, min_score).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return frame.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_pairs")
    )


def null_credit_breakdown(scored: DataFrame) -> DataFrame:
    """Null-credit pairs by which side lacks a credit."""
    spark = scored.sparkSession
    missing = (
        F.when(F.col("composer").isNull() & F.col("writers").isNull(), "both")
        .when(F.col("composer").isNull(), "catalog")
        .otherwise("platform")
    )
    agg = (
        select_null_credit(scored)
        .withColumn("missing", missing)
        .groupBy("missing")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.count_distinct("song_id").alias("n_songs"),
            F.count_distinct("asset_id").alias("n_assets"),
        )
    )
    frame = spark.createDataFrame([("catalog",), ("platform",), ("both",)], "missing string")
    return frame.join(agg, "missing", "left").select(
        "missing", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_pairs", "n_songs", "n_assets")]
    )


def score_histogram(scored: DataFrame) -> DataFrame:
    """Pairs at each score 0..100 and at that score or above.

    The 101-row frame is fixed by the score range, so the running sum over it
    runs in one small task whatever the data size.
    """
    from pyspark.sql import Window

    spark = scored.sparkSession
    per = scored.filter(F.col("score").isNotNull()).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(0, 101).select(F.col("id").cast("int").alias("score"))
    hist = frame.join(F.broadcast(per), "score", "left").select(
        "score", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_pairs")
    )
    w = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.select("score", "n_pairs", F.sum("n_pairs").over(w).cast("bigint").alias("n_at_least"))


def distinct_credit_scores(pairs: DataFrame) -> DataFrame:
    """Token-set score of every distinct (composer, writers) with both present.

    Distinct pairs are found with a map-side-combined aggregation, so the
    score runs once per credit pair rather than once per candidate row.
    """
    both = pairs.filter(F.col("composer").isNotNull() & F.col("writers").isNotNull())
    distinct = both.select("composer", "writers").distinct()
    tokens = distinct.select("composer", "writers", credit_tokens("composer").alias("_tc"), credit_tokens("writers").alias("_tw"))
    return add_token_set_score(tokens, "_tc", "_tw").select("composer", "writers", "score")


def credit_edit_distance(scored: DataFrame) -> DataFrame:
    """Both credits present: token-set score beside the credit edit distance."""
    both = scored.filter(F.col("composer").isNotNull() & F.col("writers").isNotNull())
    return both.select(
        "song_id", "asset_id", "composer", "writers", "score",
        F.levenshtein("composer", "writers").alias("name_distance"),
    )


# ---------------------------------------------------------------- table jobs

def run_match_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_scored(read_catalog(spark, base_dir), read_assets(spark, base_dir))


def run_match_confident(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_confident(run_match_scored(spark, base_dir))


def run_match_null_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_null_credit(run_match_scored(spark, base_dir))


def run_match_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_rejected(run_match_scored(spark, base_dir))


def run_match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_summary(run_match_scored(spark, base_dir))


def run_null_credit_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_credit_breakdown(run_match_scored(spark, base_dir))


def run_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_histogram(run_match_scored(spark, base_dir))


def run_scored_pairs_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_pairs_report(run_match_scored(spark, base_dir))


def run_exact_title_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_title_pairs(*prepared_sides(read_catalog(spark, base_dir), read_assets(spark, base_dir)))


def run_token_set_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_credit_scores(run_exact_title_pairs(spark, base_dir))


def run_credit_edit_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_edit_distance(run_match_scored(spark, base_dir))
