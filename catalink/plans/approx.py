"""Approximate and bounded-error reports: distinct counts, score quantiles
and high-overlap credit pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.score import credit_tokens
from catalink.operators.overlap import jaccard_join
from catalink.operators.prepare import prepare_assets, prepare_catalog
from catalink.plans.linkage import match_scored
from catalink.plans.preparation import normalize
from catalink.sources.tables import read_assets, read_catalog

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct_titles(catalog: DataFrame, assets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct light-clean titles and credits per
    side; relative standard deviation ``rsd``."""
    parts = []
    for field in ("title", "credit"):
        vals = normalize(catalog, assets, field, "light")
        parts.append(
            vals.groupBy("side").agg(F.approx_count_distinct("clean", rsd).cast("double").alias("estimate"))
            .select("side", F.lit(field).alias("field"), "estimate")
        )
    return parts[0].unionByName(parts[1])


def approx_score_quantiles(scored: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the non-null scores (rank error 1/accuracy)."""
    q = scored.filter(F.col("score").isNotNull()).agg(
        F.percentile_approx("score", list(quantiles), accuracy).alias("_q")
    )
    ps = F.array(*[F.lit(float(p)) for p in quantiles])
    return q.select(F.arrays_zip(ps.alias("p"), F.col("_q").alias("score")).alias("_z")).select(
        F.explode("_z").alias("_r")
    ).select(F.col("_r.p").alias("p"), F.col("_r.score").cast("int").alias("score"))


def credit_overlap_pairs(catalog_prepared: DataFrame, assets_prepared: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Distinct composers and writers whose token sets overlap with Jaccard
    at least ``threshold``."""
    comp = catalog_prepared.select("composer").where(F.col("composer").isNotNull()).distinct()
    wr = assets_prepared.select("writers").where(F.col("writers").isNotNull()).distinct()
    comp = comp.withColumn("_tc", credit_tokens("composer"))
    wr = wr.withColumn("_tw", credit_tokens("writers"))
    return jaccard_join(comp, wr, "composer", "writers", "_tc", "_tw", threshold)


def run_approx_distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_titles(read_catalog(spark, base_dir), read_assets(spark, base_dir))


def run_approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_score_quantiles(match_scored(read_catalog(spark, base_dir), read_assets(spark, base_dir)))


def run_approx_credit_overlap_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_overlap_pairs(
        prepare_catalog(read_catalog(spark, base_dir), "light"), prepare_assets(read_assets(spark, base_dir), "light")
    )
