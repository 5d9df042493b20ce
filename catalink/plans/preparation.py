"""Cleaning and preparation reports for both sides of the linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.clean import UNKNOWN_WRITER_PHRASE, cleaners
from catalink.operators.prepare import (
    clean_side,
    dedup_any_survivor,
    drop_report,
    prepare_assets,
    prepare_catalog,
    usable_rows,
)
from catalink.sources.tables import read_assets, read_catalog

SIDES = ("catalog", "assets")


def side_values(catalog: DataFrame, assets: DataFrame, field: str) -> DataFrame:
    """``(side, id, raw)``, one row per distinct (side, id).

    ``field`` is ``title`` or ``credit``. Catalog ids are song ids; asset ids
    are the export's row index as decimal text (repeated export lines share
    it and are identical).
    """
    cat_field = "title" if field == "title" else "composer"
    ast_field = "title" if field == "title" else "writers"
    cat = catalog.select(
        F.lit("catalog").alias("side"), F.col("song_id").cast("string").alias("id"), F.col(cat_field).alias("raw")
    ).dropDuplicates(["side", "id"])
    ast = assets.select(
        F.lit("assets").alias("side"), F.col("row_index").cast("string").alias("id"), F.col(ast_field).alias("raw")
    ).dropDuplicates(["side", "id"])
    return cat.unionByName(ast)


def normalize(catalog: DataFrame, assets: DataFrame, field: str, profile: str) -> DataFrame:
    """``(side, id, raw, clean)`` under one cleaning profile."""
    title_fn, credit_fn = cleaners(profile)
    fn = title_fn if field == "title" else credit_fn
    return side_values(catalog, assets, field).withColumn("clean", fn("raw"))


CREDIT_CLASSES = ("missing", "placeholder", "partial", "named")


def credit_placeholder_profile(catalog: DataFrame, assets: DataFrame) -> DataFrame:
    """Share of credits per side that are missing, placeholders, partly
    unknown or named, under light cleaning."""
    spark = catalog.sparkSession
    creds = normalize(catalog, assets, "credit", "light")
    cls = (
        F.when(F.col("raw").isNull(), "missing")
        .when(F.col("clean").isNull(), "placeholder")
        .when(F.col("clean").rlike(UNKNOWN_WRITER_PHRASE), "partial")
        .otherwise("named")
    )
    counts = creds.groupBy("side", cls.alias("credit_class")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame([(s, c) for s in SIDES for c in CREDIT_CLASSES], "side string, credit_class string")
    full = frame.join(counts, ["side", "credit_class"], "left").withColumn(
        "n_rows", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    totals = full.groupBy("side").agg(F.sum("n_rows").alias("_total"))
    return full.join(totals, "side").select(
        "side",
        "credit_class",
        "n_rows",
        F.when(F.col("_total") > 0, F.col("n_rows") / F.col("_total")).otherwise(F.lit(0.0)).alias("share"),
    )


def dedup_lost_ids(catalog: DataFrame) -> DataFrame:
    """Title-and-composer groups holding two or more distinct song ids: the
    id that preparation keeps and the ids it hides."""
    rows = usable_rows(clean_side(catalog, "song_id", "title", "composer", "light"), "song_id", "title", "composer", "light")
    groups = (
        rows.select("title", "composer", "song_id")
        .distinct()
        .groupBy("title", "composer")
        .agg(F.min("song_id").alias("kept_id"), F.array_sort(F.collect_set("song_id")).alias("_ids"))
        .filter(F.size("_ids") >= 2)
    )
    return groups.select(
        "title", "composer", "kept_id", F.filter("_ids", lambda x: x != F.col("kept_id")).alias("other_ids")
    )


def any_survivor_catalog(catalog: DataFrame) -> DataFrame:
    rows = usable_rows(clean_side(catalog, "song_id", "title", "composer", "full"), "song_id", "title", "composer", "full")
    return dedup_any_survivor(rows, "song_id", ["title", "composer"]).select("title", "composer", "song_id", "n_ids")


def prepare_drop_report(catalog: DataFrame, assets: DataFrame) -> DataFrame:
    parts = [
        drop_report(catalog, "catalog", "song_id", "title", "composer", p) for p in ("light", "full")
    ] + [drop_report(assets, "assets", "asset_id", "title", "writers", p) for p in ("light", "full")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- table jobs

def _sides(spark, base_dir):
    return read_catalog(spark, base_dir), read_assets(spark, base_dir)


def run_normalize_titles_light(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(*_sides(spark, base_dir), "title", "light")


def run_normalize_titles_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(*_sides(spark, base_dir), "title", "full")


def run_normalize_credits_light(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(*_sides(spark, base_dir), "credit", "light")


def run_normalize_credits_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize(*_sides(spark, base_dir), "credit", "full")


def run_credit_placeholder_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_placeholder_profile(*_sides(spark, base_dir))


def run_prepare_catalog_light(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_catalog(read_catalog(spark, base_dir), "light")


def run_prepare_catalog_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_catalog(read_catalog(spark, base_dir), "full")


def run_prepare_assets_light(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_assets(read_assets(spark, base_dir), "light")


def run_prepare_assets_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_assets(read_assets(spark, base_dir), "full")


def run_dedup_any_survivor(spark: SparkSession, base_dir: str) -> DataFrame:
    return any_survivor_catalog(read_catalog(spark, base_dir))


def run_dedup_lost_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_lost_ids(read_catalog(spark, base_dir))


def run_prepare_drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_drop_report(*_sides(spark, base_dir))
