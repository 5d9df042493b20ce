"""Preparing one side of the linkage: clean, drop unusable rows, deduplicate.

Deduplication keeps, for every cleaned (title, credit), the row with the
smallest id. It is a plain ``groupBy(...).agg(min(id))``: Spark combines on
the map side before the shuffle, so a (title, credit) repeated millions of
times costs one row per map task in the exchange, and the result does not
depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.clean import cleaners
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir


def clean_side(df: DataFrame, id_col: str, title_col: str, credit_col: str, profile: str) -> DataFrame:
    """Project ``(id, title, credit)`` with the profile's cleaning applied."""
    title_fn, credit_fn = cleaners(profile)
    return df.select(
        F.col(id_col).alias(id_col),
        title_fn(title_col).alias(title_col),
        credit_fn(credit_col).alias(credit_col),
    )


def usable_rows(cleaned: DataFrame, id_col: str, title_col: str, credit_col: str, profile: str) -> DataFrame:
    """Rows with an id and a clean title; the full profile also needs a credit."""
    keep = F.col(id_col).isNotNull() & F.col(title_col).isNotNull()
    if profile == "full":
        keep = keep & F.col(credit_col).isNotNull()
    return cleaned.filter(keep)


def prepare_side(
    df: DataFrame,
    id_col: str,
    title_col: str = "title",
    credit_col: str = "composer",
    profile: str = "light",
) -> DataFrame:
    """Clean one side and keep the smallest id per cleaned (title, credit).

    Null credits group together (``light`` keeps them; ``full`` drops them).
    Returns columns ``(id_col, title_col, credit_col)``.
    """
    rows = usable_rows(clean_side(df, id_col, title_col, credit_col, profile), id_col, title_col, credit_col, profile)
    return rows.groupBy(title_col, credit_col).agg(F.min(id_col).alias(id_col)).select(
        id_col, title_col, credit_col
    )


def prepare_catalog(catalog: DataFrame, profile: str = "light") -> DataFrame:
    """``song_catalog`` → ``(song_id, title, composer)``."""
    return prepare_side(catalog, "song_id", "title", "composer", profile)


def prepare_assets(assets: DataFrame, profile: str = "light") -> DataFrame:
    """``asset_export`` → ``(asset_id, title, writers)``."""
    return prepare_side(assets, "asset_id", "title", "writers", profile)


def prepared_sides(catalog: DataFrame, assets: DataFrame, profile: str = "light") -> tuple[DataFrame, DataFrame]:
    """Both sides prepared, as tables in the shared folder: joins read them more than once."""
    spark = catalog.sparkSession
    return (
        stage_table(prepare_catalog(catalog, profile), fresh_dir(spark, f"catalog-{profile}")),
        stage_table(prepare_assets(assets, profile), fresh_dir(spark, f"assets-{profile}")),
    )


def dedup_any_survivor(df: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with an arbitrary member id and the group's
    distinct-id count."""
    return df.groupBy(*keys).agg(
        F.any_value(id_col).alias(id_col), F.count_distinct(id_col).alias("n_ids")
    )


def drop_report(df: DataFrame, side: str, id_col: str, title_col: str, credit_col: str, profile: str) -> DataFrame:
    """How many input rows each preparation step removes, in step order.

    Two aggregations, both combined map-side: distinct kept keys per reason,
    then totals.
    """
    c = clean_side(df, id_col, title_col, credit_col, profile)
    reason = (
        F.when(F.col(id_col).isNull(), "null_id")
        .when(F.col(title_col).isNull(), "null_title")
        .when(F.lit(profile == "full") & F.col(credit_col).isNull(), "null_credit")
        .otherwise("kept")
    )
    kept = F.col("reason") == "kept"
    per_key = (
        c.withColumn("reason", reason)
        .groupBy(
            "reason",
            F.when(kept, F.col(title_col)).alias("t"),
            F.when(kept, F.col(credit_col)).alias("k"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_key.groupBy().agg(
        F.sum("n").alias("n_input"),
        F.sum(F.when(F.col("reason") == "null_id", F.col("n")).otherwise(0)).alias("n_null_id"),
        F.sum(F.when(F.col("reason") == "null_title", F.col("n")).otherwise(0)).alias("n_null_title"),
        F.sum(F.when(F.col("reason") == "null_credit", F.col("n")).otherwise(0)).alias("n_null_credit"),
        F.sum(F.when(kept, F.col("n") - 1).otherwise(0)).alias("n_deduplicated"),
        F.sum(F.when(kept, 1).otherwise(0)).alias("n_kept"),
    )
    return totals.select(
        F.lit(side).alias("side"),
        F.lit(profile).alias("profile"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in
          ("n_input", "n_null_id", "n_null_title", "n_null_credit", "n_deduplicated", "n_kept")],
    )
