"""What a publisher delivers and earns: one claimed song for each platform asset,
the revenue of every song, and the revenue that is still unclaimed.

Many assets share a title and a credit, so credits are compared once for each
distinct pair and only agreeing ones are joined back to assets. Usage lines are
summed for each asset and month before they meet the claims, which keeps assets
with many lines, and all lines without a claim, from gathering in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.clean import credit_light, title_light
from catalink.functions.score import add_credit, add_token_set_score, agreeing, credit_tokens
from catalink.operators.joins import skew_safe_join
from catalink.operators.prepare import prepare_catalog
from catalink.plans.linkage import MIN_SCORE
from catalink.plans.reports import latest_asset_rows
from catalink.plans.reviews import REVIEW_COLUMNS, latest_verdicts
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir, read_catalog, read_table
from catalink.streaming.versioned import VersionedTable

CLAIM_SCHEMA = "asset_id string, song_id string, basis string, score int, n_candidates long"
LATEST_COLUMNS = ["row_index", "asset_id", "title", "writers", "asset_type", "exported_at", "export_month"]
USAGE_COLUMNS = ["usage_id", "asset_id", "usage_month", "plays", "revenue_micros"]


def clean_latest_assets(assets: DataFrame) -> DataFrame:
    """``(asset_id, title, writers)`` of each asset's latest export line, lightly cleaned."""
    return latest_asset_rows(assets).select("asset_id", title_light("title").alias("title"), credit_light("writers").alias("writers"))


def _agreeing(songs: DataFrame, assets: DataFrame, min_score: int) -> DataFrame:
    """``(asset_id, song_id, score)`` with equal titles and credits that score at least ``min_score``."""
    keys = assets.where("title IS NOT NULL AND writers IS NOT NULL").select("title", "writers").distinct()
    songs = add_credit(songs.where("composer IS NOT NULL").select("song_id", "title", "composer"), "composer", "_tc")
    pairs = skew_safe_join(songs, add_credit(keys, "writers", "_tw"), ["title"])
    scored = stage_table(agreeing(pairs, "_tc", "_tw", min_score).select("title", "writers", "song_id", "score"), fresh_dir(assets.sparkSession, "agreeing-credits"))
    return skew_safe_join(scored, assets, ["title", "writers"]).select("asset_id", "song_id", "score")


def _reviewed(catalog: DataFrame, assets: DataFrame, matches: DataFrame) -> DataFrame:
    """``(asset_id, song_id, score)`` for reviewed pairs whose song and asset are known."""
    songs = catalog.select("song_id", credit_tokens(credit_light("composer")).alias("_tc")).dropDuplicates(["song_id"])
    assets = assets.select("asset_id", credit_tokens("writers").alias("_tw"))
    return add_token_set_score(matches.join(songs, "song_id").join(assets, "asset_id"), "_tc", "_tw").select("asset_id", "song_id", "score")


def choose_songs(catalog: DataFrame, assets: DataFrame, verdicts: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """The claimed song of each of the lightly cleaned ``assets``, by the rules of
    :func:`platform_claims`.

    ``assets`` has one row for each ``asset_id``, ``verdicts`` one for each pair;
    the id may be of any type that can be compared.
    """
    songs = stage_table(prepare_catalog(catalog), fresh_dir(catalog.sparkSession, "songs"))
    by_rule = _agreeing(songs, assets, min_score).join(verdicts.where("verdict = 'no_match'"), ["song_id", "asset_id"], "left_anti")
    by_review = _reviewed(catalog, assets, verdicts.where("verdict = 'match'").select("song_id", "asset_id"))
    both = by_rule.withColumn("reviewed", F.lit(False)).unionByName(by_review.withColumn("reviewed", F.lit(True)))
    songs_of = both.groupBy("asset_id", "song_id").agg(F.max("reviewed").alias("reviewed"), F.max("score").alias("score"))
    first = F.min(F.struct((~F.col("reviewed")).alias("by_rule"), (-F.coalesce("score", F.lit(-1))).alias("order"), "song_id", "score"))
    best = songs_of.groupBy("asset_id").agg(first.alias("best"), F.count(F.lit(1)).alias("n_candidates"))
    basis = F.when(F.col("best.by_rule"), "rule").otherwise("review")
    return best.select("asset_id", "best.song_id", basis.alias("basis"), "best.score", "n_candidates")


def platform_claims(catalog: DataFrame, assets: DataFrame, reviews: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """The one song that each asset is claimed for: ``(asset_id, song_id, basis, score, n_candidates)``.

    Candidates are songs with the asset's title and an agreeing credit (basis
    ``rule``), unless the current verdict on the pair is ``no_match``, and songs
    whose current verdict is ``match`` (basis ``review``), whatever their title.
    A reviewed song comes first, then the highest score, then the smallest id.
    """
    assets = stage_table(clean_latest_assets(assets), fresh_dir(catalog.sparkSession, "latest-assets"))
    return choose_songs(catalog, assets, latest_verdicts(reviews).select("song_id", "asset_id", "verdict"), min_score)


def publish_claims(claims: DataFrame, root: str) -> DataFrame:
    """Write the claim list as the next version of the table at ``root`` and return it.

    Readers see the earlier list until the new one is complete.
    """
    table = VersionedTable(claims.sparkSession, root, CLAIM_SCHEMA)
    version = max(table.committed(), default=0) + 1
    table.write(claims, version)
    table.commit(version)
    return table.read()


def monthly_revenue(usage: DataFrame, claims: DataFrame) -> DataFrame:
    """Lines, assets, plays and revenue of each song and month.

    Each distinct ``usage_id`` counts once, under the song that its asset is
    claimed for or under a null song. All rows together add up to all lines.
    """
    amount = lambda c: F.sum(F.coalesce(c, F.lit(0)))
    per_asset = usage.dropDuplicates(["usage_id"]).groupBy("asset_id", "usage_month").agg(
        F.count(F.lit(1)).alias("n_lines"), amount("plays").alias("plays"), amount("revenue_micros").alias("revenue_micros"))
    claimed = per_asset.join(claims.select("asset_id", "song_id"), "asset_id", "left")
    return claimed.groupBy("song_id", "usage_month").agg(
        F.sum("n_lines").alias("n_lines"), F.count("asset_id").alias("n_assets"), F.sum("plays").alias("plays"), F.sum("revenue_micros").alias("revenue_micros"))


def revenue_at_stake(usage: DataFrame, catalog: DataFrame, assets: DataFrame, reviews: DataFrame, claims: DataFrame) -> DataFrame:
    """For each song, the number and revenue of unclaimed assets with its title.

    Assets count as ``null_credit`` if one of the credits is missing, else as
    ``rejected``. Pairs with the current verdict ``no_match`` don't count. Songs
    and assets of a title never meet: its totals do, less the excluded pairs.
    """
    songs = prepare_catalog(catalog)
    revenue = usage.dropDuplicates(["usage_id"]).groupBy("asset_id").agg(F.sum(F.coalesce("revenue_micros", F.lit(0))).alias("micros"))
    unclaimed = clean_latest_assets(assets).join(claims, "asset_id", "left_anti").where("title IS NOT NULL").join(revenue, "asset_id", "left")
    unclaimed = unclaimed.select("asset_id", "title", F.col("writers").isNull().alias("no_writers"), F.coalesce("micros", F.lit(0)).alias("micros"))
    unclaimed = stage_table(unclaimed, fresh_dir(catalog.sparkSession, "unclaimed-assets"))

    measures = {f"{kind}_{what}": (missing, value) for kind, missing in (("null_credit", True), ("rejected", False))
                for what, value in (("assets", F.lit(1)), ("micros", F.col("micros")))}

    def totals(rows: DataFrame, key: str, no_credit: F.Column) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(F.when(no_credit == missing, value).otherwise(0)).alias(name) for name, (missing, value) in measures.items()])

    by_title = totals(unclaimed, "title", F.col("no_writers"))
    all_of = {kind: F.col(f"null_credit_{kind}") + F.col(f"rejected_{kind}") for kind in ("assets", "micros")}
    no_composer = F.col("composer").isNull()
    candidates = songs.join(by_title, "title").select(
        "song_id", *[F.when(no_composer, all_of[k]).otherwise(F.col(f"null_credit_{k}")).alias(f"null_credit_{k}") for k in all_of],
        *[F.when(no_composer, 0).otherwise(F.col(f"rejected_{k}")).alias(f"rejected_{k}") for k in all_of])
    excluded = latest_verdicts(reviews).where("verdict = 'no_match'").select("song_id", "asset_id").join(songs, "song_id").join(unclaimed, ["asset_id", "title"])
    excluded = totals(excluded, "song_id", F.col("no_writers") | no_composer)
    less = [F.col(f"c.{name}") - F.coalesce(F.col(f"x.{name}"), F.lit(0)) for name in measures]
    left = candidates.alias("c").join(excluded.alias("x"), "song_id", "left").select("song_id", *[x.cast("long").alias(name) for x, name in zip(less, measures, strict=True)])
    return left.where("null_credit_assets + rejected_assets > 0")


# ---------------------------------------------------------------- table jobs

def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    claims = platform_claims(
        read_catalog(spark, base_dir), read_table(spark, base_dir, "asset_export", LATEST_COLUMNS), read_table(spark, base_dir, "pair_reviews", REVIEW_COLUMNS))
    return publish_claims(claims, fresh_dir(spark, "claims"))


def run_platform_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return _claims(spark, base_dir)


def run_monthly_revenue_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_revenue(read_table(spark, base_dir, "asset_usage", USAGE_COLUMNS), _claims(spark, base_dir))


def run_song_revenue_at_stake(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_at_stake(
        read_table(spark, base_dir, "asset_usage", USAGE_COLUMNS), read_catalog(spark, base_dir),
        read_table(spark, base_dir, "asset_export", LATEST_COLUMNS), read_table(spark, base_dir, "pair_reviews", REVIEW_COLUMNS), _claims(spark, base_dir))
