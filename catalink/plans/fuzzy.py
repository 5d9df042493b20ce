"""Edit-distance title linkage: pair fully cleaned catalog and asset rows
whose titles are within a few edits, then compare credits.

Distinct titles go through the blocked edit-distance join once; the title
pairs are then joined back to the rows on each side. Nothing is all-pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.score import add_credit, add_token_set_score, agreeing, credit_tokens
from catalink.operators.joins import edit_distance_join, edit_distance_self_join, skew_safe_join
from catalink.operators.prepare import prepared_sides
from catalink.plans.linkage import MIN_SCORE, exact_title_pairs, score_exact_pairs, select_confident
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir, read_assets, read_catalog, read_table

FUZZY_COLUMNS = ["song_id", "asset_id", "title", "asset_title", "composer", "writers", "title_distance", "name_distance"]
MAX_TITLE_DISTANCE = 2
CLOSE_NAME_DISTANCE = 15


def title_pairs(catalog_prepared: DataFrame, assets_prepared: DataFrame, max_distance: int = MAX_TITLE_DISTANCE,
                hot_pairs: int | None = None) -> DataFrame:
    """``(title, asset_title, title_distance)`` for distinct titles within
    ``max_distance`` edits."""
    left = catalog_prepared.select("title")
    right = assets_prepared.select(F.col("title").alias("asset_title"))
    return edit_distance_join(left, right, "title", "asset_title", max_distance, "title_distance", hot_pairs)


def close_title_sides(catalog_prepared: DataFrame, assets_prepared: DataFrame, max_distance: int = MAX_TITLE_DISTANCE,
                      hot_pairs: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Songs with each ``asset_title`` within ``max_distance`` edits of theirs, and
    assets by ``asset_title``, to be joined by it. The prepared sides are read several times."""
    # each join reads its inputs twice, to count hot keys and to join, so they are staged
    spark = catalog_prepared.sparkSession
    tp = stage_table(title_pairs(catalog_prepared, assets_prepared, max_distance, hot_pairs), fresh_dir(spark, "title-pairs"))
    # A title with many songs and several close asset titles, or a title pair
    # with many rows on both sides, is split over buckets. The first join feeds
    # only the second, so adaptive execution sizes it; the second's rows may go
    # on to credit scoring, so they are spread over the shuffle partitions.
    songs = skew_safe_join(tp, catalog_prepared, ["title"], hot_pairs=hot_pairs, spread=False)
    songs = stage_table(songs, fresh_dir(spark, "songs-with-titles"))
    return songs, assets_prepared.select("asset_id", F.col("title").alias("asset_title"), "writers")


def fuzzy_title_rows(catalog_prepared: DataFrame, assets_prepared: DataFrame, max_distance: int = MAX_TITLE_DISTANCE,
                     max_name_distance: int | None = None, hot_pairs: int | None = None) -> DataFrame:
    """Song and asset rows whose titles are within ``max_distance`` edits,
    with the credit edit distance; optionally only close credits."""
    rows = skew_safe_join(*close_title_sides(catalog_prepared, assets_prepared, max_distance, hot_pairs), ["asset_title"], hot_pairs=hot_pairs)
    # with a threshold, the distance of other credits is given up early and is -1
    distance = F.levenshtein("composer", "writers", max_name_distance)
    out = rows.select(
        "song_id", "asset_id", "title", "asset_title", "composer", "writers",
        F.col("title_distance").cast("int"), distance.alias("name_distance"),
    )
    return out if max_name_distance is None else out.filter(F.col("name_distance") >= 0)


def match_fuzzy_title(catalog: DataFrame, assets: DataFrame, max_distance: int = MAX_TITLE_DISTANCE,
                      max_name_distance: int | None = None) -> DataFrame:
    """Raw tables → fuzzy-title matches under the full cleaning profile."""
    return fuzzy_title_rows(*prepared_sides(catalog, assets, "full"), max_distance, max_name_distance)


def fuzzy_title_token_score(catalog_prepared: DataFrame, assets_prepared: DataFrame, max_distance: int = MAX_TITLE_DISTANCE,
                            min_score: int = MIN_SCORE) -> DataFrame:
    """Song and asset rows whose titles are within ``max_distance`` edits and whose
    credits reach ``min_score`` by token-set score."""
    songs, assets = close_title_sides(catalog_prepared, assets_prepared, max_distance)
    rows = skew_safe_join(add_credit(songs, "composer", "_tc"), add_credit(assets, "writers", "_tw"), ["asset_title"])
    return agreeing(rows, "_tc", "_tw", min_score).select(
        "song_id", "asset_id", "title", "asset_title", "composer", "writers", F.col("title_distance").cast("int"), "score")


def fuzzy_title_summary(fuzzy: DataFrame, close_distance: int = CLOSE_NAME_DISTANCE,
                        max_distance: int = MAX_TITLE_DISTANCE) -> DataFrame:
    """Pairs, songs and assets per title distance and credit closeness."""
    spark = fuzzy.sparkSession
    close = F.levenshtein("composer", "writers", close_distance) >= 0
    agg = fuzzy.groupBy("title_distance", close.alias("close")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("song_id").alias("n_songs"),
        F.count_distinct("asset_id").alias("n_assets"),
    )
    frame = spark.createDataFrame(
        [(d, c) for d in range(max_distance + 1) for c in (True, False)], "title_distance int, close boolean"
    )
    return frame.join(agg, ["title_distance", "close"], "left").select(
        "title_distance", "close",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_pairs", "n_songs", "n_assets")],
    )


def fuzzy_only_matches(fuzzy: DataFrame, exact_pairs: DataFrame, close_distance: int = CLOSE_NAME_DISTANCE) -> DataFrame:
    """Fuzzy pairs with a non-zero title distance and close credits that the
    exact-title join does not find."""
    keys = exact_pairs.select("song_id", "asset_id").distinct()
    cand = fuzzy.filter((F.col("title_distance") >= 1) & (F.col("name_distance") <= close_distance))
    return cand.join(keys, ["song_id", "asset_id"], "left_anti").select(*FUZZY_COLUMNS)


def best_fuzzy_asset_per_song(fuzzy: DataFrame) -> DataFrame:
    """Per song, the fuzzy-title candidate to review first: the smallest title
    distance, then the highest credit token-set score, then the smallest
    asset id, with the song's number of candidates.

    One ``min`` over a struct per song, combined on the map side, so a song
    with many candidates is never gathered in one place.
    """
    tokens = fuzzy.withColumn("_tc", credit_tokens("composer")).withColumn("_tw", credit_tokens("writers"))
    scored = add_token_set_score(tokens, "_tc", "_tw")
    order = F.struct(
        F.col("title_distance").alias("d"), (-F.col("score")).alias("neg"), F.col("asset_id").alias("asset_id"),
        F.col("title").alias("title"), F.col("asset_title").alias("asset_title"),
    )
    best = scored.groupBy("song_id").agg(F.min(order).alias("_b"), F.count(F.lit(1)).alias("n_candidates"))
    return best.select(
        "song_id", "_b.asset_id", "_b.title", "_b.asset_title", F.col("_b.d").cast("int").alias("title_distance"),
        (-F.col("_b.neg")).cast("int").alias("score"), F.col("n_candidates").cast("bigint"),
    )


def document_prefixes(documents: DataFrame, n_chars: int = 30) -> DataFrame:
    """Distinct first ``n_chars`` code points of each non-null text."""
    return documents.filter(F.col("text").isNotNull()).select(F.substring("text", 1, n_chars).alias("a")).distinct()


def prefix_edit_pairs(prefixes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Unordered pairs ``a < b`` of distinct strings within ``max_distance`` edits."""
    pairs = edit_distance_self_join(prefixes, "a", "b", max_distance)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")


def profile_disagreement(catalog: DataFrame, assets: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Confident pairs found by only one cleaning profile.

    Title distance 0 means equal titles, so the full-profile set is an exact
    join of the fully prepared sides; the fuzzy join is not needed for it.
    """
    light = select_confident(
        score_exact_pairs(*prepared_sides(catalog, assets, "light")), min_score
    ).select("song_id", "asset_id").distinct().withColumn("_l", F.lit(True))
    full_scored = score_exact_pairs(*prepared_sides(catalog, assets, "full"))
    full = full_scored.filter(F.col("score") >= min_score).select("song_id", "asset_id").distinct().withColumn("_f", F.lit(True))
    both = light.join(full, ["song_id", "asset_id"], "full_outer")
    return both.filter(F.col("_l").isNull() | F.col("_f").isNull()).select(
        "song_id", "asset_id", F.when(F.col("_l"), "light").otherwise("full").alias("only_in")
    )


# ---------------------------------------------------------------- table jobs

def run_edit_distance_title_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_pairs(*prepared_sides(read_catalog(spark, base_dir), read_assets(spark, base_dir), "full"))


def run_match_fuzzy_title(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_fuzzy_title(read_catalog(spark, base_dir), read_assets(spark, base_dir))


def run_match_fuzzy_close_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_fuzzy_title(read_catalog(spark, base_dir), read_assets(spark, base_dir),
                             max_name_distance=CLOSE_NAME_DISTANCE)


def run_fuzzy_title_token_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuzzy_title_token_score(*prepared_sides(read_catalog(spark, base_dir), read_assets(spark, base_dir), "full"))


def run_fuzzy_title_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fuzzy_title_summary(run_match_fuzzy_title(spark, base_dir))


def run_fuzzy_only_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog, assets = read_catalog(spark, base_dir), read_assets(spark, base_dir)
    exact = exact_title_pairs(*prepared_sides(catalog, assets, "light"))
    return fuzzy_only_matches(match_fuzzy_title(catalog, assets, max_name_distance=CLOSE_NAME_DISTANCE), exact)


def run_fuzzy_best_asset_per_song(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_fuzzy_asset_per_song(run_match_fuzzy_title(spark, base_dir))


def run_document_prefix_edit_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return prefix_edit_pairs(document_prefixes(read_table(spark, base_dir, "documents", ["text"])))


def run_profile_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_disagreement(read_catalog(spark, base_dir), read_assets(spark, base_dir))
