"""Checking delivered catalog files against the standing catalog before loading them.

Each delivered song is recognised by its id, its work code, or a similar title
with an agreeing composer, in this order. Only songs that the earlier steps leave
open go on to the next, and titles are compared once for each distinct one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.clean import blank_to_null, credit_full, title_full, trim_spaces
from catalink.operators.prepare import prepare_catalog
from catalink.plans.files import catalog_rows, parsed_records, quarantine
from catalink.plans.fuzzy import MAX_TITLE_DISTANCE, fuzzy_title_token_score
from catalink.plans.linkage import MIN_SCORE
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir, read_table


def recognise_songs(delivered: DataFrame, catalog: DataFrame, max_distance: int = MAX_TITLE_DISTANCE, min_score: int = MIN_SCORE) -> DataFrame:
    """``delivered`` songs, cleaned, with their ``status`` and the smallest id of the
    catalog songs that they are recognised by.

    * ``incomplete``: no id or no title.
    * ``same_id``, ``same_code``: the catalog has the id, or the work code.
    * ``same_work``: a song there has a title within ``max_distance`` edits and a
      composer that scores at least ``min_score``.
    * ``new``: none of these.
    """
    spark = delivered.sparkSession
    identity = [blank_to_null(trim_spaces(c)).alias(c) for c in ("song_id", "iswc")]
    songs = delivered.select("file_name", "record_no", *identity, title_full("title").alias("title"), credit_full("composer").alias("composer"))
    ids = catalog.select("song_id", F.col("song_id").alias("by_id")).distinct()
    codes = catalog.where("iswc IS NOT NULL").groupBy("iswc").agg(F.min("song_id").alias("by_code"))
    songs = stage_table(songs.join(ids, "song_id", "left").join(codes, "iswc", "left"), fresh_dir(spark, "delivered-songs"))

    complete = F.col("song_id").isNotNull() & F.col("title").isNotNull()
    unknown = songs.where(complete & F.col("by_id").isNull() & F.col("by_code").isNull() & F.col("composer").isNotNull())
    works = stage_table(unknown.groupBy("title", "composer").agg(F.min("song_id").alias("song_id")), fresh_dir(spark, "unknown-works"))
    known = prepare_catalog(catalog, "full").select(F.col("song_id").alias("asset_id"), "title", F.col("composer").alias("writers"))
    similar = fuzzy_title_token_score(works, stage_table(known, fresh_dir(spark, "known-works")), max_distance, min_score)
    by_work = similar.groupBy("title", "composer").agg(F.min("asset_id").alias("by_work"))

    found = songs.join(by_work, ["title", "composer"], "left")
    steps = [(~complete, "incomplete", F.lit(None)), *[(F.col(c).isNotNull(), status, F.col(c)) for c, status in (("by_id", "same_id"), ("by_code", "same_code"), ("by_work", "same_work"))]]
    status, known_id = F.lit("new"), F.lit(None).cast("string")
    for condition, name, song in reversed(steps):
        status, known_id = F.when(condition, name).otherwise(status), F.when(condition, song).otherwise(known_id)
    return found.select("file_name", "record_no", "song_id", "title", "composer", status.alias("status"), known_id.alias("known_song_id"))


def catalog_intake(file_lines: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Recognise the songs of delivered files. Malformed records go to
    ``out_dir/quarantine``, songs to register to ``out_dir/new_songs`` and the
    whole result, which is returned, to ``out_dir/intake``."""
    records = stage_table(parsed_records(file_lines), f"{out_dir}/records")
    quarantine(records).write.parquet(f"{out_dir}/quarantine")
    result = stage_table(recognise_songs(catalog_rows(records), catalog), f"{out_dir}/intake")
    result.where("status = 'new'").drop("status", "known_song_id").write.parquet(f"{out_dir}/new_songs")
    return result


# ---------------------------------------------------------------- table jobs

def run_catalog_delivery_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_intake(
        read_table(spark, base_dir, "file_lines", ["file_name", "line_no", "line"]),
        read_table(spark, base_dir, "song_catalog", ["song_id", "iswc", "title", "composer"]), fresh_dir(spark, "catalog-intake"))
