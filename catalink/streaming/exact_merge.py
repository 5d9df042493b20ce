"""Incremental exact-title linkage: merge new asset rows into a standing
match table that always equals the batch job over all rows seen so far.

A batch of asset rows is scored against the static, prepared catalog, and its
pairs are all that it writes. Of a light-clean ``(title, writers)`` that several
batches hold, each has the same songs and scores, so reading the table only
has to keep the smallest asset id. No earlier pair is read or written again when
a batch arrives, and a batch that is applied again changes nothing, because
committed versions are never rewritten.

The catalog is stored in buckets by title. Finding the songs that a batch meets moves
the batch's titles to them, and only these songs go on to be paired and scored, so that
a batch moves data of its own size however large the catalog is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators.joins import shuffle_partitions
from catalink.operators.prepare import prepare_assets, prepare_catalog
from catalink.plans.linkage import SCORED_COLUMNS, score_exact_pairs
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import path_exists
from catalink.streaming.versioned import VersionedTable

MATCH_SCHEMA = "song_id string, asset_id string, title string, composer string, writers string, score int"
CATALOG_SCHEMA = "song_id string, title string, composer string"


def stage_prepared_catalog(catalog: DataFrame, path: str) -> DataFrame:
    """The light-prepared catalog, staged once at ``path`` and reused.

    The session that stages it also knows its buckets; others read the same rows
    without them.
    """
    spark = catalog.sparkSession
    name = f"prepared_catalog_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        parts = shuffle_partitions(spark)
        rows = prepare_catalog(catalog, "light").repartition(parts, "title")
        rows.write.mode("overwrite").format("parquet").bucketBy(parts, "title").option("path", path).saveAsTable(name)
    return spark.table(name) if spark.catalog.tableExists(name) else spark.read.schema(CATALOG_SCHEMA).parquet(path)


class ExactLinkageTable:
    """A standing exact-title match table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = stage_prepared_catalog(catalog, f"{self.root}/catalog")
        self.matches = VersionedTable(spark, f"{self.root}/matches", MATCH_SCHEMA)

    def done(self) -> list[int]:
        """Committed versions (batch ids or months), ascending."""
        return self.matches.committed()

    def apply(self, asset_rows: DataFrame, version: int, note: str = "") -> bool:
        """Merge ``asset_rows`` (raw ``asset_id, title, writers``) as
        ``version``. Returns False when that version was already committed."""
        if self.matches.is_committed(version):
            return False
        batch = prepare_assets(asset_rows.select("asset_id", "title", "writers"), "light")
        batch = stage_table(batch, f"{self.root}/batches/v={version:012d}")
        songs = self.catalog.join(batch.select("title").distinct(), "title", "left_semi")
        songs = stage_table(songs.select(self.catalog.columns), f"{self.root}/songs/v={version:012d}")
        self.matches.write(score_exact_pairs(songs, batch), version)
        self.matches.commit(version, note)
        return True

    def read(self) -> DataFrame:
        """One row for each song and ``(title, writers)``, with the smallest asset id seen."""
        pairs = self.matches.read_all().groupBy("song_id", "title", "composer", "writers", "score").agg(F.min("asset_id").alias("asset_id"))
        return pairs.select(*SCORED_COLUMNS)
