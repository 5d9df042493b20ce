"""Clusters tied together by confident matches: works (songs and assets)
and writer-credit spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators.components import connected_components
from catalink.operators.joins import skew_safe_join
from catalink.plans.linkage import match_scored, select_confident
from catalink.sources.tables import read_assets, read_catalog

# Node keys carry their kind as a one-character prefix; "0" (songs) sorts
# before "1" (assets), so a component's smallest key is its smallest song.
_SONG, _ASSET = "0", "1"


def match_clusters(confident: DataFrame) -> DataFrame:
    """Songs and assets per connected component of the confident matches."""
    edges = confident.select(
        F.concat(F.lit(_SONG), F.col("song_id").cast("string")).alias("src"),
        F.concat(F.lit(_ASSET), F.col("asset_id").cast("string")).alias("dst"),
    )
    comp = connected_components(edges)
    nodes = comp.select(
        F.when(F.substring("node", 1, 1) == _SONG, "song").otherwise("asset").alias("node_kind"),
        F.expr("substring(node, 2)").alias("node_id"),
        F.expr("substring(component, 2)").alias("cluster_id"),
    )
    sizes = nodes.groupBy("cluster_id").agg(
        F.sum((F.col("node_kind") == "song").cast("long")).alias("cluster_songs"),
        F.sum((F.col("node_kind") == "asset").cast("long")).alias("cluster_assets"),
    )
    # one giant cluster can hold a large share of all nodes, so the
    # nodes-to-size join splits its key like every other hot join
    return skew_safe_join(sizes, nodes, ["cluster_id"], spread=False).select(
        "node_kind", "node_id", "cluster_id", "cluster_songs", "cluster_assets")


def credit_variant_clusters(confident: DataFrame) -> DataFrame:
    """Credit spellings per connected component (composer linked to writers)."""
    edges = confident.select(F.col("composer").alias("src"), F.col("writers").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_variants"))
    return skew_safe_join(sizes, comp, ["component"], spread=False).select(
        F.col("node").alias("credit"), F.col("component").alias("canonical"), F.col("n_variants").cast("bigint")
    )


def run_match_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_clusters(select_confident(match_scored(read_catalog(spark, base_dir), read_assets(spark, base_dir))))


def run_credit_variant_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_variant_clusters(select_confident(match_scored(read_catalog(spark, base_dir), read_assets(spark, base_dir))))
