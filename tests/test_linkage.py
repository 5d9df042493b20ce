import pytest
from pyspark.sql import functions as F

from catalink.plans import fuzzy, linkage
from catalink.plans.sql import oracle_queries
from helpers import rows_of, sorted_rows

CATALOG = [
    ("1", " blue moon ", "Ada Okafor"),
    ("2", "BLUE MOON", "ADA OKAFOR"),
    ("3", '"Red Road"', "Boris Petrov"),
    ("4", "Hot-Line|", "Unknown"),
    ("5", None, "Ada Okafor"),
    ("6", "---", "Ada Okafor"),
    ("7", "Don't Go", "Greta Sorensen"),
]
ASSETS = [
    ("A1", "Blue Moon", "Okafor, Ada"),
    ("A2", "blue moon", "Ada Kafor"),
    ("A3", "Blue Moon", "Ada Petrov"),
    ("A4", "Blue Moon", "???"),
    ("A5", "Red Road", "Boris Petrov / Zoe Abara"),
    ("A6", "HotLine", "Carla Rahman"),
    ("A7", "Blue Mo", "Ada Okafor"),
    ("A8", "Blue Moonlit", "Ada Okafor"),
    ("A9", "Dont Go", "G. Sorensen"),
    (None, "Blue Moon", "Ada Okafor"),
]


@pytest.fixture(scope="module")
def golden(spark):
    cat = spark.createDataFrame(CATALOG, "song_id string, title string, composer string")
    ast = spark.createDataFrame(ASSETS, "asset_id string, title string, writers string")
    return cat, ast


def test_golden_scored(spark, golden):
    scored = linkage.match_scored(*golden)
    got = sorted_rows((r.song_id, r.asset_id, r.score) for r in scored.collect())
    assert got == sorted_rows([("1", "A1", 100), ("1", "A2", 95), ("1", "A3", 50), ("1", "A4", None),
                               ("3", "A5", 100), ("4", "A6", None)])
    conf = sorted_rows((r.song_id, r.asset_id) for r in linkage.select_confident(scored).collect())
    assert conf == sorted_rows([("1", "A1"), ("1", "A2"), ("3", "A5")])
    nulls = sorted_rows((r.song_id, r.asset_id) for r in linkage.select_null_credit(scored).collect())
    assert nulls == sorted_rows([("1", "A4"), ("4", "A6")])


def test_golden_fuzzy(spark, golden):
    fz = fuzzy.match_fuzzy_title(*golden)
    got = sorted_rows((r.song_id, r.asset_id, r.title_distance, r.name_distance) for r in fz.collect())
    assert got == sorted_rows([("1", "A1", 0, 9), ("1", "A2", 0, 1), ("1", "A3", 0, 5), ("1", "A4", 0, 10),
                               ("1", "A7", 2, 0), ("3", "A5", 0, 12), ("7", "A9", 0, 4)])
    close = fuzzy.match_fuzzy_title(*golden, max_name_distance=4)
    assert {(r.song_id, r.asset_id) for r in close.collect()} == {("1", "A2"), ("1", "A7"), ("7", "A9")}


def test_outcomes_partition_scored_pairs(spark, sf001):
    scored = linkage.run_match_scored(spark, sf001)
    n = scored.count()
    parts = [linkage.select_confident(scored).count(), linkage.select_null_credit(scored).count(),
             linkage.select_rejected(scored).count()]
    assert sum(parts) == n
    summary = {r.outcome: r.n_pairs for r in linkage.match_summary(scored).collect()}
    assert summary == dict(zip(("confident", "null_credit", "rejected"), parts))
    # raising the threshold never adds rows
    assert linkage.select_confident(scored, 95).count() <= parts[0]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = rows_of(linkage.run_match_scored(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of(linkage.run_match_scored(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_salted_exact_join_matches_plain(spark, sf001):
    from catalink.operators.prepare import prepare_assets, prepare_catalog
    from catalink.sources.tables import read_assets, read_catalog

    cat = prepare_catalog(read_catalog(spark, sf001))
    ast = prepare_assets(read_assets(spark, sf001))
    plain = rows_of(linkage.score_exact_pairs(cat, ast))
    salted = rows_of(linkage.score_exact_pairs(cat, ast, hot_pairs=20))
    tiny = rows_of(linkage.score_exact_pairs(cat, ast, hot_pairs=1))
    assert plain == tiny
    assert plain == salted


ORACLES = oracle_queries()
