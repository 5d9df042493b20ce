from datetime import datetime

from catalink.functions.clean import credit_light, title_light
from catalink.operators.prepare import prepare_catalog
from catalink.plans import incremental, linkage
from catalink.sources.tables import list_names, read_assets, read_catalog, read_table
from catalink.streaming import assets_stream
from catalink.streaming.exact_merge import ExactLinkageTable
from helpers import rows_of, token_set_score


def test_monthly_merge_ends_at_batch_result_and_is_idempotent(spark, sf0001, workdir):
    catalog = read_catalog(spark, sf0001)
    assets = read_table(spark, sf0001, "asset_export", ["asset_id", "title", "writers", "export_month"])
    final = rows_of(incremental.incremental_monthly_linkage(catalog, assets, workdir))
    assert final == rows_of(linkage.run_match_scored(spark, sf0001))
    table = ExactLinkageTable(spark, workdir, catalog)
    months = table.done()
    assert incremental.link_month(table, assets, months[0]) is False
    assert rows_of(table.read()) == final


def _deliver(spark, base, target, lo_frac, hi_frac):
    assets = spark.read.parquet(f"{base}/asset_export.parquet").select(
        "row_index", "asset_id", "title", "writers", "exported_at", "export_month")
    n = assets.agg({"row_index": "max"}).first()[0] + 1
    chunk = assets.filter((assets.row_index >= int(n * lo_frac)) & (assets.row_index < int(n * hi_frac)))
    chunk.orderBy("row_index").coalesce(1).write.mode("append").parquet(f"{target}/source")
    return assets.schema


def test_stream_scoring_resumes_and_matches_batch(spark, sf0001, workdir):
    catalog = read_catalog(spark, sf0001)
    schema = _deliver(spark, sf0001, workdir, 0, 0.5)
    assets_stream.stream_asset_scoring(spark, f"{workdir}/source", schema, catalog, f"{workdir}/job")
    _deliver(spark, sf0001, workdir, 0.5, 1.01)
    out = assets_stream.stream_asset_scoring(spark, f"{workdir}/source", schema, catalog, f"{workdir}/job")
    assert rows_of(out) == rows_of(linkage.run_match_scored(spark, sf0001))


def test_stream_month_counts_match_batch(spark, sf0001, workdir):
    from pyspark.sql import functions as F

    from catalink.plans.reports import clean_export_rows, confident_keys

    catalog = read_catalog(spark, sf0001)
    schema = _deliver(spark, sf0001, workdir, 0, 0.4)
    assets_stream.stream_confident_by_month(spark, f"{workdir}/source", schema, catalog, f"{workdir}/job")
    _deliver(spark, sf0001, workdir, 0.4, 1.01)
    # a repeated delivery of early rows must not be counted twice
    _deliver(spark, sf0001, workdir, 0, 0.1)
    out = assets_stream.stream_confident_by_month(spark, f"{workdir}/source", schema, catalog, f"{workdir}/job")
    assets = read_table(spark, sf0001, "asset_export", ["row_index", "asset_id", "title", "writers", "export_month", "exported_at"])
    rows = clean_export_rows(assets).withColumn("month", assets_stream.utc_month("exported_at"))
    hits = confident_keys(rows, prepare_catalog(catalog)).withColumn("_hit", F.lit(1))
    exp = rows.join(hits, ["title", "writers"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("_hit").alias("n_matched"))
    assert rows_of(out) == rows_of(exp)


def test_stream_latest_claims_keeps_latest_rows(spark, sf0001, workdir):
    from catalink.plans.reports import latest_asset_rows

    catalog = read_catalog(spark, sf0001)
    schema = _deliver(spark, sf0001, workdir, 0, 0.6)
    assets_stream.stream_latest_claims(spark, f"{workdir}/source", schema, catalog, f"{workdir}/job")
    _deliver(spark, sf0001, workdir, 0.6, 1.01)
    out = assets_stream.stream_latest_claims(spark, f"{workdir}/source", schema, catalog, f"{workdir}/job")
    latest = latest_asset_rows(read_table(spark, sf0001, "asset_export", [
        "row_index", "asset_id", "title", "writers", "asset_type", "exported_at", "export_month"]))
    assert rows_of(out.select("asset_id", "row_index", "exported_at")) == rows_of(
        latest.select("asset_id", "row_index", "exported_at"))

    songs = prepare_catalog(catalog).where("composer IS NOT NULL").collect()
    cleaned = latest.select("asset_id", title_light("title").alias("title"), credit_light("writers").alias("writers")).collect()
    want = {a.asset_id: sorted(s.song_id for s in songs if s.title == a.title and a.writers and token_set_score(s.composer, a.writers) >= linkage.MIN_SCORE) for a in cleaned}
    assert {r.asset_id: r.song_ids for r in out.collect()} == want and any(want.values())


def _assets(spark, rows):
    return spark.createDataFrame([(i, a, t, w, datetime(2024, 1 + i, 3)) for i, a, t, w in rows], "row_index long, asset_id string, title string, writers string, exported_at timestamp")


SONGS = [("s1", "Blue Moon", "ADA OKAFOR"), ("s2", "Blue Moon", "Boris Petrov"), ("s3", "Red Sun", "Ada Okafor")]


def test_month_counts_take_many_files_in_one_micro_batch(spark, workdir):
    catalog = spark.createDataFrame(SONGS, "song_id string, title string, composer string")
    for i in range(3):
        rows = _assets(spark, [(i, f"a{i}", "blue moon", "Ada Okafor"), (0, "a0", "blue moon", "Ada Okafor")])
        rows.coalesce(1).write.mode("append").parquet(f"{workdir}/source")
    out = assets_stream.stream_confident_by_month(spark, f"{workdir}/source", rows.schema, catalog, f"{workdir}/job")
    assert rows_of(out) == [("2024-01", 1, 1), ("2024-02", 1, 1), ("2024-03", 1, 1)]
    assert [n for n in list_names(spark, f"{workdir}/job/_progress/commits") if n.isdigit()] == ["0"]


def test_latest_claims_write_only_assets_of_the_micro_batch(spark, workdir):
    catalog = spark.createDataFrame(SONGS, "song_id string, title string, composer string")
    deliveries = [[(1, "a1", "Blue Moon", "Ada Okafor"), (2, "a2", "Red Sun", "Ada Okafor")], [(3, "a1", "Blue Moon", "Boris Petrov"), (0, "a2", "Blue Moon", "Ada Okafor")],
                  [(4, "a3", "Red Sun", None)]]
    for rows in deliveries:
        _assets(spark, rows).coalesce(1).write.mode("append").parquet(f"{workdir}/source")
        out = assets_stream.stream_latest_claims(spark, f"{workdir}/source", _assets(spark, rows).schema, catalog, f"{workdir}/job")
    assert {r.asset_id: (r.row_index, r.song_ids) for r in out.collect()} == {"a1": (3, ["s2"]), "a2": (2, ["s3"]), "a3": (4, [])}
    stored = [spark.read.parquet(f"{workdir}/job/claims/v={v:012d}").count() for v in (1, 2, 3)]
    assert stored == [2, 2, 1]


def test_merged_batches_write_only_their_own_pairs(spark, workdir):
    table = ExactLinkageTable(spark, workdir, spark.createDataFrame(SONGS, "song_id string, title string, composer string"))
    for v, rows in enumerate([[(1, "a5", "Blue Moon", None)], [(2, "a7", "Red Sun", "Ada Okafor")], [(3, "a2", "Blue Moon", None)]], 1):
        assert table.apply(_assets(spark, rows), v)
    assert rows_of(table.read().select("song_id", "asset_id", "score")) == rows_of(
        spark.createDataFrame([("s1", "a2", None), ("s2", "a2", None), ("s3", "a7", 100)], "song_id string, asset_id string, score int"))
    assert [table.matches.read(v).count() for v in (1, 2, 3)] == [2, 1, 2]


def test_batch_moves_only_songs_that_it_meets(spark, workdir):
    catalog = spark.createDataFrame([*SONGS, *[(f"x{i}", f"Other {i}", None) for i in range(200)]], "song_id string, title string, composer string")
    known = {t.name for t in spark.catalog.listTables()}
    table = ExactLinkageTable(spark, workdir, catalog)
    (bucketed,) = {t.name for t in spark.catalog.listTables()} - known
    assert "Exchange" not in table.catalog.groupBy("title").count()._jdf.queryExecution().executedPlan().toString()
    assert table.apply(_assets(spark, [(1, "a1", "Blue Moon", None), (2, "a2", "Unknown Song", None)]), 1)
    assert rows_of(spark.read.parquet(f"{workdir}/songs/v={1:012d}").select("song_id")) == [("s1",), ("s2",)]
    # a later session finds the stored rows without knowing their buckets
    spark.sql(f"DROP TABLE {bucketed}")
    again = ExactLinkageTable(spark, workdir, catalog)
    assert again.catalog.count() == 203 and rows_of(again.read().select("song_id", "asset_id")) == [("s1", "a1"), ("s2", "a1")]
