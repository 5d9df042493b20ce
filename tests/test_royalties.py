"""Payments and writers' statements, recomputed from the claims and revenue jobs."""

import re
from collections import defaultdict

import pytest

from catalink.plans import claims, royalties
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir, read_catalog, read_table
from helpers import rows_of, sorted_rows

PLACEHOLDERS = {"", "UNKNOWN", "UNKNOWN WRITER", "UNKNOWN WRITER (999990)"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def changes(spark, base):
    history = royalties.claim_history(read_catalog(spark, base), read_table(spark, base, "asset_export"), read_table(spark, base, "pair_reviews"))
    return stage_table(royalties.earnings_changes(read_table(spark, base, "asset_usage"), history), fresh_dir(spark, "test-earnings"))


def writers_of(composer):
    if composer is None or composer.strip().upper() == "N/A":
        return [None]
    names = [piece.upper().replace("?", "").strip(" \t\n") for piece in re.split("[/,]", composer)]
    return sorted({" ".join(sorted(w for w in n.split(" ") if w)) for n in names if n not in PLACEHOLDERS}) or [None]


def test_writers_share_all_claimed_revenue(spark, base):
    composers = {r.song_id: r.composer for r in read_catalog(spark, base).collect()}
    want = defaultdict(lambda: [0, 0])
    for row in claims.run_monthly_revenue_statement(spark, base).where("song_id IS NOT NULL").collect():
        writers = writers_of(composers[row.song_id])
        each, left = divmod(row.revenue_micros, len(writers))
        for place, writer in enumerate(writers):
            want[writer, row.usage_month][0] += 1
            want[writer, row.usage_month][1] += each + (place < left)
    assert rows_of(royalties.run_writer_revenue_statement(spark, base)) == sorted_rows([(*k, *v) for k, v in want.items()])
    assert len(want) > 10


def test_names_and_leftovers(spark):
    songs = spark.createDataFrame(
        [("a", "OKAFOR ADA / Ada  Okafor, Bo Li/???"), ("b", " n/a\n"), ("c", None), ("d", "Unknown Writer"), ("e", "C / B / A")], "song_id string, composer string")
    revenue = spark.createDataFrame([("a", 1, 5), ("b", 1, 7), ("c", 1, 0), ("d", 2, 1), ("e", 1, -4), (None, 1, 100)], "song_id string, usage_month int, revenue_micros long")
    want = [("ADA OKAFOR", 1, 1, 3), ("BO LI", 1, 1, 2), (None, 1, 2, 7), (None, 2, 1, 1), ("A", 1, 1, -1), ("B", 1, 1, -1), ("C", 1, 1, -2)]
    assert rows_of(royalties.writer_statement(revenue, songs)) == sorted_rows(want)


def test_later_runs_leave_closed_ones_unchanged(spark, changes, workdir):
    at_once = rows_of(royalties.close_runs(changes, f"{workdir}/at-once", 209912))
    first = rows_of(royalties.close_runs(changes, f"{workdir}/ledger", 202312))
    assert first == [r for r in at_once if r[1] <= 202312]
    assert rows_of(royalties.close_runs(changes, f"{workdir}/ledger", 202406)) == [r for r in at_once if r[1] <= 202406]
    assert rows_of(royalties.close_runs(changes, f"{workdir}/ledger", 202401)) == [r for r in at_once if r[1] <= 202406]
    assert rows_of(royalties.close_runs(changes, f"{workdir}/ledger", 209912)) == at_once


def test_data_for_a_closed_run_are_paid_by_the_next(spark, workdir):
    schema = "song_id string, run_month int, micros long"
    royalties.close_runs(spark.createDataFrame([("a", 202311, 5), ("b", 202312, 1)], schema), workdir, 202312)
    later = spark.createDataFrame([("a", 202311, 8), ("b", 202312, 1), ("a", 202402, 2)], schema)
    want = [("a", 202311, 5, 5), ("b", 202312, 1, 1), ("a", 202401, 3, 8), ("a", 202402, 2, 10)]
    assert rows_of(royalties.close_runs(later, workdir, 202402)) == sorted_rows(want)
