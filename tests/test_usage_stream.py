"""Alerts for unclaimed assets, against a sum over all lines in order of reporting."""

from collections import defaultdict

import pytest

from catalink.plans import claims
from catalink.sources.tables import read_table
from catalink.streaming import usage_stream
from helpers import rows_of, sorted_rows


def expected(lines, claimed, alert):
    by_asset = defaultdict(lambda: defaultdict(int))
    for line in {r.usage_id: r for r in lines}.values():
        if line.asset_id is not None and line.asset_id not in claimed:
            by_asset[line.asset_id][line.reported_at] += line.revenue_micros or 0
    rows = []
    for asset, moments in by_asset.items():
        total = 0
        for moment in sorted(moments):
            total += moments[moment]
            if total >= alert:
                rows.append((asset, moment, total))
                break
    return sorted_rows(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_depend_only_on_the_lines(spark, data_root, workdir, folder):
    usage = read_table(spark, f"{data_root}/{folder}", "asset_usage", ["usage_id", "asset_id", "revenue_micros", "reported_at"])
    claimed = claims.run_platform_claims(spark, f"{data_root}/{folder}")
    # the latest reports come first, and each delivery repeats lines of the one before
    lines = sorted(usage.collect(), key=lambda r: (r.reported_at, r.usage_id), reverse=True)
    n, alert = len(lines), 300_000
    for start, end in ((0, n // 2), (n // 3, n)):
        spark.createDataFrame(lines[start:end], usage.schema).coalesce(2).write.mode("append").parquet(f"{workdir}/source")
        got = usage_stream.stream_unclaimed_earnings(spark, f"{workdir}/source", usage.schema, claimed, f"{workdir}/job", alert, files_per_batch=2)
        want = expected(lines[:end], {r.asset_id for r in claimed.collect()}, alert)
        assert rows_of(got) == want and want


def test_a_correction_after_the_alert_leaves_it_and_one_before_withdraws_it(spark):
    rows = [("a", 1, 6), ("a", 1, 4), ("a", 3, -9), ("b", 2, 9), ("c", 5, 20), ("c", 4, -11)]
    earned = spark.createDataFrame(rows, "asset_id string, second long, micros long").selectExpr("asset_id", "timestamp_seconds(second) AS reported_at", "micros")
    got = usage_stream.first_reached(earned, 10).selectExpr("asset_id", "unix_seconds(reached_at)", "revenue_micros")
    assert rows_of(got) == [("a", 1, 10)]
