"""Reports on what cleaning and preparation find and drop, counted in plain Python."""

import re
from collections import Counter

import pytest

from catalink.operators.prepare import clean_side, prepare_side
from catalink.plans import preparation
from catalink.sources.tables import read_assets, read_catalog
from helpers import rows_of, sorted_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def credit_class(raw, clean):
    if raw is None:
        return "missing"
    if clean is None:
        return "placeholder"
    return "partial" if re.search(r"(?<!\w)UNKNOWN WRITER(?!\w)", clean) else "named"


def test_every_credit_is_in_one_class(spark, base):
    counts = Counter((r.side, credit_class(r.raw, r.clean)) for r in preparation.run_normalize_credits_light(spark, base).collect())
    total = Counter()
    for (side, _), n in counts.items():
        total[side] += n
    want = [(side, c, counts[side, c], counts[side, c] / total[side]) for side in total for c in ("missing", "placeholder", "partial", "named")]
    assert len(total) == 2 and rows_of(preparation.run_credit_placeholder_profile(spark, base)) == sorted_rows(want)


def test_dropped_rows_are_counted_under_their_first_reason(spark, base):
    want = []
    for side, rows, columns in (("catalog", read_catalog(spark, base), ("song_id", "title", "composer")), ("assets", read_assets(spark, base), ("asset_id", "title", "writers"))):
        for profile in ("light", "full"):
            reasons = Counter()
            for row_id, title, credit in clean_side(rows, *columns, profile).collect():
                reasons["id" if row_id is None else "title" if title is None else "credit" if credit is None and profile == "full" else "usable"] += 1
            kept = prepare_side(rows, *columns, profile).count()
            want.append((side, profile, reasons.total(), reasons["id"], reasons["title"], reasons["credit"], reasons["usable"] - kept, kept))
    assert rows_of(preparation.run_prepare_drop_report(spark, base)) == sorted_rows(want)
