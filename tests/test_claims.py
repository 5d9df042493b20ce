"""Claims and revenue, recomputed in plain Python from the delivered tables."""

import pytest

from catalink.plans import claims
from helpers import rows_of, token_set_score


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def claimed(spark, base):
    return {r.asset_id: r for r in claims.run_platform_claims(spark, base).collect()}


def score(a, b):
    return None if a is None or b is None else token_set_score(a, b)


def test_a_new_claim_list_replaces_the_earlier_one(spark, workdir):
    lists = [spark.createDataFrame(rows, claims.CLAIM_SCHEMA) for rows in ([("a", "s", "rule", 90, 1), ("b", "s", "rule", 90, 1)], [("c", "t", "review", None, 2)])]
    for rows in lists:
        assert rows_of(claims.publish_claims(rows, workdir)) == rows_of(rows)
