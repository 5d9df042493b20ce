import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalink.functions.clean import credit_full, credit_light, title_full, title_light
from catalink.functions.lcs import lcs_length
from catalink.functions.score import _may_reach, add_credit, add_token_set_score, agreeing, credit_tokens
from helpers import lcs_dp
from helpers import token_set_score as ref_score


def clean_values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_title_light(spark):
    raw = [" blue moon ", '"Red Road"', "Hot-Line|", None, "---", "Don't Go", "\tA  B\n", "a\rb", "straße"]
    assert clean_values(spark, raw, title_light) == [
        "BLUE MOON", "RED ROAD", "HOTLINE", None, None, "DON'T GO", "A  B", "A\rB", "STRASSE",
    ]


def test_title_full(spark):
    raw = [" blue moon ", "Don't Go", "A - B", "\tx\ny", "  ", "a  b"]
    assert clean_values(spark, raw, title_full) == ["BLUE MOON", "DONT GO", "A B", "XY", None, "A  B"]


def test_credit_light(spark):
    raw = ["Unknown", " unknown writer (999990)", "Ada Okafor / Unknown Writer", "???", "N/A", None, "ada?"]
    assert clean_values(spark, raw, credit_light) == [
        None, None, "ADA OKAFOR / UNKNOWN WRITER", None, "N/A", None, "ADA",
    ]


def test_credit_full(spark):
    raw = [
        "Ada Okafor / Unknown Writer", " unknown writer (999990)", "UNKNOWN", "UNKNOWN WRITERS",
        "XUNKNOWN WRITER", "A / UNKNOWN WRITER (999990) / B", "Unknown Writer?", "ÉUNKNOWN WRITER",
    ]
    assert clean_values(spark, raw, credit_full) == [
        "ADA OKAFOR /", None, None, "UNKNOWN WRITERS", "XUNKNOWN WRITER", "A /  / B", "?", "ÉUNKNOWN WRITER",
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\"'-|?aAbBßé", max_size=12), min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_case_blind(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (title_light, title_full, credit_light, credit_full):
        once = df.select(fn("v").alias("c"), fn(F.lower("v")).alias("lc"), fn(F.upper("v")).alias("uc"))
        twice = once.select("c", fn("c").alias("cc"), "lc", "uc").collect()
        for r in twice:
            assert r.c == r.cc
            assert r.c == r.lc == r.uc


SCORE_CASES = [
    ("ADA OKAFOR", "A. OKAFOR", 89),
    ("ADA", "ADA PETROV", 100),
    ("CARLA RAHMAN", "FARID RAHMAN", 75),
    ("ADA OKAFOR", "BORIS LINDQVIST", 16),
    ("JOSÉ", "JOSE", 86),
    ("...", "ADA", 0),
    ("A" * 17 + "BBB", "A" * 17 + "CCC", 85),
    ("A" * 16 + "BBB", "A" * 16 + "CCC", 84),
    ("AAAAABBB", "AAAAACCC", 62),
]


def scored(df):
    return add_token_set_score(df.withColumns({"ta": credit_tokens("a"), "tb": credit_tokens("b")}), "ta", "tb", "s")


def test_token_set_score_cases(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in SCORE_CASES] + [(None, "ADA")], "a string, b string")
    got = [r.s for r in scored(df).collect()]
    assert got == [s for _, _, s in SCORE_CASES] + [None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="abc xyZ.é_", max_size=14), st.text(alphabet="abc xyZ.é_", max_size=14)),
                min_size=1, max_size=20))
def test_token_set_score_matches_reference(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = add_token_set_score(scored(df), "tb", "ta", "r").collect()
    for row in got:
        assert row.s == ref_score(row.a, row.b)
        assert row.s == row.r


@pytest.mark.parametrize("least", [0, 50, 85])
def test_agreeing_loses_no_pair(spark, least):
    rng = random.Random(7)
    text = lambda: "".join(rng.choices("aaaaeb é_z", k=rng.randrange(24)))
    pairs = [(text(), text()) for _ in range(600)] + [c[:2] for c in SCORE_CASES]
    df = spark.createDataFrame([*pairs, (None, "ADA")], "a string, b string")
    got = agreeing(add_credit(add_credit(df, "a", "ta"), "b", "tb"), "ta", "tb", least).collect()
    want = [(a, b, ref_score(a, b)) for a, b in pairs]
    assert sorted(map(tuple, got)) == sorted(r for r in want if r[2] >= least)


def test_agreeing_scores_few_pairs(spark):
    """Credits with different letters are told apart without the longest common subsequence."""
    df = spark.createDataFrame([("ADA OKAFOR", "BORIS LINDQVIST"), ("ADA OKAFOR", "A. OKAFOR")], "a string, b string")
    near = add_credit(add_credit(df, "a", "ta"), "b", "tb").where(_may_reach("ta", "tb", 85))
    assert [r.b for r in near.collect()] == ["A. OKAFOR"]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcd ", max_size=30), st.text(alphabet="abcd ", max_size=30))
def test_lcs_bit_parallel(a, b):
    assert lcs_length(a, b) == lcs_dp(a, b)
