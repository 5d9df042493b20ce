import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalink.operators.joins import edit_distance_join, skew_safe_join
from helpers import levenshtein, rows_of, sorted_rows


def brute(left, right, k):
    return sorted_rows(
        (a, b, levenshtein(a, b)) for a in set(left) for b in set(right) if levenshtein(a, b) <= k
    )


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.text(alphabet="abé ", max_size=7), min_size=1, max_size=25),
    st.lists(st.text(alphabet="abé ", max_size=7), min_size=1, max_size=25),
    st.integers(min_value=0, max_value=3),
)
def test_edit_distance_join_equals_brute_force(spark, left, right, k):
    l = spark.createDataFrame([(s,) for s in left], "l string")
    r = spark.createDataFrame([(s,) for s in right], "r string")
    got = rows_of(edit_distance_join(l, r, "l", "r", k, "d"))
    assert got == brute(left, right, k)


def test_edit_distance_join_longer_strings(spark):
    rnd = random.Random(7)
    base = ["".join(rnd.choice("abcdef ") for _ in range(rnd.randint(0, 25))) for _ in range(150)]
    mutated = []
    for s in base:
        t = list(s)
        for _ in range(rnd.randint(0, 3)):
            op = rnd.random()
            pos = rnd.randint(0, len(t))
            if op < 0.33:
                t.insert(pos, rnd.choice("abcxyz"))
            elif op < 0.66 and t:
                del t[min(pos, len(t) - 1)]
            elif t:
                t[min(pos, len(t) - 1)] = rnd.choice("abcxyz")
        mutated.append("".join(t))
    l = spark.createDataFrame([(s,) for s in base] + [(None,)], "l string")
    r = spark.createDataFrame([(s,) for s in mutated] + [(None,)], "r string")
    got = rows_of(edit_distance_join(l, r, "l", "r", 2, "d"))
    assert got == brute(base, mutated, 2)


def test_edit_distance_join_has_no_nested_loop(spark):
    l = spark.createDataFrame([("abc",)], "l string")
    r = spark.createDataFrame([("abd",)], "r string")
    plan = edit_distance_join(l, r, "l", "r", 2, "d")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_skew_safe_join_salts_hot_keys_without_changing_rows(spark):
    small = spark.createDataFrame([(k, f"s{i}") for i, k in enumerate(["hot", "hot", "cold", "x"])], "k string, s string")
    large_rows = [("hot", f"l{i}") for i in range(300)] + [("cold", "c1"), ("cold", "c2"), ("y", "y1"), (None, "n")]
    large = spark.createDataFrame(large_rows, "k string, v string")
    plain = rows_of(small.join(large, "k"))
    salted = skew_safe_join(small, large, ["k"], hot_pairs=50)
    assert rows_of(salted.select("k", "s", "v")) == plain
    assert len(plain) == 2 * 300 + 2


def test_skew_safe_join_grid_when_both_sides_are_hot(spark):
    # repeated rows on both sides must keep their multiplicity
    small_rows = [("hot", f"s{i % 37}") for i in range(120)] + [("warm", "w"), ("warm", "w"), (None, "z")]
    large_rows = [("hot", f"l{i % 53}") for i in range(200)] + [("warm", "v")] * 3 + [("cold", "c")]
    small = spark.createDataFrame(small_rows, "k string, s string")
    large = spark.createDataFrame(large_rows, "k string, v string")
    plain = rows_of(small.join(large, "k"))
    for hot_pairs in (None, 1000, 7):
        got = rows_of(skew_safe_join(small, large, ["k"], hot_pairs=hot_pairs).select("k", "s", "v"))
        assert got == plain
    assert len(plain) == 120 * 200 + 6


def test_hot_key_grid_covers_each_key_with_bounded_buckets(spark):
    from catalink.operators.joins import hot_key_grid

    small = spark.createDataFrame([("a",)] * 10 + [("b",)] * 1000 + [("c",)], "k string")
    large = spark.createDataFrame([("a",)] * 1000 + [("b",)] * 10 + [("c",)] * 5, "k string")
    grid = {r.k: (r._a, r._b) for r in hot_key_grid(small, large, ["k"], hot_pairs=150).collect()}
    assert set(grid) == {"a", "b"}
    a_large, b_small = grid["a"]
    # the side with more rows is cut into more groups
    assert a_large > b_small and grid["b"][0] < grid["b"][1]
    for a, b in grid.values():
        assert 66 <= a * b <= 2 * 67


def test_key_hot_on_one_side_only_never_reaches_the_shuffle(spark):
    from catalink.operators.joins import hot_key_grid

    small = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k string, s int")
    large = spark.createDataFrame([("alone", i) for i in range(5000)] + [("k1", 1), ("k2", 2)] + [("k3", i) for i in range(900)], "k string, v int")
    grid = {r.k: (r._a, r._b) for r in hot_key_grid(small, large, ["k"]).collect()}
    assert grid["alone"] == (0, 0) and grid["k3"][0] > 1 and len(grid) <= 3 * 4 * 8
    assert rows_of(skew_safe_join(small, large, ["k"])) == rows_of(small.join(large, "k"))


def test_fuzzy_title_rows_equal_all_pairs(spark, sf0001):
    from catalink.operators.prepare import prepare_assets, prepare_catalog
    from catalink.plans.fuzzy import fuzzy_title_rows
    from catalink.sources.tables import read_assets, read_catalog

    cat = prepare_catalog(read_catalog(spark, sf0001), "full")
    ast = prepare_assets(read_assets(spark, sf0001), "full")
    songs, assets = cat.collect(), ast.collect()
    close = {}
    for t in {s.title for s in songs}:
        for u in {a.title for a in assets}:
            if abs(len(t) - len(u)) <= 2:
                d = levenshtein(t, u)
                if d <= 2:
                    close[(t, u)] = d
    expected = sorted_rows(
        (s.song_id, a.asset_id, s.title, a.title, s.composer, a.writers, close[(s.title, a.title)],
         levenshtein(s.composer, a.writers))
        for s in songs for a in assets if (s.title, a.title) in close
    )
    assert expected
    assert rows_of(fuzzy_title_rows(cat, ast)) == expected
    assert rows_of(fuzzy_title_rows(cat, ast, hot_pairs=1)) == expected


def test_best_fuzzy_asset_per_song_equals_python_choice(spark, sf0001):
    from catalink.plans.fuzzy import best_fuzzy_asset_per_song, run_match_fuzzy_title
    from helpers import token_set_score

    fuzzy = run_match_fuzzy_title(spark, sf0001)
    per_song = {}
    for r in fuzzy.collect():
        key = (r.title_distance, -token_set_score(r.composer, r.writers), r.asset_id)
        cur = per_song.get(r.song_id)
        per_song[r.song_id] = (min(cur[0], key), cur[1] + 1) if cur else (key, 1)
    expected = sorted_rows((s, k[2], k[0], -k[1], n) for s, (k, n) in per_song.items())
    got = best_fuzzy_asset_per_song(fuzzy).select("song_id", "asset_id", "title_distance", "score", "n_candidates")
    assert expected
    assert rows_of(got) == expected


def test_titles_that_share_one_word_do_not_meet(spark):
    from catalink.operators.joins import left_segment_keys, right_probe_keys

    rnd = random.Random(3)
    titles = ["GOLDEN " + "".join(rnd.choice("abcdefghijklmnop") for _ in range(11)) for _ in range(200)]
    left = left_segment_keys(spark.createDataFrame([(t,) for t in titles], "l string"), "l", 2)
    right = right_probe_keys(spark.createDataFrame([(t,) for t in titles], "r string"), "r", 2)
    met = left.join(right, [c for c in left.columns if c != "l"]).select("l", "r").distinct()
    assert len(titles) <= met.count() < 2 * len(titles)


def test_rows_that_were_not_counted_still_meet(spark):
    small = spark.createDataFrame([("a", i) for i in range(300)] + [("b", 1), ("c", 2)], "k string, s int")
    large = spark.createDataFrame([("a", i) for i in range(40)] + [("b", i) for i in range(900)], "k string, v int")
    plain = rows_of(small.join(large, "k"))
    for counted in ((small.limit(0), large), (small, large.limit(0)), (small.where("s = 1"), large.where("v = 1")), (small, large)):
        assert rows_of(skew_safe_join(small, large, ["k"], counted=counted)) == plain


def test_few_strings_are_asked_for_hot_keys(spark, monkeypatch):
    from catalink.operators import joins

    counted, grid = [], joins.hot_key_grid
    monkeypatch.setattr(joins, "hot_key_grid", lambda small, large, *args, **more: counted.extend([small, large]) or grid(small, large, *args, **more))
    titles = spark.range(2000).selectExpr("concat('TITLE NUMBER ', id * 7919) AS l")
    other = titles.selectExpr("concat(l, 'X') AS r")
    found = joins.edit_distance_join(titles, other, "l", "r", 1)
    assert found.where("r = concat(l, 'X')").count() == 2000
    assert all(0 < side.select(c).distinct().count() < 400 for side, c in zip(counted, "lr", strict=True))
