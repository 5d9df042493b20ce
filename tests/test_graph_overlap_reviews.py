import random

from catalink.functions.score import credit_tokens
from catalink.operators.overlap import _meeting_keys, jaccard_join
from catalink.plans import approx, clusters, linkage
from helpers import duck, tokens


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_match_clusters_on_confident(spark, sf001):
    conf = linkage.select_confident(linkage.run_match_scored(spark, sf001))
    out = clusters.match_clusters(conf).collect()
    edges = [("0" + r.song_id, "1" + r.asset_id) for r in conf.collect()]
    ref = union_find(edges)
    assert len(out) == len(ref)
    for r in out:
        key = ("0" if r.node_kind == "song" else "1") + r.node_id
        assert "0" + r.cluster_id == ref[key]


def test_credit_variant_clusters_match_union_find(spark, sf001):
    conf = linkage.select_confident(linkage.run_match_scored(spark, sf001))
    edges = [(r.composer, r.writers) for r in conf.collect()]
    ref = union_find(edges)
    out = clusters.credit_variant_clusters(conf).collect()
    assert {r.credit: r.canonical for r in out} == ref
    sizes = {}
    for root in ref.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(r.n_variants == sizes[r.canonical] for r in out)


def test_jaccard_join_is_exact(spark):
    rnd = random.Random(5)
    words = ["ada", "okafor", "boris", "petrov", "zoe", "abara", "x", "y"]
    left = sorted({" ".join(rnd.sample(words, rnd.randint(1, 5))) for _ in range(60)})
    right = sorted({" ".join(rnd.sample(words, rnd.randint(1, 5))) for _ in range(60)} | {"...", "ADA OKAFOR"})
    l = spark.createDataFrame([(s,) for s in left], "a string").withColumn("ta", credit_tokens("a"))
    r = spark.createDataFrame([(s,) for s in right], "b string").withColumn("tb", credit_tokens("b"))
    got = {(x.a, x.b): x.jaccard for x in jaccard_join(l, r, "a", "b", "ta", "tb", 0.8).collect()}
    exp = {}
    for a in left:
        for b in right:
            ta, tb = tokens(a), tokens(b)
            if ta and tb and 5 * len(ta & tb) >= 4 * len(ta | tb):
                exp[(a, b)] = len(ta & tb) / len(ta | tb)
    assert got == exp


def test_jaccard_join_at_thresholds_where_one_token_is_enough(spark):
    rnd = random.Random(6)
    sets = sorted({tuple(sorted(rnd.sample("abcdefgh", rnd.randint(1, 6)))) for _ in range(70)})
    l, r = (spark.createDataFrame([("".join(s), list(s)) for s in sets], f"{c} string, t array<string>") for c in "ab")
    for threshold, least in ((0.3, (3, 10)), (0.5, (1, 2)), (1.0, (1, 1))):
        got = sorted((x.a, x.b) for x in jaccard_join(l, r, "a", "b", "t", "t", threshold).collect())
        assert got == [(a, b) for a in map("".join, sets) for b in map("".join, sets) if len({*a} & {*b}) * least[1] >= len({*a} | {*b}) * least[0]]


def test_sets_that_share_one_common_token_do_not_meet(spark):
    sets = [(f"{k}", ["ada", *sorted(f"{w}{k % 40 * (w + 1)}" for w in range(3))]) for k in range(40)]
    table = spark.createDataFrame(sets, "a string, t array<string>").selectExpr("a", "transform(t, x -> struct(1L, x)) AS _toks", "4 AS _size", "2 AS _prefix", "slice(transform(t, x -> struct(1L, x)), 1, 2) AS _first")
    keys = table.select("a", _meeting_keys(4, 5).alias("_k"))
    assert keys.count() == keys.select("_k").distinct().count() == len(sets)


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {(r.side, r.field): r.estimate for r in approx.run_approx_distinct_titles(spark, sf001).collect()}
    exact = duck(sf001, """
      SELECT 'catalog', count(DISTINCT nullif(trim(translate(upper(title), '"-|', ''), ' ' || chr(9) || chr(10)), '')) FROM song_catalog
      UNION ALL SELECT 'assets', count(DISTINCT nullif(trim(translate(upper(title), '"-|', ''), ' ' || chr(9) || chr(10)), '')) FROM asset_export""")
    for side, n in exact:
        assert abs(est[(side, "title")] - n) <= 0.05 * n


def test_score_quantiles_within_rank_error(spark, sf001):
    scores = sorted(r.score for r in linkage.run_match_scored(spark, sf001).collect() if r.score is not None)
    n = len(scores)
    for r in approx.approx_score_quantiles(linkage.run_match_scored(spark, sf001)).collect():
        lo = scores.index(r.score)
        hi = n - scores[::-1].index(r.score)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
