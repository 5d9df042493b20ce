"""Set-similarity join: all pairs of token sets with Jaccard similarity at
least a threshold, found by prefix filtering (Bayardo, Ma and Srikant,
"Scaling up all pairs similarity search", WWW 2007).

Order all tokens by ascending document frequency (rare first). If
J(A, B) >= t, the sets share at least ceil(t|A|) and ceil(t|B|) tokens, and
two of these are among the first |A| - ceil(t|A|) + 2 tokens of A and the first
|B| - ceil(t|B|) + 2 of B. Each two prefix tokens are therefore an equi-join key.
One token alone, such as a first name, is shared by ever more sets as their
number grows; two are far rarer. Sets so small that one shared token is enough
also meet by single tokens. A candidate pair is kept only through its first
shared prefix tokens, so it appears once; the exact Jaccard is then checked in
integer arithmetic. The result is exact: no pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.operators.joins import skew_safe_join
from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir


def _ordered_sets(sets: DataFrame, key: str, tokens: str, freq: DataFrame, num: int, den: int) -> DataFrame:
    """``(key, _toks, _size, _prefix)`` with tokens as (frequency, token)
    structs in global order and the length of the prefix for threshold num/den."""
    exploded = sets.select(key, F.explode(tokens).alias("tok"))
    # a very common token holds a large share of the exploded rows
    ranked = skew_safe_join(freq, exploded, ["tok"], spread=False).select(key, F.struct("df", "tok").alias("_rt"))
    grouped = ranked.groupBy(key).agg(F.array_sort(F.collect_list("_rt")).alias("_toks"))
    size = F.size("_toks")
    # |A| - ceil(t|A|) + 2 with t = num/den, in integers
    length = size - F.floor((size * num + den - 1) / den).cast("int") + 2
    return grouped.select(key, "_toks", size.alias("_size"), F.least(size, length).alias("_prefix"))


def _meeting_keys(num: int, den: int) -> F.Column:
    """Hashes of each two tokens of the prefix, and of single ones if sharing one can be enough."""
    two = "flatten(transform(_first, (a, i) -> transform(slice(_first, i + 2, size(_first)), b -> xxhash64(array(a, b)))))"
    one = f"if(_size * {num} <= {den}, transform(_first, a -> xxhash64(array(a))), array())"
    return F.expr(f"explode(array_distinct(concat({two}, {one})))")


def jaccard_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_tokens: str,
                 right_tokens: str, threshold: float = 0.8, hot_pairs: int | None = None) -> DataFrame:
    """``(left_key, right_key, jaccard)`` for every pair with Jaccard >=
    ``threshold`` between non-empty token arrays. Keys must be unique per side."""
    t = Fraction(threshold).limit_denominator(10_000)
    num, den = t.numerator, t.denominator
    # sets, frequencies and ordered sets are staged: each is read several times
    spark = left.sparkSession
    lsets = stage_table(left.select(left_key, left_tokens).where(F.size(left_tokens) > 0), fresh_dir(spark, "left-tokens"))
    rsets = stage_table(right.select(right_key, right_tokens).where(F.size(right_tokens) > 0), fresh_dir(spark, "right-tokens"))
    freq = (
        lsets.select(F.explode(left_tokens).alias("tok"))
        .unionByName(rsets.select(F.explode(right_tokens).alias("tok")))
        .groupBy("tok")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    freq = stage_table(freq, fresh_dir(spark, "token-counts"))
    lo = stage_table(_ordered_sets(lsets, left_key, left_tokens, freq, num, den), fresh_dir(spark, "left-sets"))
    ro = stage_table(_ordered_sets(rsets, right_key, right_tokens, freq, num, den), fresh_dir(spark, "right-sets"))
    keyed = lambda sets, key, side: sets.withColumn("_first", F.slice("_toks", F.lit(1), F.col("_prefix"))).select(
        key, *[F.col(c).alias(f"_{side}{c}") for c in ("_toks", "_size", "_prefix")], _meeting_keys(num, den).alias("_k"))
    cand = skew_safe_join(keyed(lo, left_key, "l"), keyed(ro, right_key, "r"), ["_k"], hot_pairs=hot_pairs)
    # size filter: |B| >= t|A| and |A| >= t|B|
    cand = cand.filter((F.col("_r_size") * den >= F.col("_l_size") * num) & (F.col("_l_size") * den >= F.col("_r_size") * num))
    cand = cand.filter("_k = xxhash64(slice(array_intersect(slice(_l_toks, 1, _l_prefix), slice(_r_toks, 1, _r_prefix)), 1, 2))")
    inter = F.size(F.array_intersect("_l_toks", "_r_toks"))
    union = F.col("_l_size") + F.col("_r_size") - inter
    out = cand.select(left_key, right_key, inter.alias("_i"), union.alias("_u"))
    return out.filter(F.col("_i") * den >= F.col("_u") * num).select(
        left_key, right_key, (F.col("_i") / F.col("_u")).alias("jaccard")
    )
