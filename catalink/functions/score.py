"""Token-set similarity of two writer credits, 0 to 100.

Definition: delete non-ASCII characters, lower-case and split at every
character outside ``[a-z0-9_]``; A and B are the resulting token sets. I is
the sorted intersection joined by spaces, X is I followed by sorted A-B and Y
is I followed by sorted B-A. The score is the largest of ratio(I, X),
ratio(I, Y) and ratio(X, Y), rounded half to even, where
ratio(u, v) = 200 * LCS(u, v) / (len(u) + len(v)). An empty token set scores 0.

Everything except one LCS length is native Spark: tokenising, set algebra and
the two ratios involving I (I is a prefix of X and Y, so their LCS is len(I)).
For ratio(X, Y) the shared prefix "I " contributes its length and only the two
remainders go to the Arrow-batched LCS helper.

Where only high scores matter, ``agreeing`` first compares outlines: a few numbers
for each credit that say how many of each letter it has. Credits whose letters
differ too much can't reach the score, so of the many pairs under a common title
few are scored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalink.functions.lcs import lcs_length_udf

NON_ASCII = r"[^\x00-\x7F]"
TOKEN_SPLIT = r"[^a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_tokens(c: Column | str) -> Column:
    """Sorted distinct tokens of a credit; null for a null credit."""
    c = _col(c)
    pieces = F.split(F.lower(F.regexp_replace(c, NON_ASCII, "")), TOKEN_SPLIT)
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda t: t != F.lit(""))))


def _ratio(common: Column, len_u: Column, len_v: Column) -> Column:
    total = len_u + len_v
    return F.when((len_u == 0) | (len_v == 0), F.lit(0.0)).otherwise(
        F.lit(200.0) * common / total
    )


def token_set_parts(a: Column | str, b: Column | str) -> list[Column]:
    """The intermediate columns of the score: ``_ts_i`` (sorted intersection),
    ``_ts_a`` and ``_ts_b`` (sorted remainders), joined by spaces, plus the
    LCS length of the two remainders as ``_ts_lcs``.

    Adding them as columns first lets the score reuse each string instead of
    re-deriving it in every branch.
    """
    a, b = _col(a), _col(b)
    rest_a = F.array_join(F.array_except(a, b), " ")
    rest_b = F.array_join(F.array_except(b, a), " ")
    return [
        F.array_join(F.array_intersect(a, b), " ").alias("_ts_i"),
        rest_a.alias("_ts_a"),
        rest_b.alias("_ts_b"),
        F.when(F.size(a) == 0, F.lit(-1)).when(F.size(b) == 0, F.lit(-1)).otherwise(F.lit(0)).alias("_ts_empty"),
    ]


def _score_from_parts(null_input: Column) -> Column:
    i, ra, rb = F.col("_ts_i"), F.col("_ts_a"), F.col("_ts_b")
    li, la, lb = F.length(i), F.length(ra), F.length(rb)
    lx = li + la + F.when((li > 0) & (la > 0), 1).otherwise(0)
    ly = li + lb + F.when((li > 0) & (lb > 0), 1).otherwise(0)
    both = (la > 0) & (lb > 0)
    lcs_rest = F.col("_ts_lcs")
    common_xy = F.when(both & (li > 0), li + 1 + lcs_rest).when(li > 0, li).otherwise(lcs_rest)
    best = F.greatest(_ratio(li, li, lx), _ratio(li, li, ly), _ratio(common_xy, lx, ly))
    return (
        F.when(null_input, F.lit(None).cast("int"))
        .when(F.col("_ts_empty") < 0, F.lit(0))
        .otherwise(F.bround(best, 0).cast("int"))
    )


def add_token_set_score(df, a: str, b: str, out: str = "score"):
    """``df`` with column ``out``: the token-set score of token-array columns
    ``a`` and ``b`` (null when either is null, 0 when either is empty)."""
    cols = df.columns
    staged = df.select("*", *token_set_parts(a, b))
    # Python UDF arguments are evaluated for every row, so hand it empty
    # strings unless both remainders exist.
    both = (F.length("_ts_a") > 0) & (F.length("_ts_b") > 0)
    staged = staged.withColumn(
        "_ts_lcs",
        lcs_length_udf(F.when(both, F.col("_ts_a")).otherwise(F.lit("")), F.when(both, F.col("_ts_b")).otherwise(F.lit(""))),
    )
    null_input = F.col(a).isNull() | F.col(b).isNull()
    return staged.select(*[F.col(c) for c in cols], _score_from_parts(null_input).alias(out))


#: Letters in groups of nine, with up to seven of each letter counted: 63 bits.
_LETTERS, _MOST = ("eaiontrsl", "hudcmygbp", "kfvwzjxq"), 7


def add_credit(df, credit: str, out: str):
    """``df`` with the tokens of column ``credit`` as ``out`` and what
    :func:`agreeing` compares first as ``<out>_outline``.

    An outline holds the length of the joined tokens, one bit for each token's
    hash, and the counts of letters, each as a row of bits.
    """
    joined, hashes = f"{out}_joined", f"aggregate({out}, 0L, (bits, t) -> bits | shiftleft(1L, CAST(pmod(xxhash64(t), 64) AS INT)))"
    counts = [
        " + ".join(f"(shiftleft(1L, least({_MOST}, length({joined}) - length(replace({joined}, '{c}', '')))) - 1) * {1 << _MOST * i}L" for i, c in enumerate(letters))
        for letters in _LETTERS]
    outline = F.expr(f"array(CAST(length({joined}) AS BIGINT), {hashes}, {', '.join(counts)})")
    tokens = df.withColumn(out, credit_tokens(credit))
    return tokens.withColumn(joined, F.array_join(out, " ")).withColumn(f"{out}_outline", outline).drop(joined)


def _may_reach(a: str, b: str, min_score: int) -> Column:
    """False only if the token-set score of ``a`` and ``b`` is below ``min_score``.

    Each letter that only one credit has is an edit, which bounds the ratio of the
    whole credits. The ratios to the shared tokens are exact.
    """
    x, y = f"{a}_outline", f"{b}_outline"
    edits = " + ".join(f"bit_count({x}[{i}] ^ {y}[{i}])" for i in range(2, 2 + len(_LETTERS)))
    shared = f"length(array_join(array_intersect({a}, {b}), ' '))"
    return F.expr(
        f"200 * ({edits}) <= {201 - 2 * min_score} * ({x}[0] + {y}[0]) OR (({x}[1] & {y}[1]) <> 0"
        f" AND 400 * {shared} >= {2 * min_score - 1} * ({shared} + least({x}[0], {y}[0])))")


def agreeing(df, a: str, b: str, min_score: int, out: str = "score"):
    """The rows of ``df`` whose token-set score is at least ``min_score``, with the
    score as ``out``. ``a`` and ``b`` come from :func:`add_credit` and are dropped."""
    near = df.where(_may_reach(a, b, min_score)).drop(f"{a}_outline", f"{b}_outline")
    return add_token_set_score(near, a, b, out).where(F.col(out) >= min_score).drop(a, b)
