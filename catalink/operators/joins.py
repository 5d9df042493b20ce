"""Joins for record linkage: a skew-safe equi-join and an edit-distance join.

``skew_safe_join`` is the equi-join every linkage step goes through. Titles
are heavily skewed (one title can hold a third of all rows), and a plain hash
join sends each title to one task, so the task that owns the hot title builds
all of its m*n output alone. The join therefore counts, per key, the rows on
both sides (two map-side-combined aggregates). A key is hot when its pairs, or
its rows on either side, exceed a fair share: the total divided by a small
multiple of the partition count. Only so many keys can exceed a share, which
bounds the broadcast table of hot keys whatever the data. A hot key without a
partner is dropped before the shuffle. Any other is cut into a grid of a*b
buckets: its large-side rows are hashed into a groups and copied to the b
buckets of their group, its small-side rows are hashed into b groups and copied
to the a buckets of theirs, so every (small, large) pair meets in exactly one
bucket. The split a:b follows the side sizes to keep the copies small.

Counting runs at once and reads both inputs one more time than the join itself
does. Hand the join staged tables if its inputs are costly to compute, or rows to count
instead (``counted``): a share of both sides also shows which keys are hot. The counts
only decide how work is split, never which rows are joined.

The join's shuffle uses an explicit partition count (the session's
``spark.sql.shuffle.partitions`` unless given): its inputs are often small in
bytes while its output, and the scoring that follows, is large, so letting
adaptive execution coalesce it by input bytes would leave the work to a few
tasks.

``edit_distance_join`` returns every pair of strings within ``k`` edits
without comparing all pairs. It extends the partition filter of Pass-Join (Li,
Deng, Wang and Feng, PVLDB 2011): cut each left string into k+2 segments; if
two strings are within k edits, two segments appear intact in the other, at
positions bounded by the edits before, between and after them. Both segments
together are an equi-join key, so Spark plans a hash join instead of the nested
loop a ``levenshtein(...) < k`` join condition produces. One segment would be a
single word of a title, which ever more titles share as a catalog grows; two
are half of a title. Pairs that meet are verified with the native bounded
``levenshtein``, and those that met by several keys are returned once.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir

#: Fair shares of work for each shuffle partition.
SHARES_PER_PARTITION = 4
#: Of so many strings, one is asked for its keys to find hot ones.
STRINGS_PER_COUNTED = 16


def shuffle_partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_grid(small: DataFrame, large: DataFrame, on: list[str], hot_pairs: int | None = None,
                 num_partitions: int | None = None, all_rows: bool = True) -> DataFrame:
    """``(*on, _a, _b)`` for hot keys: the large side is cut into ``_a`` groups
    and the small side into ``_b``; both are 0 for a key that one side lacks.
    ``hot_pairs`` sets the pairs of a bucket instead of the fair share. Unless these are
    ``all_rows``, a side may hold keys that it lacks here, so none is 0."""
    m = small.groupBy(*on).agg(F.count(F.lit(1)).alias("_m"))
    n = large.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    keys = m.join(n, on, "full").na.fill(0, ["_m", "_n"]).withColumn("_pairs", F.col("_m").cast("double") * F.col("_n"))
    shares = SHARES_PER_PARTITION * (num_partitions or shuffle_partitions(small.sparkSession))
    measures = ["_pairs", "_m", "_n"]
    keys = stage_table(keys, fresh_dir(small.sparkSession, "key-counts"))
    total = keys.agg(*[F.sum(c).alias(c) for c in measures]).first()
    share = {c: max((total[c] or 0) / shares, 1.0) for c in measures}
    if not all_rows:
        keys = keys.withColumns({c: F.greatest(F.col(c), F.lit(1)) for c in measures})
    weight = F.greatest(*[F.col(c) / share[c] for c in measures])
    if hot_pairs:
        weight = F.col("_pairs") / hot_pairs
    met = F.col("_pairs") > 0
    # a/b close to n/m keeps the copies (n*b + m*a) near their minimum.
    a = F.least(F.greatest(F.round(F.sqrt(F.col("_buckets") * F.col("_n") / F.col("_m"))), F.lit(1)),
                F.col("_buckets"), F.col("_n"))
    return (
        keys.select(*on, "_m", "_n", met.alias("_met"), F.ceil(weight).alias("_buckets"), weight.alias("_weight"))
        .filter("_weight >= 1")
        .select(*on, "_m", "_met", "_buckets", F.when(F.col("_met"), a).otherwise(F.lit(0)).cast("int").alias("_a"))
        .select(*on, "_a", F.when(F.col("_met"), F.least(F.ceil(F.col("_buckets") / F.col("_a")), F.col("_m"))).otherwise(F.lit(0))
                .cast("int").alias("_b"))
    )


def _row_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def skew_safe_join(
    small: DataFrame,
    large: DataFrame,
    on: list[str],
    hot_pairs: int | None = None,
    num_partitions: int | None = None,
    spread: bool = True,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner equi-join of ``small`` and ``large`` on the columns ``on``.

    Same rows as ``small.join(large, on)``; hot keys are split over a
    grid of buckets. With ``spread`` the join shuffles both sides into
    ``num_partitions`` (default: the session's shuffle partitions), for joins
    whose output feeds heavy per-row work; without it adaptive execution picks
    the strategy and may broadcast a side that turns out small. ``counted`` are
    rows of ``small`` and ``large`` to find hot keys by, instead of all.
    """
    parts = num_partitions or shuffle_partitions(small.sparkSession)
    small, large = small.dropna(subset=on), large.dropna(subset=on)
    # at most a few rows for each partition; read now, so that plans of nested joins stay small
    grid = hot_key_grid(*(counted or (small, large)), on, hot_pairs, parts, all_rows=counted is None)
    hot = F.broadcast(small.sparkSession.createDataFrame(grid.collect(), grid.schema))
    a, b = F.coalesce(F.col("_a"), F.lit(1)), F.coalesce(F.col("_b"), F.lit(1))
    # large row in group g goes to buckets g*b .. g*b + b-1
    large_group = F.pmod(_row_hash(large), a)
    large_side = large.join(hot, on, "left").filter(a > 0).withColumn(
        "_bucket", F.explode(F.sequence(large_group * b, large_group * b + b - 1))
    ).drop("_a", "_b")
    # small row in group h goes to buckets h, b + h, ..., (a-1)*b + h
    small_group = F.pmod(_row_hash(small), b)
    small_side = small.join(hot, on, "left").filter(a > 0).withColumn(
        "_bucket", F.explode(F.sequence(small_group, (a - 1) * b + small_group, b.cast("long")))
    ).drop("_a", "_b")
    keys = on + ["_bucket"]
    if spread:
        small_side, large_side = small_side.repartition(parts, *keys), large_side.repartition(parts, *keys)
    if counted:  # many rows with few partners: hashing the small side saves sorting both
        small_side = small_side.hint("shuffle_hash")
    return small_side.join(large_side, keys, "inner").drop("_bucket")


def intact_segments(k: int) -> list[tuple[int, int, int, int, int]]:
    """Where two of a string's ``k + 2`` segments can stand after ``k`` edits:
    ``(i, j, shift of i, shift of j, growth of the string)``.

    However the edits fall on the segments, two stay intact. For each way to
    spread them, the two are chosen that add the fewest places.
    """
    found = set()
    for edits in product(range(k + 1), repeat=k + 2):
        if sum(edits) != k:  # fewer edits leave the same segments intact
            continue
        choices = []
        for i, j in combinations([s for s, n in enumerate(edits) if n == 0], 2):
            before, between, after = (range(-n, n + 1) for n in (sum(edits[:i]), sum(edits[i:j]), sum(edits[j:])))
            choices.append({(i, j, x, x + y, x + y + z) for x, y, z in product(before, between, after)})
        found |= min(choices, key=lambda places: len(places - found))
    return sorted(found)


def _segment_pair_key(col: str, k: int) -> F.Column:
    """Hash of segments ``_i`` and ``_j`` of a string of length ``_len``, read from ``col`` at their shifts.
    Strings that only share a hash are told apart later."""
    segment = lambda i, shift: f"substring({col}, {i} * _len div {k + 2} + {shift} + 1, ({i} + 1) * _len div {k + 2} - {i} * _len div {k + 2})"
    return F.expr(f"xxhash64(_len, _i, _j, {segment('_i', '_x')}, {segment('_j', '_y')})")


def _places(rows: list[tuple[int, ...]]) -> F.Column:
    return F.expr("inline(array(" + ", ".join("named_struct('_i', {}, '_j', {}, '_x', {}, '_y', {}, '_d', {})".format(*r) for r in rows) + "))")


def left_segment_keys(strings: DataFrame, col: str, k: int) -> DataFrame:
    """``(col, _key)``: pairs of segments of each left string."""
    pairs = sorted({(i, j, 0, 0, 0) for i, j, *_ in intact_segments(k)})
    return strings.select(col, F.char_length(col).alias("_len"), _places(pairs)).select(col, _segment_pair_key(col, k).alias("_key"))


def right_probe_keys(strings: DataFrame, col: str, k: int, shorter: bool = False) -> DataFrame:
    """``(col, _key)``: every pair of segments of a left string that the right string
    could contain while within k edits. With ``shorter`` only of left strings that
    are no longer than the right one."""
    places = [p for p in intact_segments(k) if p[-1] >= 0 or not shorter]
    inside = f"_len >= 0 AND _i * _len div {k + 2} + _x >= 0 AND _j * _len div {k + 2} + _y >= 0 AND (_j + 1) * _len div {k + 2} + _y <= _len + _d"
    keys = strings.select(col, _places(places)).withColumn("_len", F.char_length(col) - F.col("_d")).where(inside)
    return keys.select(col, _segment_pair_key(col, k).alias("_key"))


def _spread_strings(strings: DataFrame, col: str) -> DataFrame:
    """Distinct strings, stored since they are read twice. Each expands into many keys and
    checks, work that is large next to the strings' bytes, so they are spread over the
    shuffle partitions."""
    spark = strings.sparkSession
    distinct = strings.select(col).where(F.col(col).isNotNull()).distinct().repartition(shuffle_partitions(spark))
    return stage_table(distinct, fresh_dir(spark, "distinct-strings"))


def _join_keys(lkeys: DataFrame, rkeys: DataFrame, left_col: str, right_col: str, hot_pairs: int | None) -> DataFrame:
    """Strings that meet by a key. Computing all keys only to count them would take as long as the join."""
    some = [keys.where(F.pmod(F.xxhash64(c), F.lit(STRINGS_PER_COUNTED)) == 0) for keys, c in ((lkeys, left_col), (rkeys, right_col))]
    return skew_safe_join(lkeys, rkeys, ["_key"], hot_pairs=hot_pairs, counted=None if hot_pairs else tuple(some))


def _within(candidates: DataFrame, left_col: str, right_col: str, k: int, distance_col: str) -> DataFrame:
    """Each candidate pair once, if it is within ``k`` edits, with its distance."""
    dist = F.levenshtein(F.col(left_col), F.col(right_col), k)
    return candidates.select(left_col, right_col, dist.alias(distance_col)).filter(F.col(distance_col) >= 0).distinct()


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    max_distance: int = 2,
    distance_col: str = "distance",
    hot_pairs: int | None = None,
) -> DataFrame:
    """Every pair of a distinct left string and a distinct right string within
    ``max_distance`` edits (code points), once, with the distance.

    Returns ``(left_col, right_col, distance_col)``. Nulls never pair.
    """
    if max_distance < 0:
        raise ValueError("max_distance must be >= 0")
    k = max_distance
    if left_col == right_col:
        raise ValueError("left_col and right_col must differ")
    lkeys = left_segment_keys(_spread_strings(left, left_col), left_col, k)
    rkeys = right_probe_keys(_spread_strings(right, right_col), right_col, k)
    cand = _join_keys(lkeys, rkeys, left_col, right_col, hot_pairs)
    return _within(cand, left_col, right_col, k, distance_col)


def edit_distance_self_join(strings: DataFrame, col: str, other_col: str, max_distance: int = 2,
                            distance_col: str = "distance", hot_pairs: int | None = None) -> DataFrame:
    """Every unordered pair of different strings within ``max_distance`` edits,
    once, with the distance.

    ``(col, other_col, distance_col)``, where ``col`` is the shorter string, or
    the smaller one if both are equally long. Other pairs are never formed.
    """
    k = max_distance
    distinct = _spread_strings(strings, col)
    lkeys = left_segment_keys(distinct, col, k)
    rkeys = right_probe_keys(distinct.withColumnRenamed(col, other_col), other_col, k, shorter=True)
    cand = _join_keys(lkeys, rkeys, col, other_col, hot_pairs)
    cand = cand.filter((F.char_length(col) < F.char_length(other_col)) | (F.col(col) < F.col(other_col)))
    return _within(cand, col, other_col, k, distance_col)
