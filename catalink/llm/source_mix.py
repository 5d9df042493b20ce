"""Mix sources to target weights: choose how often each document is used.

Each source gets a budget of words. Whole passes over the source come first. What
is left of the budget is filled by a weighted sample without replacement, after
Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006): every
document draws an exponential waiting time, shorter for better documents, and
those with the shortest are taken until their words add up to the budget.

No source is sorted or gathered. Waiting times fall into narrow ranges, whose
words are summed in the map tasks. A running total over a source's ranges finds
the one in which the budget ends, and only its few documents are sorted. Only
SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.sources.csv_io import stage_table
from catalink.sources.tables import fresh_dir

#: Most uses of a document.
MOST_USES = 3

#: Waiting times are compared by their logarithm, as whole numbers with this many binary places ...
_PLACES = 50
#: ... of which those after the first 12 don't count for the range: no range holds more than one document in 10,000, and a source fills at most some 100,000.
_RANGE_PLACES = _PLACES - 12


def word_count(text: Column | str) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plain_share(text: Column | str) -> Column:
    """Share of a text's characters that are letters or white space; 0 for null and empty texts."""
    text = F.col(text) if isinstance(text, str) else text
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(1 - other / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


def source_targets(sources: DataFrame, most_uses: float = MOST_USES) -> DataFrame:
    """``sources (source, source_size, weight)`` with ``target``, the words that the mix takes from each.

    The sum of all sizes is shared out by weight. No target exceeds ``most_uses``
    times the source's size; the others share what it gives up, by weight.
    """
    sources = stage_table(sources, fresh_dir(sources.sparkSession, "source-sizes"))
    limit = F.col("source_size") * float(most_uses)
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    rate, full = 0.0, -1
    while True:  # at most once for each source; each time the rate rises and more sources are full
        at_limit = F.col("weight") * rate >= limit
        n, given, weights = sources.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if n == full or not weights:
            return sources.withColumn("target", F.least(F.col("weight") * rate, limit) if weights else limit)
        rate, full = (total - given) / weights, n


def mix_sources(docs: DataFrame, weights: DataFrame, most_uses: float = MOST_USES, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size`` (long), ``target`` (double) and ``taken`` (long).

    ``docs`` has ``doc_id``, ``source``, ``size`` (a whole number of words, not
    null) and ``quality``, the document's weight in its source; weights that are
    null or not above 0.01 count as 0.01. ``weights (source, weight)`` has each
    source once, a null one too; documents of other sources are left out.
    ``source_size`` and ``target`` are the source's; ``taken`` counts the words
    that the mix takes from the document, all of them at each use.

    Of the last documents that a target has room for, one is chosen for its size,
    so that a source's words come near the target. Rows that are equal in these
    four columns are used equally often. The choice
    depends on seed and rows alone, not on their order. ``docs`` is read several
    times. Its columns named like added ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "taken")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = sizes["source"].eqNullSafe(weights["source"])
    sources = source_targets(sizes.join(weights, same).select(sizes["source"], "source_size", F.col("weight").cast("double").alias("weight")), most_uses)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("_passes", passes).withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))

    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size"), 11) + 0.5) / 2.0**53
    quality = F.greatest(F.coalesce(F.col("quality").cast("double"), F.lit(0.0)), F.lit(0.01))
    wait = ((F.log(-F.log(chance)) - F.log(quality) + 64) * 2.0**_PLACES).cast("long")  # between 0 and 128 before it is scaled
    timed = docs.select("source", "size", wait.alias("_wait"), F.shiftright(wait, _RANGE_PLACES).alias("_range"))
    held = docs.select(F.struct("*").alias("row"), wait.alias("_wait"))  # given columns may have any name

    def to_date(order: str) -> Column:
        return F.sum("size").over(Window.partitionBy("source").orderBy(order))  # rows that tie count together

    ranges = timed.groupBy("source", "_range").agg(F.sum("size").alias("size")).withColumn("_end", to_date("_range"))
    budget = sources.select(F.col("source").alias("_of"), "_rest")
    ends = ranges.join(budget, F.col("source").eqNullSafe(F.col("_of"))).where("_end - size <= _rest AND _rest < _end")
    ends = ends.select("_of", "_rest", F.col("_range").alias("_last"), (F.col("_end") - F.col("size")).alias("_before"))
    in_last = timed.join(ends, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_last")))
    in_last = in_last.withColumn("_end", F.col("_before") + to_date("_wait"))
    fits = F.col("_end") <= F.col("_rest")
    full = in_last.groupBy("source", "_rest", "_last", "_before").agg(F.max(F.when(fits, F.col("_wait"))).alias("_until"), F.max(F.when(fits, F.col("_end"))).alias("_end"))
    full = full.select(
        F.col("source").alias("_of"), (F.col("_rest") - F.coalesce("_end", "_before")).alias("_gap"),
        F.coalesce("_until", F.expr(f"shiftleft(_last, {_RANGE_PLACES}) - 1")).alias("_until"))
    # one more document closes most of the gap: the one whose size is nearest to it
    off = F.abs(F.col("size") - F.col("_gap"))
    closing = timed.join(full, F.col("source").eqNullSafe(F.col("_of"))).where((F.col("_wait") > F.col("_until")) & (off < F.col("_gap")))
    closing = closing.groupBy("source").agg(F.min(F.struct(off, "_wait"))["_wait"].alias("_closing")).withColumnRenamed("source", "_for")
    sources = sources.join(full, F.col("source").eqNullSafe(F.col("_of")), "left").join(closing, F.col("source").eqNullSafe(F.col("_for")), "left")
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", "_passes", *(F.coalesce(c, F.lit(-1)).alias(c) for c in ("_until", "_closing")))
    # as a table of known size: if small, the documents of a source needn't meet to learn its target
    sources = stage_table(sources, fresh_dir(spark, "source-plans"))

    uses = F.col("_passes") + F.col("_wait").eqNullSafe(F.col("_closing")).cast("int") + (F.col("_wait") <= F.col("_until")).cast("int")
    mixed = held.join(sources, F.col("row.source").eqNullSafe(F.col("_source")))
    return mixed.select("row.*", "source_size", "target", (uses * F.col("row.size")).cast("long").alias("taken"))
