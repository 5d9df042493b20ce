"""Delivered CSV files, given as one row per physical line
(``file_name, line_no, line``): assemble records, validate, parse, and run
the exact-title job from them.

Record assembly never reads a file in one task. Each line gets a
transition (does it end inside an open quote, starting outside or inside
one); the start state of every line follows from an ordered prefix scan of
those transitions, a line starting outside a quote starts a record, and a
second scan numbers records and assigns every line to its record. Lines and
transitions are staged in the shared folder, so that each line is examined once
and the scans carry no text. Only the lines of one record are gathered, to join
them with line feeds.

Catalog files (``catalog_*``) are comma-separated; asset export files
(``assets_export_*``) are colon-separated with an unnamed first column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.operators.scan import prefix_aggregate
from catalink.plans.deliveries import exact_title_linkage
from catalink.sources.csv_io import stage_table
from catalink.sources.delimited import line_transition_udf, parse_record_udf
from catalink.sources.tables import fresh_dir, read_table

CATALOG_PREFIX = "catalog_"
ASSETS_PREFIX = "assets_export_"
EXPECTED_HEADERS = (
    "Song ID,ISWC,Title,COMPOSER,Artist",
    "Custom ID,Title,COMPOSER,ISWC",
    ":asset_id:title:writers:asset_type",
)
# Missing-value tokens of spreadsheet-style readers (the default list).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class HeaderError(ValueError):
    """A delivered file has a name of no known kind or an unexpected header line."""


def _kind(file_name: F.Column) -> F.Column:
    return (
        F.when(file_name.startswith(CATALOG_PREFIX), F.lit("catalog"))
        .when(file_name.startswith(ASSETS_PREFIX), F.lit("assets"))
    )


def prepared_lines(file_lines: DataFrame) -> DataFrame:
    """Lines of known files with one trailing carriage return dropped, the
    file's kind and delimiter, and each line's quote-state transition."""
    lines = file_lines.select(
        "file_name", "line_no", F.regexp_replace("line", "\r\\z", "").alias("line")
    ).dropDuplicates(["file_name", "line_no"])
    lines = lines.withColumn("kind", _kind(F.col("file_name"))).filter(F.col("kind").isNotNull())
    lines = lines.withColumn("delim", F.when(F.col("kind") == "catalog", F.lit(",")).otherwise(F.lit(":")))
    return lines.withColumn("_t", line_transition_udf("line", "delim")).select(
        "file_name", "line_no", "line", "kind", "delim", F.col("_t.f0").alias("f0"), F.col("_t.f1").alias("f1")
    )


def line_states(lines: DataFrame) -> DataFrame:
    """Add ``inside`` (the line starts inside an open quote) and
    ``ends_inside``.

    Each line's transition is the identity, a negation or a constant. The
    state before line j is the value left by the last constant line before
    it (outside if none), flipped once per negation since; both parts are
    prefix aggregates over the file's lines.
    """
    neg = ((F.col("f0") == 1) & (F.col("f1") == 0)).cast("long")
    s1 = prefix_aggregate(lines.withColumn("_neg", neg), ["file_name"], "line_no",
                          {"_neg_in": (F.col("_neg"), "sum")}, inclusive=True)
    # a constant line c leaves x_c; encoded with its position so "last" is "max"
    x = F.pmod(F.col("f0") + F.col("_neg_in"), F.lit(2))
    s1 = s1.withColumn("_ck", F.when(F.col("f0") == F.col("f1"), F.col("line_no") * 2 + x))
    s2 = prefix_aggregate(s1, ["file_name"], "line_no", {"_ck_ex": (F.col("_ck"), "max")}, inclusive=False)
    last_x = F.coalesce(F.pmod(F.col("_ck_ex"), F.lit(2)), F.lit(0))
    inside = F.pmod(last_x + F.col("_neg_in") - F.col("_neg"), F.lit(2)).cast("int")
    s2 = s2.withColumn("inside", inside)
    ends = F.when(F.col("inside") == 0, F.col("f0")).otherwise(F.col("f1"))
    return s2.select("file_name", "line_no", "inside", ends.alias("ends_inside"))


def assemble_records(file_lines: DataFrame) -> DataFrame:
    """One row per record: ``file_name, kind, delim, record_no`` (0 for the
    header record), ``first_line``, ``text`` (its lines joined by line feeds)
    and ``ends_inside`` (it ends inside an open quote)."""
    lines = stage_table(prepared_lines(file_lines), fresh_dir(file_lines.sparkSession, "delivered-lines"))
    states = line_states(lines.select("file_name", "line_no", "f0", "f1"))
    start = (F.col("inside") == 0).cast("long")
    numbered = prefix_aggregate(
        states.withColumn("_start", start), ["file_name"], "line_no",
        {"_rec": (F.col("_start"), "sum"), "first_line": (F.when(F.col("_start") == 1, F.col("line_no")), "max")},
        inclusive=True,
    )
    numbered = numbered.join(lines.drop("f0", "f1"), ["file_name", "line_no"])
    grouped = numbered.groupBy("file_name", "kind", "delim", "first_line").agg(
        F.max("_rec").alias("_rec"),
        F.array_sort(F.collect_list(F.struct("line_no", "line", "ends_inside"))).alias("_lines"),
    )
    return grouped.select(
        "file_name", "kind", "delim", (F.col("_rec") - 1).alias("record_no"), "first_line",
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"),
        (F.element_at("_lines", -1)["ends_inside"] == 1).alias("ends_inside"),
    )


def parsed_records(file_lines: DataFrame) -> DataFrame:
    """Records with their fields, the file's header fields and a ``bad`` flag."""
    recs = assemble_records(file_lines).withColumn("_p", parse_record_udf("text", "delim"))
    recs = recs.select(
        "file_name", "kind", "record_no", "first_line", "text", F.col("_p.fields").alias("fields"),
        (F.col("_p.after_quote") | F.col("_p.unterminated") | F.col("ends_inside")).alias("_broken"),
    )
    headers = recs.filter(F.col("record_no") == 0).select("file_name", F.col("fields").alias("header"))
    data = recs.filter(F.col("record_no") > 0).join(headers, "file_name", "left")
    bad = F.col("_broken") | F.col("header").isNull() | (F.size("fields") != F.size("header"))
    return data.withColumn("bad", bad).drop("_broken")


def validate_files(file_lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per delivered file: kind, lines, header check, records, bad and good
    records. ``records`` are the parsed records if already at hand. A file whose
    name is of no known kind has a null kind, no records and a failed header check."""
    lines = file_lines.select("file_name", "line_no", F.regexp_replace("line", "\r\\z", "").alias("line")).dropDuplicates(
        ["file_name", "line_no"]
    )
    lines = lines.withColumn("kind", _kind(F.col("file_name")))
    expected = F.col("kind").isNotNull() & F.col("line").isin(*EXPECTED_HEADERS)
    per_file = lines.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, expected)).alias("header_ok"),
    )
    records = parsed_records(file_lines) if records is None else records
    recs = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum(F.col("bad").cast("long")).alias("n_bad")
    )
    out = per_file.join(recs, "file_name", "left").select(
        "file_name", "kind", F.col("n_lines").cast("bigint"), F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
    )
    return out.withColumn("n_good", F.col("n_records") - F.col("n_bad"))


def quarantine(records: DataFrame) -> DataFrame:
    """Bad records with file name, record number and raw text."""
    return records.filter("bad").select("file_name", "record_no", "first_line", F.col("text").alias("raw_text"))


def check_headers(validation: DataFrame) -> None:
    """Fail the run when any file's name or header line is not an expected one."""
    wrong = [r.file_name for r in validation.filter(~F.col("header_ok")).select("file_name").orderBy("file_name").collect()]
    if wrong:
        raise HeaderError(f"unexpected name or header line: {', '.join(wrong)}")


def _field(name: str) -> F.Column:
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def catalog_rows(records: DataFrame) -> DataFrame:
    """Good catalog records mapped by header name; ids stay text."""
    good = records.filter((F.col("kind") == "catalog") & ~F.col("bad"))
    song_id = F.coalesce(_field("Song ID"), _field("Custom ID"))
    return good.select(
        "file_name", F.col("record_no").cast("bigint"), song_id.alias("song_id"), _field("ISWC").alias("iswc"),
        _field("Title").alias("title"), _field("COMPOSER").alias("composer"),
    )


def asset_rows(records: DataFrame) -> DataFrame:
    """Good asset export records; the unnamed first column is ``row_label``."""
    good = records.filter((F.col("kind") == "assets") & ~F.col("bad"))
    return good.select(
        "file_name", F.col("record_no").cast("bigint"), F.element_at("fields", 1).alias("row_label"),
        _field("asset_id").alias("asset_id"), _field("title").alias("title"), _field("writers").alias("writers"),
        _field("asset_type").alias("asset_type"),
    )


def null_tokens(df: DataFrame, cols: list[str], tokens=NA_TOKENS) -> DataFrame:
    """Null every value of ``cols`` that equals one of ``tokens`` exactly."""
    return df.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def first_column_key(records: DataFrame, n_columns: int = 4) -> DataFrame:
    """For each good catalog record, its first ``n_columns`` fields with the
    header name of each, the first always named ``Song ID``."""
    good = records.filter((F.col("kind") == "catalog") & ~F.col("bad"))
    z = F.arrays_zip(F.slice("header", 1, n_columns).alias("h"), F.slice("fields", 1, n_columns).alias("v"))
    ex = good.select("file_name", "record_no", F.posexplode(z).alias("_i", "_c"))
    return ex.select(
        "file_name", F.col("record_no").cast("bigint"), (F.col("_i") + 1).cast("int").alias("position"),
        F.when(F.col("_i") == 0, F.lit("Song ID")).otherwise(F.col("_c.h")).alias("header"),
        F.col("_c.v").alias("value"),
    )


# ---------------------------------------------------------------- table jobs

def _lines(spark, base_dir):
    return read_table(spark, base_dir, "file_lines", ["file_name", "line_no", "line"])


def run_parse_catalog_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_rows(parsed_records(_lines(spark, base_dir)))


def run_parse_asset_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return asset_rows(parsed_records(_lines(spark, base_dir)))


def run_parse_with_na_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = catalog_rows(parsed_records(_lines(spark, base_dir)))
    return null_tokens(rows, ["song_id", "iswc", "title", "composer"])


def delivered_file_validation(file_lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate delivered files: stage the parsed records once, write the bad
    ones to ``out_dir/quarantine`` and the per-file report to
    ``out_dir/validation``, then fail if any header is wrong."""
    spark = file_lines.sparkSession
    parsed_records(file_lines).write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    quarantine(records).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    validate_files(file_lines, records).write.mode("overwrite").parquet(f"{out_dir}/validation")
    result = spark.read.parquet(f"{out_dir}/validation")
    check_headers(result)
    return result


def run_delivered_file_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivered_file_validation(_lines(spark, base_dir), fresh_dir(spark, "file-validation"))


def run_catalog_first_column_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_column_key(parsed_records(_lines(spark, base_dir)))


def linkage_from_delivered_files(file_lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the delivered files, quarantine malformed records, then run the
    exact-title job on the parsed catalog and asset rows."""
    records = parsed_records(file_lines)
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    staged = file_lines.sparkSession.read.parquet(f"{out_dir}/records")
    check_headers(validate_files(file_lines, staged))
    quarantine(staged).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    catalog = catalog_rows(staged).select("song_id", "title", "composer")
    assets = asset_rows(staged).select("asset_id", "title", "writers")
    return exact_title_linkage(catalog, assets, f"{out_dir}/linkage")


def run_linkage_from_delivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return linkage_from_delivered_files(_lines(spark, base_dir), fresh_dir(spark, "delivered-linkage"))
