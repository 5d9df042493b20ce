"""Delivered-file parsing against a plain sequential reader of whole files."""

import pytest
from pyspark.sql import functions as F

from catalink.operators.scan import prefix_aggregate
from catalink.plans import files
from catalink.sources.delimited import line_transition, parse_record


def sequential_records(text: str, delim: str):
    """Reference: scan a whole file once, splitting records at line feeds
    outside quotes; returns (record_text, fields, bad_parts) per record."""
    out, i, n = [], 0, len(text)
    while i <= n:
        start = i
        inside = False
        at_start = True
        while i < n:
            ch = text[i]
            if inside:
                if ch == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        i += 2
                        continue
                    inside = False
                i += 1
                continue
            if ch == "\n":
                break
            if at_start and ch == '"':
                inside = True
                at_start = False
                i += 1
                continue
            at_start = ch == delim
            i += 1
        rec = text[start:i]
        fields, after_quote, unterminated = parse_record(rec, delim)
        out.append((rec, fields, after_quote or unterminated or inside))
        i += 1
        if i > n:
            break
    return out


def check_file(spark, name, lines, delim):
    rows = [(name, k + 1, line) for k, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = files.parsed_records(df).orderBy("record_no").collect()
    text = "\n".join(l[:-1] if l.endswith("\r") else l for l in lines)
    ref = sequential_records(text, delim)
    header = ref[0][1]
    exp = [(k, r[0], r[1], r[2] or len(r[1]) != len(header)) for k, r in enumerate(ref) if k > 0]
    assert [(r.record_no, r.text, r.fields, r.bad) for r in got] == exp
    return got


# Made-up delivery lines for the test, with deliberately broken records.
CATALOG_LINES = [
    "Song ID,ISWC,Title,COMPOSER,Artist",
    '"0012",T-1,"Blue, Moon",ADA OKAFOR,"The ""Best"""',
    '7,,"multi',
    'line title",X,Y',
    "8,NA,NULL,,",
    '9,"",Null,"",A\r',
    '10,x,"bad"tail,Y,Z',
    "11,too,many,fields,here,extra",
    '12, spaced , t ,c ,"a"',
    '13,x,ab"c,d,e',
    '14,x,"open',
]

ASSET_LINES = [
    ":asset_id:title:writers:asset_type",
    '0:A1:"Title: with colon":W:ART_TRACK',
    ' 1 :"A2":T::"MUSIC_VIDEO"',
    '2:A3:"x""y":"":WEB',
]


def test_catalog_file_matches_sequential_reader(spark):
    got = check_file(spark, "catalog_x_p00_001.csv", CATALOG_LINES, ",")
    by_no = {r.record_no: r for r in got}
    assert by_no[1].fields == ["0012", "T-1", "Blue, Moon", "ADA OKAFOR", 'The "Best"']
    assert by_no[2].fields[2] == "multi\nline title" and not by_no[2].bad
    assert by_no[3].fields == ["8", "NA", "NULL", None, None]
    assert by_no[4].fields == ["9", "", "Null", "", "A"]
    assert by_no[5].bad and by_no[6].bad and by_no[9].bad
    assert by_no[8].fields[2] == 'ab"c'


def test_asset_file_matches_sequential_reader(spark):
    got = check_file(spark, "assets_export_p00_001.csv", ASSET_LINES, ":")
    rows = files.asset_rows(files.parsed_records(spark.createDataFrame(
        [("assets_export_p00_001.csv", k + 1, l) for k, l in enumerate(ASSET_LINES)],
        "file_name string, line_no long, line string"))).orderBy("record_no").collect()
    assert [(r.row_label, r.asset_id, r.title, r.writers, r.asset_type) for r in rows] == [
        ("0", "A1", "Title: with colon", "W", "ART_TRACK"),
        (" 1 ", "A2", "T", None, "MUSIC_VIDEO"),
        ("2", "A3", 'x"y', "", "WEB"),
    ]
    assert len(got) == 3


def test_na_tokens_and_first_columns(spark):
    df = spark.createDataFrame([("catalog_x_p00_001.csv", k + 1, l) for k, l in enumerate(CATALOG_LINES)],
                               "file_name string, line_no long, line string")
    recs = files.parsed_records(df)
    na = {r.record_no: r for r in files.null_tokens(files.catalog_rows(recs), ["song_id", "iswc", "title", "composer"]).collect()}
    assert na[3].iswc is None and na[3].title is None
    # "Null" is not one of the exact tokens, so it stays text
    assert na[4].iswc is None and na[4].title == "Null" and na[4].composer is None
    first = files.first_column_key(recs).filter("record_no = 1").orderBy("position").collect()
    assert [(r.position, r.header, r.value) for r in first] == [
        (1, "Song ID", "0012"), (2, "ISWC", "T-1"), (3, "Title", "Blue, Moon"), (4, "COMPOSER", "ADA OKAFOR")]


def test_line_transitions():
    assert line_transition('a,"b', ",") == (1, 0)
    assert line_transition("plain", ",") == (0, 1)
    assert line_transition('x"', ",") == (0, 0)


def test_whole_delivery_matches_sequential_reader(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet")
    got = {(r.file_name, r.record_no): (r.fields, r.bad) for r in files.parsed_records(lines).collect()}
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    n = 0
    for name, ls in by_file.items():
        delim = "," if name.startswith("catalog_") else ":"
        text = "\n".join(l[:-1] if l.endswith("\r") else l for _, l in sorted(ls))
        ref = sequential_records(text, delim)
        header = ref[0][1]
        for k, (_, fields, broken) in enumerate(ref[1:], 1):
            assert got[(name, k)] == (fields, broken or len(fields) != len(header))
            n += 1
    assert n == len(got)


def test_validation_report(spark, sf001, workdir):
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet")
    rep = files.delivered_file_validation(lines, workdir).collect()
    assert all(r.header_ok for r in rep)
    assert all(r.n_good + r.n_bad == r.n_records for r in rep)
    q = spark.read.parquet(f"{workdir}/quarantine")
    assert q.count() == sum(r.n_bad for r in rep)


def test_wrong_header_fails(spark, workdir):
    df = spark.createDataFrame([("catalog_bad_p00_001.csv", 1, "Id,Name"), ("catalog_bad_p00_001.csv", 2, "1,x")],
                               "file_name string, line_no long, line string")
    with pytest.raises(files.HeaderError):
        files.delivered_file_validation(df, workdir)


def test_prefix_aggregate_small_blocks(spark):
    import random

    rnd = random.Random(3)
    rows = [(g, i, rnd.randint(0, 5)) for g in ("a", "b") for i in range(1, 60)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    out = prefix_aggregate(df, ["g"], "o", {"s": (F.col("v"), "sum"), "m": (F.col("v"), "max")}, inclusive=False,
                           block_rows=7).collect()
    got = {(r.g, r.o): (r.s, r.m) for r in out}
    for g in ("a", "b"):
        vals = [v for gg, _, v in rows if gg == g]
        for i in range(1, 60):
            before = vals[: i - 1]
            assert got[(g, i)] == ((sum(before), max(before)) if before else (None, None))
