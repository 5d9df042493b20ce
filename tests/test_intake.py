"""Recognising delivered songs, against a comparison with every catalog song."""

from collections import Counter

import pytest

from catalink.functions.clean import credit_full, title_full
from catalink.plans import files, intake
from catalink.sources.tables import read_table
from helpers import levenshtein, rows_of, sorted_rows, token_set_score


def clean(rows, *keys):
    return [tuple(r) for r in rows.select(*keys, "song_id", "iswc", title_full("title"), credit_full("composer")).collect()]


def expected(delivered, known):
    rows, by_id, near = [], {k[0] for k in known}, {}
    for file_name, record_no, song_id, iswc, title, composer in delivered:
        song_id, iswc = ((v or "").strip(" ") or None for v in (song_id, iswc))
        codes = [k[0] for k in known if iswc and k[1] == iswc]
        if song_id is None or title is None:
            status, found = "incomplete", [None]
        elif song_id in by_id:
            status, found = "same_id", [song_id]
        elif codes:
            status, found = "same_code", codes
        else:
            if (title, composer) not in near:
                near[title, composer] = [k[0] for k in known if composer and k[2] and k[3] and abs(len(k[2]) - len(title)) <= 2
                                         and token_set_score(composer, k[3]) >= 85 and levenshtein(title, k[2]) <= 2]
            status, found = ("same_work", near[title, composer]) if near[title, composer] else ("new", [None])
        rows.append((file_name, record_no, song_id, title, composer, status, min(found)))
    return sorted_rows(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_give_the_statuses_of_a_full_comparison(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    delivered = clean(files.run_parse_catalog_files(spark, base), "file_name", "record_no")
    assert rows_of(intake.run_catalog_delivery_intake(spark, base)) == expected(delivered, clean(read_table(spark, base, "song_catalog")))


def test_each_status_and_its_tables(spark, workdir):
    # a delivery made up for this test; its last record lacks a field
    lines = ["Song ID,ISWC,Title,COMPOSER,Artist", " 007 ,,Night,Ada Okafor,", "8,T-1,Other,X,", "9, ,Nigth,OKAFOR ADA,", "10,,Night,,", "11,,Day,Ada Okafor,", ",,Night,Ada Okafor,", "12,T-1"]
    delivered = spark.createDataFrame([("catalog_1_a.csv", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    catalog = spark.createDataFrame([("007", None, "Night", "Ada Okafor"), ("1", "T-1", "A", None), ("2", "T-1", "B", None), ("5", "", "Night", "Ada Okafor"), ("5", "", "Night", "Ada Okafor")],
                                    "song_id string, iswc string, title string, composer string")
    got = {r.record_no: (r.status, r.known_song_id) for r in intake.catalog_intake(delivered, catalog, workdir).collect()}
    assert got == {1: ("same_id", "007"), 2: ("same_code", "1"), 3: ("same_work", "007"), 4: ("new", None), 5: ("new", None), 6: ("incomplete", None)}
    assert Counter(r.song_id for r in spark.read.parquet(f"{workdir}/new_songs").collect()) == Counter(["10", "11"])
    assert [r.raw_text for r in spark.read.parquet(f"{workdir}/quarantine").collect()] == ["12,T-1"]
