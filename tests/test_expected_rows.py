"""Rows of derived reports, recomputed in plain Python from the rows they build on."""

import glob
from collections import defaultdict

import pytest

from catalink.operators.prepare import clean_side, usable_rows
from catalink.plans import clusters, files, fuzzy, linkage, preparation
from catalink.sources.tables import read_catalog
from helpers import levenshtein, rows_of, sorted_rows, token_set_score


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def fuzzy_rows(spark, base):
    return fuzzy.run_match_fuzzy_title(spark, base).collect()


@pytest.fixture(scope="module")
def scored_rows(spark, base):
    return linkage.run_match_scored(spark, base).collect()


def test_fuzzy_summary_counts_every_class(spark, base, fuzzy_rows):
    expected = []
    for distance in (0, 1, 2):
        for close in (False, True):
            rows = [r for r in fuzzy_rows if r.title_distance == distance and (r.name_distance <= 15) == close]
            expected.append((distance, close, len(rows), len({r.song_id for r in rows}), len({r.asset_id for r in rows})))
    assert rows_of(fuzzy.run_fuzzy_title_summary(spark, base)) == sorted_rows(expected)


def test_fuzzy_pairs_scored_by_tokens(spark, base, fuzzy_rows):
    expected = [
        (r.song_id, r.asset_id, r.title, r.asset_title, r.composer, r.writers, r.title_distance, score)
        for r in fuzzy_rows
        if (score := token_set_score(r.composer, r.writers)) >= 85
    ]
    assert rows_of(fuzzy.run_fuzzy_title_token_score(spark, base)) == sorted_rows(expected)


def test_pairs_that_only_the_fuzzy_join_finds(spark, base, fuzzy_rows, scored_rows):
    exact = {(r.song_id, r.asset_id) for r in scored_rows}
    expected = [tuple(r) for r in fuzzy_rows
                if r.title_distance > 0 and r.name_distance <= 15 and (r.song_id, r.asset_id) not in exact]
    assert rows_of(fuzzy.run_fuzzy_only_matches(spark, base)) == sorted_rows(expected)


def test_profiles_disagree_on_the_symmetric_difference(spark, base, fuzzy_rows, scored_rows):
    light = {(r.song_id, r.asset_id) for r in scored_rows if r.score is not None and r.score >= 85}
    full = {(r.song_id, r.asset_id) for r in fuzzy_rows
            if r.title_distance == 0 and token_set_score(r.composer, r.writers) >= 85}
    expected = [(*p, "light") for p in light - full] + [(*p, "full") for p in full - light]
    assert rows_of(fuzzy.run_profile_disagreement(spark, base)) == sorted_rows(expected)


def test_credit_edit_distance(spark, base, scored_rows):
    expected = [(r.song_id, r.asset_id, r.composer, r.writers, r.score, levenshtein(r.composer, r.writers))
                for r in scored_rows if r.composer is not None and r.writers is not None]
    assert rows_of(linkage.run_credit_edit_distance(spark, base)) == sorted_rows(expected)


def test_clusters_and_their_sizes(spark, base, scored_rows):
    near = defaultdict(set)
    for r in scored_rows:
        if r.score is not None and r.score >= 85:
            near["song", r.song_id].add(("asset", r.asset_id))
            near["asset", r.asset_id].add(("song", r.song_id))
    expected, seen = [], set()
    for first in near:
        if first in seen:
            continue
        group, todo = {first}, [first]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        songs = [i for kind, i in group if kind == "song"]
        expected += [(*node, min(songs), len(songs), len(group) - len(songs)) for node in group]
    assert rows_of(clusters.run_match_clusters(spark, base)) == sorted_rows(expected)


def test_any_survivor_belongs_to_its_group(spark, base):
    rows = preparation.run_dedup_any_survivor(spark, base).collect()
    songs = usable_rows(clean_side(read_catalog(spark, base), "song_id", "title", "composer", "full"), "song_id", "title", "composer", "full")
    ids = defaultdict(set)
    for r in songs.collect():
        ids[r.title, r.composer].add(r.song_id)
    assert {(r.title, r.composer): r.n_ids for r in rows} == {k: len(v) for k, v in ids.items()}
    assert len(rows) == len(ids) and all(r.song_id in ids[r.title, r.composer] for r in rows)


def test_delivered_files_link_like_their_rows(spark, base):
    lines = spark.read.parquet(f"{base}/file_lines.parquet")
    records = files.parsed_records(lines)
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "_transitions(" not in plan  # lines were examined before, once
    expected = linkage.with_outcome(linkage.match_scored(files.catalog_rows(records), files.asset_rows(records)))
    assert rows_of(files.run_linkage_from_delivered_files(spark, base)) == rows_of(expected)


def test_unknown_file_name_stops_the_run(spark, workdir):
    # made-up delivery: the name says neither catalog nor asset export
    lines = spark.createDataFrame([("notes.csv", 1, "Song ID,ISWC,Title,COMPOSER,Artist"), ("notes.csv", 2, "1,,A,B,C")],
                                  "file_name string, line_no long, line string")
    with pytest.raises(files.HeaderError, match="notes.csv"):
        files.linkage_from_delivered_files(lines, workdir)
