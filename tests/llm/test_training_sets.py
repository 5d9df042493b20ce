"""Rearranging, auditing and mixing documents, against plain Python on small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalink.llm import jobs, source_audit
from catalink.llm.fill_middle import ExceptionIndex, fill_in_middle, restored_text
from catalink.llm.source_audit import source_divergence
from catalink.llm.source_mix import mix_sources, plain_share, source_targets, word_count

ODD_TEXTS = [None, "", " ", "\n\t ", "a", " a", "a ", "é", " 日本  語　x 🙂 ", "plain <P> marker", "x" * 70_000, "é 🙂\x0b\x85 ß\x1c y", "<<P >S>", "one two  three\nfour "]


def random_texts(n: int) -> list:
    r = random.Random(4)
    return ODD_TEXTS + ["".join(r.choice("ab zé日🙂 \n\t<") for _ in range(r.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    """Repeated rows, null and repeated ids, and columns named like results."""
    rows = [(None if k % 17 == 16 else k, t, f"own {k}", k, "kept") for k, t in enumerate(random_texts(300))]
    return spark.createDataFrame([*rows, rows[8], (8, "another text", "own", 0, None)], "doc_id long, text string, output string, n long, row string").repartition(3).cache()


def rearranged(doc_id, text, unit: str) -> tuple:
    pieces = list(text) if unit == "character" else re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(pieces) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (pieces[:a], pieces[a:b], pieces[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(pieces), "plain", None, None, text
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(pieces), form, len(p), len(m), out


@pytest.mark.parametrize("unit", ["word", "character"])
def test_middles_move_and_come_back(texts, unit):
    got = fill_in_middle(texts, unit=unit).withColumn("back", restored_text("output", "form")).collect()
    assert len(got) == texts.count() and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, r.text or "", unit)
        assert r.back == (r.text or "") and r.row in ("kept", None)
    assert fill_in_middle(texts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(texts, unit="line")


def test_positions_convert_between_bytes_and_characters():
    text = "aé日🙂b" * 5
    index = ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    in_bytes = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert (index.to_bytes(np.arange(len(text) + 1)) == in_bytes).all()
    assert (index.to_chars(in_bytes) == np.arange(len(text) + 1)).all()


def divergence(rows: list, min_documents: int, top: int) -> set:
    """The audit's rows by comparing every term of every two sources."""
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts, documents = {}, {}
    for lang, source, text in rows:
        found = [lower(w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(found)
        documents.setdefault(lang or "", Counter()).update(set(found))
    out = set()
    for lang, by_source in counts.items():
        terms = [t for t, n in documents[lang].items() if n >= min_documents]
        by_source = by_source | {None: sum(by_source.values(), Counter())}  # the language as a whole
        share = {}
        for source, n in by_source.items():
            total = sum(n[t] for t in terms) + len(terms)
            share[source] = {t: 1 + 10**9 * (n[t] + 1) // total for t in terms}
        f = lambda a, b, t: (share[a][t] - share[b][t]) ** 2 // share[b][t]
        for s in by_source.keys() - {None}:
            pairs = [(-sum(f(s, o, t) for t in terms), o) for o in by_source if o not in (s, None)]
            typical = [(-f(s, None, t), t) for t in terms if by_source[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", pairs), ("term", sorted(typical, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -v, k + 1) for k, (v, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())))}
    return out


@pytest.mark.parametrize("block_terms", [16_384, 16])
def test_divergence_equals_comparing_every_term(spark, monkeypatch, block_terms):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 100)
    r = random.Random(6)
    word = lambda k: "".join(r.choice("aBé日z") for _ in range(k))
    vocabulary = [word(r.randint(1, 4)) for _ in range(150)]
    rows = [(r.choice(["en", "en", "fr", None]), f"s{min(r.randint(0, 9), 5)}", " ".join(r.choices(vocabulary, k=r.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None, None), ("en", "silent", "12 34 ''"), ("xx", "alone", "word"), ("yy", "a", ""), ("yy", "b", None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], "lang string, source string, text string, rank int").repartition(4)
    got = [tuple(x) for x in source_divergence(docs, top_terms=20).collect()]
    assert len(got) == len(set(got)) and set(got) == divergence(rows, 3, 20)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    total = 8_999_999_999_999_999
    counts = np.array([0, 1, 10**15 - 1, total - 1])
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_targets_share_out_what_full_sources_give_up(spark):
    sources = [("a", 100, 5.0), ("b", 1000, 2.0), (None, 900, 1.0), ("none", 0, 5.0)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(sources, "source string, source_size long, weight double")).collect()}
    assert got == pytest.approx({"a": 300, "b": 1700 * 2 / 3, None: 1700 / 3, "none": 0})
    assert source_targets(spark.createDataFrame([("a", 0, 1.0)], "source string, source_size long, weight double")).first().target == 0


def test_mix_meets_targets_with_better_documents(spark):
    r = random.Random(8)
    rows = [(k, ["big", "b", "c", None][max(0, k % 12 - 8)], r.randint(0, 400), 1.0 if k % 2 else 0.1, "kept") for k in range(6000)]
    rows += [(None, "b", 50, None, "x"), (None, "b", 50, None, "x"), (7, "lost", 9, 1.0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double, _until string").repartition(5)
    weights = spark.createDataFrame([("big", 1), ("b", 3), ("c", 2), (None, 9), ("unseen", 4)], "source string, weight int")
    got = mix_sources(docs, weights).collect()
    assert len(got) == len(rows) - 1 and mix_sources(docs.limit(0), weights).count() == 0
    for source in ("big", "b", "c", None):
        own = [x for x in got if x.source == source]
        size, target = own[0].source_size, own[0].target
        assert size == sum(x.size for x in own) and {x.taken // x.size - target // size for x in own if x.size} <= {0, 1}
        assert abs(sum(x.taken for x in own) - target) <= 200
    uses = lambda good: np.mean([x.taken > 0 for x in got if x.source == "big" and x.size and (x.quality == 1) == good])
    assert uses(True) > 2 * uses(False)
    again = mix_sources(docs.repartition(2), weights).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_sizes_and_quality_of_texts(spark):
    rows = [(t, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for t in random_texts(50)]
    got = spark.createDataFrame(rows, "text string, want long").select("want", word_count("text").alias("n"), plain_share("text").alias("share")).collect()
    assert all(r.n == r.want and 0 <= r.share <= 1 for r in got)


def test_mix_of_given_documents(spark, sf0001):
    got = jobs.run_source_mix(spark, sf0001)
    assert got.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert got.where("taken > 3 * size").count() == 0
    total = got.agg(F.sum("size"), F.sum("taken")).first()
    assert total[1] == pytest.approx(total[0], rel=0.1)
