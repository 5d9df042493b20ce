"""Operators over documents, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from catalink.llm import bottom_k, chosen_path, jobs, line_quality, ngram_trie, packed_ids, personal_data, string_tiling
from catalink.llm.next_documents import apply_with_next
from catalink.llm.site_spread import remove_spread_lines
from catalink.llm.suffix_repeats import repeated_passages
from catalink.llm.token_ids import WordEncoder, encode_documents
from catalink.llm.window_packing import pack_documents

SCHEMA = "doc_id long, text string, source string, score string, part int"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdefgiklmnoprstu") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows and columns whose names clash with results."""
    long = prose(1, 6000)
    texts = [None, "", " \n\t ", "one two", "one two", prose(2, 90), prose(2, 90) + " end", long, long, "x" * 50_000, "é—日本   ß\n\n a  b", *(prose(k, 60) for k in range(20, 40))]
    rows = [(k if k else None, t, f"s{k % 7}", "kept", k) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name):
    with open(jobs.tokenizer_file(name), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    r = random.Random(3)
    texts = ["".join(r.choice("aZ é'’,.!1 \n\t —ß日́#$\x1c") for _ in range(40)) for _ in range(800)] + ["", " ", "<|endoftext|> it's"]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [list(e.ids) for e in whole] == [x.tolist() for x in encoder.encode(pa.array(texts))]


def test_packed_pieces_hold_every_id_once(docs, nothing):
    tokens = encode_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)
    pieces = pack_documents(tokens, window=256, open_windows=4).collect()
    want = sorted(bytes(r.ids) for r in tokens.collect())
    by_sequence, by_doc = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_doc.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    once = {k: b"".join(x for _, x in sorted(v)) for k, v in by_doc.items() if k[0] != 5}  # 5 is there twice, cut in two ways
    assert sorted(once.values()) == sorted(bytes(r.ids) for r in tokens.where("doc_id IS DISTINCT FROM 5").collect())
    assert sum(p.length for p in pieces) == sum(len(w) for w in want) // 4
    assert pack_documents(encode_documents(nothing, jobs.tokenizer_file("word_bpe_49k.json"), 1)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 5003, dtype=np.uint64).astype(np.uint32)
    packed = packed_ids.pack_bits(values, bits)
    assert len(packed) == -(-len(values) // 8) * bits
    assert (packed_ids.unpack_bits(packed, bits, len(values)) == values).all()
    shard = packed_ids.Shard(packed_ids.write_shard([4, None, 9], [values[:3000], values[:0], values[3000:]], bits))
    assert (shard.document(2) == values[3000:]).all() and len(shard.document(1)) == 0
    assert (shard.slice(1020, 2100) == values[1020:2100]).all()


def test_token_files_round_trip(spark, docs, nothing, workdir):
    tokens = encode_documents(docs.where("doc_id IS NOT NULL").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id"), jobs.tokenizer_file("byte_bpe_50k.json"), 0)
    packed_ids.write_packed_ids(tokens, workdir, 50257)
    back = sorted((r.start, r.doc_id, bytes(r.ids)) for r in packed_ids.read_packed_ids(spark, workdir).collect())
    assert [(d, i) for _, d, i in back] == sorted((r.doc_id, bytes(r.ids)) for r in tokens.collect())
    assert [s for s, *_ in back] == np.cumsum([0, *(len(i) // 4 for *_, i in back)])[:-1].tolist()
    packed_ids.write_packed_ids(encode_documents(nothing, jobs.tokenizer_file("byte_bpe_50k.json"), 0), workdir + "-none", 50257)
    assert packed_ids.read_packed_ids(spark, workdir + "-none").count() == 0


def test_elias_fano_gives_back_its_values():
    values = np.sort(np.random.default_rng(1).integers(0, 90_000, 4000))
    assert (ngram_trie.EliasFano(values)[np.arange(4000)] == values).all()


def trigram_scores(rows: list, discounts=(0, 0.8, 1.5, 2.0)) -> list:
    """``(tokens, known, training tokens, base, score)`` of ``(text, training)`` rows, by dictionaries of all trigrams."""
    texts = [[*(text or "").encode().lower().split(), None] for text, _ in rows]
    grams = lambda own: zip(["", "", *own], ["", *own], own)
    one, two, three, follow_one, follow_two = Counter(), Counter(), Counter(), defaultdict(dict), defaultdict(dict)
    for own, (_, training) in zip(texts, rows, strict=True):
        if training:
            one.update(own)
            three.update(grams(own))
            two.update(zip(["", *own], own))
    for (a, b), n in two.items():
        follow_one[a][b] = n
    for (a, b, c), n in three.items():
        follow_two[a, b][c] = n

    def chance(seen: dict, word, lower: float) -> float:
        lost = sum(discounts[min(n, 3)] for n in seen.values())
        n = seen.get(word, 0)
        return (n - discounts[min(n, 3)] + lost * lower) / sum(seen.values()) if seen else lower

    out, total = [], sum(one.values())
    for own in texts:
        base = score = 0
        for a, b, c in grams(own):
            p = (one[c] + 1) / (total + len(one) + 1)
            base += np.log10(p)
            score += np.log10(p if b == "" else chance(follow_two[a, b], c, chance(follow_one[b], c, p)))
        out.append((len(own), sum(w in one for w in own), total, base, score))
    return out


def test_language_model_equals_counting_all_trigrams(spark, docs, nothing, monkeypatch):
    r = random.Random(9)
    common = ["The", "of", *prose(3, 60).split()]
    texts = [" ".join(r.choices(common, range(len(common), 0, -1), k=r.randint(0, 80))) for _ in range(300)]
    rows = [(x.doc_id, x.text, x.part % 3 != 0) for x in docs.collect()] + [(100 + k, t, k % 4 != 0) for k, t in enumerate(texts)] + [(None, texts[0], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    want = sorted((str(d), bool(t), *x) for (d, _, t), x in zip(rows, trigram_scores([x[1:] for x in rows]), strict=True))
    scores = []
    for most in (ngram_trie.CLASS_TOKENS, 400, 60):  # with 400 the most frequent words are dealt into classes, with 60 also pairs
        monkeypatch.setattr(ngram_trie, "CLASS_TOKENS", most)
        got = sorted((str(x.doc_id), *tuple(x)[1:]) for x in ngram_trie.score_texts(table).collect())
        assert len(got) == len(want)
        for g, w in zip(got, want, strict=True):
            assert g[:5] == w[:5] and g[5] == pytest.approx(w[5], rel=1e-5)
            assert abs(g[6] - w[6]) <= 0.15 * (2 + w[2])  # chances are rounded in steps of 1/16
        scores = scores or [g[6] for g in got]
        assert [g[6] for g in got] == pytest.approx(scores, rel=1e-5, abs=1e-5)
        held_out = [(g[5], g[6]) for g in got if not g[1]]
        assert sum(s for _, s in held_out) > sum(b for b, _ in held_out)
    assert ngram_trie.score_texts(nothing.selectExpr("doc_id", "text", "true AS training")).count() == 0
    assert {x.score for x in ngram_trie.score_texts(docs.selectExpr("doc_id", "text", "false AS training")).collect()} == {0}


def test_leaks_found_also_in_shuffled_order(spark, nothing):
    item = [prose(k, 12) for k in range(50, 54)]
    texts = {1: " ".join(item), 2: prose(60, 40) + " " + ". ".join(reversed(item)).upper(), 3: item[0] + " " + prose(61, 99), 4: None, 5: prose(62, 900)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in string_tiling.find_leaks(docs, items).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in string_tiling.drop_leaking(docs, items).collect()} == {3, 4, 5}
    assert string_tiling.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_items_that_repeat_themselves(spark):
    drill = " ".join([prose(63, 6)] * 10)
    docs = spark.createDataFrame([(1, f"{prose(64, 50)} {drill}"), (2, f"{prose(65, 50)} {prose(63, 6)}")], "doc_id long, text string")
    found = string_tiling.find_leaks(docs, spark.createDataFrame([(7, drill)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.covered_words) for r in found] == [(1, 7, 60)]


def test_boilerplate_goes_and_copies_stay(spark, docs, nothing):
    copy = "\n".join(prose(k, 9) for k in range(5))
    rows = [(k, f"{prose(100 + k, 8)}\nAll rights  reserved\n{prose(200 + k, 8)}", f"s{k % 9}") for k in range(18)]
    rows += [(50 + k, copy, f"s{k % 9}") for k in range(18)] + [(99, None, None), (98, "", "s1")]
    got = {r.doc_id: r for r in remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows) and got[99].text is None and got[98].text == ""
    for k in range(18):
        assert got[k].text == f"{prose(100 + k, 8)}\n{prose(200 + k, 8)}" and got[k].removed_lines == 1
        assert got[50 + k].text == copy and got[50 + k].removed_lines == 0
    assert remove_spread_lines(docs).count() == docs.count()
    assert remove_spread_lines(nothing).count() == 0


def test_boilerplate_of_several_lines_and_beside_many_copies(spark):
    footer, notice = "Home | News | Contact\nTerms of use\nAll rights reserved", "Read more below"
    copied = prose(1, 300).split()
    rows = [(k, f"{prose(100 + k, 40)}\n{footer}", f"s{k % 9}") for k in range(18)]
    rows += [(100 + k, f"{prose(200 + k, 40)}\n{notice}\n{prose(300 + k, 40)}", f"s{k % 9}") for k in range(18)]
    near = ["\n".join(" ".join([*copied[a : a + 60], prose(1000 + k, 1)] if a == k % 5 * 60 else copied[a : a + 60]) for a in range(0, 300, 60)) for k in range(200)]
    rows += [(1000 + k, f"{t}\n{notice}", f"s{k % 9}") for k, t in enumerate(near)]
    got = {r.doc_id: r.text for r in remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[k] == prose(100 + k, 40) for k in range(18))
    assert all(got[100 + k] == f"{prose(200 + k, 40)}\n{prose(300 + k, 40)}" for k in range(18))
    assert all(got[1000 + k] == t for k, t in enumerate(near))


def test_sketches_estimate_and_merge():
    a, b = prose(70, 3000), prose(71, 3000)
    one, two, both = bottom_k.sketch_texts(pa.array([a, b, a + " " + b]))
    assert bottom_k.resemblance(one, both) == pytest.approx(0.5, abs=0.1)
    assert bottom_k.containment(one, both) == pytest.approx(1, abs=0.15)
    assert bottom_k.distinct_shingles(both) == pytest.approx(6000, rel=0.2)
    assert bottom_k.resemblance(bottom_k.merge(one, two), both) > 0.97
    assert (bottom_k.from_string(bottom_k.to_string(one)) == one).all()
    none, none_too = bottom_k.sketch_texts(pa.array([None, " "]))
    assert bottom_k.resemblance(none, none_too) == 1 and bottom_k.resemblance(none, one) == 0


def test_next_document_over_group_edges(docs, nothing):
    def pair(rows, own):
        texts = rows["text"].to_pylist()
        return pa.table({"doc_id": rows["doc_id"].slice(0, own), "next": [*texts[1:], texts[0]][:own]})

    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    rows.sort(key=lambda r: (-(r[0] if r[0] is not None else -(2**63)), r[1]))
    want = [(d, n) for (d, _), (_, n) in zip(rows, [*rows[1:], rows[0]], strict=True)]
    got = apply_with_next(docs, pair, "doc_id long, next string").collect()
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.next)) for r in got)
    assert apply_with_next(nothing, pair, "doc_id long, next string").count() == 0


def test_repeated_passages_are_found_where_they_lie(spark, docs, nothing):
    shared, short = prose(80, 60), prose(81, 49)
    texts = [f"{prose(90 + k, 10 + 7 * k)} {shared} {prose(140 + k, 30)}" for k in range(30)] + [f"{prose(300 + k, 40)} {short} {prose(400 + k, 40)}" for k in range(5)]
    rows = [*enumerate(texts), (None, texts[0]), (77, None), (78, "")]
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: [(10 + 7 * k, 70 + 7 * k)] for k in range(30)}
    assert {r.doc_id for r in repeated_passages(docs).collect()} >= {5, 6, 7, 8}
    assert repeated_passages(nothing).count() == 0


def test_repeated_passages_that_end_in_a_common_notice(spark):
    notice = prose(600, 40)
    texts = [f"{prose(700 + k, 30)} {prose(2000 + k // 2, 20)} {notice} {prose(3000 + k, 50)}" for k in range(60)]
    texts += [f"{prose(5000 + k, 50)} {notice} {prose(6000 + k, 50)}" for k in range(300)]
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {k: [(30, 90)] for k in range(60)}


def test_similar_documents_equal_comparing_all(spark, docs, nothing, monkeypatch):
    base, r = prose(500, 150).split(), random.Random(5)
    near = []
    for _ in range(60):
        own = list(base)
        for _ in range(r.randint(0, 5)):
            own[r.randrange(len(own))] = prose(r.randrange(10**6), 1)
        near.append(" ".join(own))
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(1000 + k, t) for k, t in enumerate(near)]
    sets = [x for _, g, f in chosen_path._shingle_sets(pa.array([t for _, t in rows])) for x in (set(g[a:b].tolist()) for a, b in zip(f[:-1], f[1:], strict=True))]
    alike = lambda a, b: (rows[a][1] or "") == (rows[b][1] or "") or bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    links = [sum(alike(a, b) for b in range(len(rows)) if b != a) for a in range(len(rows))]
    monkeypatch.setattr(chosen_path, "BLOCK_TEXTS", 25)  # so that the near copies take several blocks
    got = chosen_path.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(d), n) for (d, _), n in zip(rows, links, strict=True)) == sorted((str(g.doc_id), g.links) for g in got)
    linked = [g for g in got if g.doc_id and g.doc_id >= 1000 and g.links]
    assert {g.class_id for g in linked} == {min(g.doc_id for g in linked)}
    assert chosen_path.similar_documents(nothing).count() == 0


def test_one_of_similar_stays_also_under_repeated_ids(spark):
    a, b = prose(800, 80), prose(801, 80)
    rows = [(1, a), (1, b), (1, b), (2, a), (2, prose(802, 80)), (3, b + " end"), (None, a)]
    kept = chosen_path.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", a), ("1", b), ("2", prose(802, 80)), ("None", a)])


def test_quality_of_held_out_documents(spark, docs, nothing):
    def junk(k):
        return "\n".join(" ".join(w + "###" for w in prose(k * 9 + i, 12).split()) for i in range(4))

    rows = [(k, junk(k) if k % 3 == 0 else "\n".join(prose(k * 9 + i, 12) for i in range(4)), int(k % 3 > 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.train(table.where("doc_id < 300").select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = line_quality.add_quality(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 0.97 * len(scored)
    odd = line_quality.add_quality(docs, model)
    assert odd.count() == docs.count() and odd.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert line_quality.train(nothing, table.select("doc_id", "quality")) is None


def test_personal_data_spans(spark, docs, nothing):
    # addresses, numbers and keys below are invented
    texts = {
        1: "日本 mail ann.b@mail.example.com, or x@y.z_w@q.r. Call +1 (499) 555-6503!",
        2: "card 4111 1111 1111 1111 and 4111 1111 1111 1112; host 10.0.0.256 10.0.0.7.9.8.7.6",
        3: 'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde" phone 212-555-0187',
        4: None,
        5: "1 " * 40_000 + "a" * 40_000,
    }
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    spans = {k: [(s.split(":")[0], (texts[k] or "")[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in r.base.split(",") if s] for k, r in got.items()}
    assert spans[1] == [("email", "ann.b@mail.example.com"), ("email", "x@y.z"), ("email", "_w@q.r."[:-1]), ("phone", "+1 (499) 555-6503")]
    assert spans[2] == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.7"), ("ip", "9.8.7.6")]
    assert spans[3] == spans[4] == spans[5] == []
    assert "secret:9:49" in got[3].spans
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def base_spans(text: str) -> str:
    """Strict matches by Python's patterns, as ``kind:start:stop``."""
    digits = lambda v: re.sub("[^0-9]", "", v)

    def luhn(v: str) -> bool:
        twice = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits(v)))]
        return 14 <= len(twice) <= 19 and sum(x - 9 * (x > 9) for x in twice) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = [(m.start(), k, name, m.end()) for k, (name, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))


def test_base_spans_equal_plain_patterns(spark, sf0001):
    many = ", ".join(f"a{k}@b.com 10.0.{k % 300}.1 212-555-{k % 10000:04}" for k in range(30_000))  # made up; takes minutes if each match looks at all others
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame([(-1, many)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = personal_data.find_personal_data(docs).collect()
    assert {r.doc_id: r.base for r in got} == {d: base_spans(t) for d, t in texts.items()}
    for r in got:
        kinds = Counter(s.split(":")[0] for s in r.spans.split(",") if s)
        assert r.counts.asDict() == {k: kinds[k] for k in personal_data.KINDS} and set(r.base.split(",")) <= set(r.spans.split(",")) | {""}


def test_jobs_on_given_tables(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    order = sorted(docs, reverse=True)
    after = dict(zip(order, [*order[1:], order[0]], strict=True))
    for r in jobs.run_document_fingerprints(spark, sf0001).collect():
        text, n = docs[r.doc_id], len(docs[r.doc_id]) // 3
        edited = text[: len(text) - n] + docs[after[r.doc_id]][:n]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    scored = jobs.run_language_model_scores(spark, sf0001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in scored)
    assert os.environ["TOKENIZER_DIR"] and jobs.run_packed_sequences(spark, sf0001).select("doc_id").distinct().count() == len(docs)
