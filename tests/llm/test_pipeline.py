"""The stages of the pipeline on documents made up for this test."""

import random

import pytest

import corpus_pipeline
from catalink.llm.chosen_path import drop_similar
from catalink.llm.site_spread import remove_spread_lines

#: Names that the operators might use for columns of their own.
EXTRA = ["_text", "_lost", "_left", "_kept", "_key", "_quality", "quality", "removed_lines", "n_tokens"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdefgiklmnoprstu") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def item():
    return prose(999, 60)


@pytest.fixture(scope="module")
def docs(spark, item):
    """Clean texts 0-39, copies 40-43, junk 50-69, a benchmark item in 80, odd texts 90-92."""
    texts = {k: f"{prose(k, 60)}\nAll rights reserved\n{prose(100 + k, 60)}" for k in range(40)}
    texts |= {40 + k: f"{texts[k]} end" for k in range(4)}
    texts |= {50 + k: "\n".join(" ".join(w + "###" for w in prose(500 + 9 * k + i, 12).split()) for i in range(4)) for k in range(20)}
    texts |= {80: f"{prose(700, 50)} {item} {prose(701, 50)}", 90: None, 91: "", 92: prose(702, 20_000)}
    rows = [(k, t, f"s{k % 9}", *[f"{c} {k}" for c in EXTRA]) for k, t in texts.items()]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *[f"{c} string" for c in EXTRA]])).cache()


@pytest.fixture(scope="module")
def base_dir(spark, docs, item):
    from catalink.sources.tables import fresh_dir

    path = fresh_dir(spark, "corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.where("doc_id < 70").selectExpr("doc_id", "int(doc_id < 50) AS quality", "0 AS toxic")
    labels.write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def extras(rows) -> dict:
    return {r.doc_id: [r[c] for c in EXTRA] for r in rows}


def test_each_stage_takes_out_what_it_should(spark, docs, base_dir):
    given, kept = extras(docs.collect()), {}
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, base_dir)
        assert table.columns == docs.columns
        table = table.cache()
        kept[name] = {r.doc_id: r.text for r in table.collect()}
        assert extras(table.collect()) == {k: given[k] for k in kept[name]}
    good, lines, single, clean = kept.values()
    assert set(range(44)) | {80} <= good.keys() and not good.keys() & set(range(50, 70))
    assert lines.keys() == good.keys() and not any("All rights" in (t or "") for t in lines.values())
    assert lines.keys() - single.keys() == {*range(40, 44), 91}  # an empty text is a copy of a null one
    assert single.keys() - clean.keys() == {80}
    assert corpus_pipeline.STAGES[-1][1](spark, table, base_dir).select("doc_id").distinct().count() == len(clean)


def test_columns_come_back_as_given(docs):
    given = extras(docs.collect())
    assert extras(remove_spread_lines(docs, removed_col="gone").collect()) == given
    kept = extras(drop_similar(docs).collect())
    assert kept == {k: given[k] for k in kept}
