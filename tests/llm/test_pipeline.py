"""All stages of the document pipeline on a small table with odd rows."""

import os

import pytest

import corpus_pipeline
from targetwise.llm import batches

# Columns whose names the operators use themselves.
CLASHING = ("lang_pred", "score", "place", "target", "size", "row", "fp", "digest", "ids")
ENGLISH = "the river runs past the old mill and the children watch the water every evening in summer "
GERMAN = "der Fluss fließt an der alten Mühle vorbei und die Kinder sehen jeden Abend dem Wasser zu "


def documents():
    """Invented texts: copies, near copies, nulls, repeated and missing ids, and one long text."""
    texts = [None, "", " \n", "12 34 ..", *[f"{(ENGLISH, GERMAN)[i % 2]} number {'abcdefgh'[i % 8] * (i % 5 + 1)} " * (1 + i % 7) for i in range(40)]]
    texts += [ENGLISH * 3, (ENGLISH * 3).upper(), ENGLISH * 3, GERMAN * 500]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, ENGLISH + "no id", "en", "a", 1)]


@pytest.mark.parametrize("columns", [(), CLASHING])
def test_every_stage(spark, scratch, columns):
    schema = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {c} string" for c in columns)
    rows = [(*r, *columns) for r in documents()]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/0")
    docs, kept = spark.read.parquet(f"{scratch}/0"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        found = stage(spark, docs, scratch)
        found.write.parquet(f"{scratch}/{i}")
        found = spark.read.parquet(f"{scratch}/{i}")
        if i < len(corpus_pipeline.STAGES):
            assert found.columns == docs.columns
            assert all(tuple(r[c] for c in columns) == columns for r in found.collect())
            kept.append([r["text"] for r in found.collect()])
        docs = found
    languages, distinct, contents, mixed = kept
    assert None not in languages and "12 34 .." not in languages and len(languages) == len(rows) - 4
    assert sorted({t.lower() for t in languages}) == sorted(t.lower() for t in distinct)
    assert set(contents) <= set(distinct) and set(mixed) <= set(contents) and GERMAN * 500 in mixed
    assert {r["doc_id"] for r in docs.collect()} and docs.agg({"offset": "min"}).first()[0] == 0


def test_no_documents(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_a_worker_keeps_one_table():
    made = []
    make = lambda *of: made.append(of) or list(of)
    other = lambda: "other"
    assert batches.kept(make, 1) is batches.kept(make, 1) and batches.kept(make, 2) == [2]
    assert batches.kept(other) == "other" and batches.kept(make, 2) == [2]
    assert made == [(1,), (2,), (2,)]
