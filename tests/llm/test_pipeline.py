"""The corpus pipeline, stage by stage and as a whole. Texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string, score string"
WORDS = "stone river under light seven paper garden window often quiet carry yellow market listen number".split()


def prose(r, n):
    return [r.choice(WORDS) + r.choice(["", "s", "ed", "ing", "er"]) for _ in range(n)]


def row(doc, text):
    return doc, text, "en", "web", None if text is None else len(text), "clash", "clash"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(5)
    own = [prose(r, 150) for _ in range(60)]
    passage, asked = prose(r, 60), prose(r, 40)
    rows = [row(i, " ".join(words)) for i, words in enumerate(own)]
    rows += [row(100 + i, "### $$$ " * 30) for i in range(20)]
    rows += [row(200, " ".join(own[0])), row(201, " ".join([*own[1][:-1], "changed"]))]
    rows += [row(210, " ".join(prose(r, 80) + passage)), row(211, " ".join(passage + prose(r, 80)))]
    rows += [row(220, " ".join(prose(r, 50) + asked + prose(r, 50)))]
    rows += [row(230, None), row(231, ""), row(None, " ".join(prose(r, 90))), row(59, " ".join(own[59]))]
    # Without an id: a bad text, a copy and a leak.
    rows += [row(None, "### $$$ " * 31), row(None, " ".join(own[2])), row(None, " ".join(prose(r, 70) + asked))]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(15)] + [(None, 1, None), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(asked)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, nameless = [], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, folder))
        assert after.dtypes == docs.dtypes
        rows = after.collect()
        kept.append({r.doc_id: r for r in rows})
        nameless.append(sum(r.doc_id is None for r in rows))
        docs = after
    good, single, cut, clean = kept
    ordinary = set(range(60)) | {None, 210, 211}
    assert ordinary | {200, 201, 220} <= good.keys() and not good.keys() & set(range(100, 120))
    assert ordinary | {220} <= single.keys() and not single.keys() & {200, 201}
    assert single.keys() == cut.keys()
    assert len(cut[211].text.split()) == 80 and cut[211].n_chars == len(cut[211].text)
    assert cut[210].text == single[210].text
    assert {(r.n_words, r.score) for r in cut.values()} == {("clash", "clash")}
    assert cut.keys() - clean.keys() == {220}
    assert nameless == [3, 2, 2, 1]


def test_the_whole_pipeline_encodes_what_is_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert all(r.exact for r in rows)
    assert len(rows) == len({r.doc_id for r in rows})
    assert {r.doc_id for r in rows} >= set(range(60)) | {None, 210, 211}
    assert not {r.doc_id for r in rows} & {200, 201, 220, *range(100, 120)}


def test_stages_take_empty_tables_and_bare_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    bare = docs.select("text", "doc_id").where("doc_id in (210, 211)")
    assert corpus_pipeline.cut_repeated_passages(spark, bare, folder).columns == ["text", "doc_id"]
