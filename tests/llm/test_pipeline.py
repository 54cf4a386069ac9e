"""Each stage of the corpus pipeline on a small corpus.

Insults, benchmark questions and keys are invented for the test.
"""

import random

import pytest

import corpus_pipeline

RNG = random.Random(3)
WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ge", "ho", "ki") for b in ("lam", "nor", "pit", "rus", "tek", "vab", "wyx", "zam")]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
KEY = "q7Zt2LmX9vKc4RpW8sNd3HyB"


def prose(n=60):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture()
def tables(spark, scratch):
    question = prose(20)
    texts = {k: prose() + (" grobnik zulk grobnik" if k % 5 == 0 else "") for k in range(1, 400)}
    texts |= {500: texts[1], 501: texts[1] + " end", 502: f"{prose()} {question} {prose()}", 503: f"{prose()} {KEY} password=hunter2hunter2", 504: None, 505: ""}
    rows = [(k, t, "en", None, None if t is None else len(t)) for k, t in texts.items()] + [(506, texts[2] + " x", None, "s", 1)] + [(None, prose(), None, None, 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(1, 300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, texts


def test_stages_keep_what_they_should(spark, tables):
    root, texts = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").where("doc_id IS NOT NULL").collect())
    everything = set(ids(docs))

    toxic = {k for k in range(1, 400) if k % 5 == 0}
    assert ids(corpus_pipeline.drop_toxic(spark, docs, root)) == sorted(everything - toxic)
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, root)) == sorted(everything - {500, 501, 506})
    assert ids(corpus_pipeline.drop_benchmark_copies(spark, docs, root)) == sorted(everything - {502})
    clean = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, root).collect()}
    assert clean[503].text == texts[503].replace(KEY, "[entropy]").replace("password=hunter2hunter2", "[assign]") and clean[503].n_chars == len(clean[503].text)
    assert all(clean[k].text == t for k, t in texts.items() if k != 503)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == COLUMNS
        assert stage(spark, docs.limit(0), root).count() == 0

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(out) == everything - toxic - {500, 501, 502, 506} | {None}
    assert all(out[k].decoded == (clean[k].text or "") for k in out if k is not None)
