"""Pipeline stages on small made-up documents with odd rows and column names that also occur inside the stages."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, doc string, n int, toxicity double"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), f"k{k}", "d", k, 2.0) for k, (i, t) in enumerate(texts)], COLUMNS)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    prose = [" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(30)]
    texts = [(i, t) for i, t in enumerate(prose)] + [(100, prose[0]), (101, prose[0]), (7, prose[7]), (5, "another text with a repeated id")]
    texts += [(None, "no id here at all"), (None, "nor here, but other words"), (200, None), (201, "")]
    docs = documents(spark, texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["text"] or "" for r in rows) == sorted({t or "" for _, t in texts})
    assert all((r["doc_id"], r["text"]) == texts[r["n"]] and r["key"] == f"k{r['n']}" for r in rows)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").collect() == []


def test_toxic_documents_go_and_columns_stay(spark, tmp_path):
    rng = random.Random(2)
    texts = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(60)) + (" blorgface" * 3 if i % 4 == 0 else "")) for i in range(200)]
    docs = documents(spark, texts + [(500, None), (501, "")])
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _ in texts if i % 4] + [500, 501]
