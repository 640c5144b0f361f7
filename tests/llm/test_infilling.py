"""Fill-in-the-middle texts against a regular expression on small made-up texts."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import infilling, queries

TEXTS = [None, "", " ", "a", "abc def", "abc def", "é", "ßé漢\U0001f600x", "no <P> here", "<S>", "a<", "<", "P>x<", "\x00\n\r",
         "é" * 50, "漢字 kana " * 400, "x" * 100_000, "\U0001f600" * 3000] + [f"Text {i}: naïve words, {i * i} — end.\n" * (i % 7) for i in range(300)]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_query_equals_regular_expression(spark, tmp_path):
    rows = [(i, t, "x", i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, form string, n long, output string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.infilled_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        *numbers, output = expected(i, text)
        assert got[i] == (*numbers, digest(output), digest(text or "")), i
    assert {row[1] for row in got.values()} == {"plain", "spm", "psm"}


def test_empty_table_and_missing_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.fill_in_middle(empty).collect() == []
    row, = infilling.fill_in_middle(spark.createDataFrame([(None, "some words")], "doc_id long, text string"), plain_share=0).collect()
    assert row["doc_id"] is None and row["form"] in ("psm", "spm")


@pytest.mark.parametrize("unit", ["word", "character"])
def test_every_text_is_restored(spark, unit):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    made = infilling.fill_in_middle(docs, seed=9, unit=unit, plain_share=0, spm_share=50)
    for r in made.withColumn("text", infilling.restored(F.col("output"), F.col("form"))).collect():
        assert r["text"] == (TEXTS[r["doc_id"]] or "")


def test_cuts_convert_both_ways():
    text = "aé漢\U0001f600bcé"
    index = infilling.Exceptions.of(np.frombuffer(text.encode(), np.uint8))
    cuts = np.arange(len(text) + 1)
    at = [len(text[:k].encode()) for k in cuts]
    assert index.bytes(cuts).tolist() == at
    assert index.characters(np.array(at)).tolist() == cuts.tolist()
