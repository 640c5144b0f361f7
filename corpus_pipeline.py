"""From raw documents to packed training sequences.

Stages, each over everything the one before kept: toxic documents are removed,
one document of every near-duplicate group stays, documents that hold benchmark
items are removed, secrets are masked in the text, and the rest is packed into
sequences. A stage takes (spark, docs, sf_dir) and returns a table; its result is
written and read again before the next one starts. All but the last keep the
columns of `documents`.

Rows with NULL or empty text are clean; they pass the filters, and like any
other equal texts one of them stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm import decontamination, packing, secret_scan, simhash, toxicity
from panelkit.llm.store import stored
from panelkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = "_".join(["toxicity", *docs.columns])  # longer than any column's name
    return toxicity.score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    # ids may be missing or repeated; the text's hash tells such rows apart
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    groups = simhash.near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "doc.text"), shingle=3, max_distance=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    repeats = Window.partitionBy("key").orderBy("key")
    return keyed.join(kept, "key", "left_semi").withColumn("n", F.row_number().over(repeats)).where("n = 1").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with its secrets replaced by a mark and its length counted again."""
    masked = secret_scan.redact_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
