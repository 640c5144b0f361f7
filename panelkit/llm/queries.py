"""The corpus operators applied to the tables of a base folder.

Each function takes (spark, base_dir), reads whole tables and returns a
DataFrame with one compact row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (collocations, decontamination, infilling, jaccard, licenses, main_text, minhash, packing, quality, repeats,
                          secret_scan, simhash, toxicity)
from panelkit.llm.store import crc_bucket, stored
from panelkit.sources.tables import read_table


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; `held_out` marks the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(crc_bucket("doc_id", 5) != 0)
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), model)
    return scored.select("doc_id", F.coalesce(crc_bucket("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; `held_out` marks the rest."""
    stats = stored(quality.document_statistics(read_table(spark, base_dir, "documents")), "statistics")
    labels = read_table(spark, base_dir, "labels").where(crc_bucket("doc_id", 3) != 1)
    scored = quality.score_quality(stats, quality.fit_quality(stats, labels))
    return scored.select("doc_id", F.coalesce(crc_bucket("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with weights learned from the pages that mark their content."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, main_text.content_weights(pages), "text")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scanned = licenses.scan_licenses(docs, licenses.word_ranks(docs))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))


def document_secrets(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts, a digest of the known patterns' spans, and all spans."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scanned = secret_scan.scan_secrets(read_table(spark, base_dir, "documents"), ranks)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scanned.select("doc_id", count("assign"), count("access"), count("hex"),
                          F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                          joined(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def half_replaced(text: str, following: str) -> str:
    """`text` with its last half replaced by as much of the start of `following`."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """MinHash fingerprint of every document, how it likens to an edited copy and to the next document, and its near-duplicate group."""
    docs = read_table(spark, base_dir, "documents")
    prints = minhash.near_duplicate_groups(docs, prints=stored(minhash.fingerprints_with_edits(docs, half_replaced), "fingerprints"))
    return prints.select("doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
                         F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next", "component_id")


def infilled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, its cuts, and digests of the output and of the text rebuilt from it."""
    made = infilling.fill_in_middle(read_table(spark, base_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases that belong together in each language of the documents, best first."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def document_jaccard_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle set size and group of every document, linked where four fifths of all shingles are shared."""
    return jaccard.similar_groups(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much text of 200 bytes or more repeats elsewhere, and a digest of what is left without it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = repeats.without_passages(repeats.repeated_passages(docs, 200)).select(
        "key", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    cut = cut.dropDuplicates(["key"])  # rows with equal id and text have one result
    whole = docs.select(repeats.text_key().alias("key"), "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("sha256"))
    return whole.join(cut, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
