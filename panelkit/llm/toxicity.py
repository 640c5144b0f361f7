"""Toxicity scores from a linear classifier over character n-grams.

Every distinct character n-gram of a text is a binary feature (hashed into a
fixed number of buckets). A feature's value is its naive Bayes log-count ratio,
the log of how much more often labelled toxic texts hold it than others, and a
logistic regression learns one weight per feature on top. Character n-grams
find insults inside longer words and in languages without word lists.

The model is fitted on a bounded sample of the labelled rows (`max_rows`);
scoring reads every whole text once, in blocks, without a shuffle.

Texts that are NULL or empty have no feature and get the score of the
intercept. Labels that are NULL are not learned from. Repeated document ids are
scored row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.store import per_batch, texts_of

SIZES = (4, 5, 6)
BUCKET_BITS = 20
BLOCK = 1 << 19
MULTIPLIER = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)


@dataclass
class ToxicityModel:
    """Weights of the selected n-gram buckets and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of about BLOCK characters at a time, with the start of each piece and its text's number.

    A text longer than a block is continued in the next one with an overlap, so no n-gram is lost.
    """
    pieces, owners, size = [], [], 0

    def block():
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < 33, np.uint32(32), codes)
        return codes, np.cumsum([0, *map(len, pieces)]), np.array(owners)

    for i, text in enumerate(texts):
        text = f" {text.lower()} "
        for k in range(0, len(text), BLOCK):
            piece = text[max(0, k - SIZES[-1] + 1):k + BLOCK]
            pieces.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= BLOCK:
                yield block()
                pieces, owners, size = [], [], 0
    if pieces:
        yield block()


def _ngrams(texts: list[str], wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct (text number, bucket) pairs, packed into one integer each; only `wanted` buckets if given."""
    found = []
    for codes, starts, owners in _blocks(texts):
        hashed = codes
        for n in range(2, SIZES[-1] + 1):
            hashed = hashed[:-1] * MULTIPLIER + codes[n - 1:]
            if n not in SIZES or not len(hashed):
                continue
            bucket = (hashed + np.uint32(n)) * SPREAD >> np.uint32(32 - BUCKET_BITS)
            at = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted.take(bucket))
            piece = np.searchsorted(starts, at, side="right") - 1
            inside = at + n <= starts[piece + 1]
            found.append(np.unique(owners[piece[inside]].astype(np.int64) << BUCKET_BITS | bucket[at[inside]]))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: how many toxic and other texts hold each bucket."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        labels = np.array(batch.column("label").to_pylist(), np.int64)
        for start in range(0, batch.num_rows, 200):
            pairs = _ngrams(texts_of(batch.column("text").slice(start, 200)))
            label, bucket = labels[start + (pairs >> BUCKET_BITS)], pairs & ((1 << BUCKET_BITS) - 1)
            for y in (0, 1):
                counts[y] += np.bincount(bucket[label == y], minlength=1 << BUCKET_BITS).astype(np.int32)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "other": counts[0][seen].astype(np.int64),
                                      "toxic": counts[1][seen].astype(np.int64)})


def _logistic(owner: np.ndarray, feature: np.ndarray, values: np.ndarray, labels: np.ndarray,
              penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression on a sparse binary matrix scaled by `values`, by Adam on the full batch."""
    weights, n = np.zeros(len(values) + 1), len(labels)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights[-1] = np.log(rate / (1 - rate))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scaled = weights[:-1] * values
        score = np.bincount(owner, scaled[feature], minlength=n) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        gradient = np.append(np.bincount(feature, error[owner], minlength=len(values)) * values / n
                             + penalty * weights[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1] * values, float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_features: int = 8_192,
                 min_texts: int = 3, penalty: float = 1e-4, steps: int = 250) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    `max_rows` bounds the labelled rows used, chosen by a hash of their id;
    `max_features` bounds the buckets kept, those whose rates differ most between
    the classes relative to their standard error. Both bound what reaches the driver.
    """
    sample = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # the sample is bounded by max_rows, so it is broadcast and the texts it picks are kept for the second pass
    picked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label") \
        .repartition(6).persist()
    try:
        totals = {r["label"]: r["count"] for r in picked.groupBy("label").count().collect()}
        other, toxic = totals.get(0, 0), totals.get(1, 0)
        if not other or not toxic:
            rate = (toxic + 0.5) / (toxic + other + 1)
            return ToxicityModel(np.empty(0, np.int32), np.empty(0), float(np.log(rate / (1 - rate))))
        counts = picked.mapInArrow(_class_counts, "bucket int, other long, toxic long") \
            .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        rate = (F.col("toxic") + F.col("other")) / F.lit(toxic + other)
        gap = F.col("toxic") / F.lit(toxic) - F.col("other") / F.lit(other)
        best = counts.where((F.col("toxic") + F.col("other") >= min_texts) & (rate < 1)) \
            .withColumn("z", F.abs(gap) / F.sqrt(rate * (1 - rate) * (1 / toxic + 1 / other))) \
            .where("z > 2.5").orderBy(F.desc("z"), "bucket").limit(max_features).toPandas()
        buckets = best["bucket"].to_numpy(np.int32)
        ratio = np.log((best["toxic"] + 1) / (toxic + 2)) - np.log((best["other"] + 1) / (other + 2))

        def selected(batch: pa.RecordBatch) -> dict:
            place = np.zeros(1 << BUCKET_BITS, np.int32)
            place[buckets] = np.arange(1, len(buckets) + 1)
            pairs = _ngrams(texts_of(batch.column("text")), place)
            ends = np.searchsorted(pairs >> BUCKET_BITS, np.arange(batch.num_rows + 1))
            features = place[pairs & ((1 << BUCKET_BITS) - 1)] - 1
            return {"label": batch.column("label"),
                    "features": [features[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]}

        rows = picked.mapInArrow(per_batch(selected), "label int, features binary").toPandas()
    finally:
        picked.unpersist()
    each = [np.frombuffer(x, np.int32) for x in rows["features"]]
    owner = np.repeat(np.arange(len(each)), [len(x) for x in each])
    weights, intercept = _logistic(owner, np.concatenate(each), ratio.to_numpy(), rows["label"].to_numpy(float),
                                   penalty, steps)
    return ToxicityModel(buckets, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that each row's whole text is toxic; all columns of `docs` are kept.

    The score column replaces one of the same name.
    """
    kept = [c for c in docs.columns if c != score]
    schema = docs.select(*kept, F.lit(0.0).alias(score)).schema

    def scored(batch: pa.RecordBatch) -> dict:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[model.buckets] = model.weights
        pairs = _ngrams(texts_of(batch.column(text)), weights)
        total = model.intercept + np.bincount(pairs >> BUCKET_BITS, weights[pairs & ((1 << BUCKET_BITS) - 1)],
                                              minlength=batch.num_rows)
        return {c: batch.column(c) for c in kept} | {score: 1 / (1 + np.exp(-np.clip(total, -500, 500)))}

    return docs.select(*kept).mapInArrow(per_batch(scored), schema)
