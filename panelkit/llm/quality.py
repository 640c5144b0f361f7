"""Quality scores from a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (length, word
lengths, shares of capitals, symbols, digits and repeated words and lines).
Each class of labelled texts is a normal distribution whose covariance is
shrunk towards the pooled one and its diagonal. The score compares the two log
densities: Mahalanobis distances computed with each class's inverted Cholesky
factor, kept with the model.

Statistics are computed once per document and stored (about 100 bytes a row);
class means and covariances come from sums over every labelled row. Texts that
are NULL or empty have the statistics of an empty text. Without labels of both
classes every score is the class rate (0.5 without any).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.store import per_batch, texts_of

FEATURES = ("characters", "word_length", "capitals", "symbols", "digits", "distinct_words", "top_word",
            "short_words", "lines", "repeated_lines", "other_letters")

# Byte classes: 1 capitals, 2 symbols, 3 digits, 4 white space, 5 bytes of non-ASCII characters, 0 small letters.
_KIND = np.array([5 if b > 127 else 4 if b < 33 else 1 if chr(b).isupper() else 3 if chr(b).isdigit()
                  else 0 if chr(b).isalpha() else 2 for b in range(256)], np.uint8)


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of FEATURES."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.zeros(6)
    for k in range(0, len(raw), 1 << 20):
        kinds += np.bincount(_KIND[raw[k:k + (1 << 20)]], minlength=6)
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n_words, visible = len(words) or 1, kinds.sum() - kinds[4] or 1
    root = lambda share: float(np.sqrt(share))  # spreads out small shares
    return [float(np.log1p(len(text))), float(np.log1p(visible / n_words)), root(kinds[1] / visible),
            root(kinds[2] / visible), root(kinds[3] / visible), len(counts) / n_words,
            root(max(counts.values(), default=0) / n_words), sum(n for w, n in counts.items() if len(w) < 4) / n_words,
            float(np.log1p(100 * len(lines) / n_words)), root(1 - len(set(lines)) / len(lines)), root(kinds[5] / visible)]


@dataclass
class QualityModel:
    """Per class (0, 1): mean, inverted Cholesky factor of the covariance, and constant of the log density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -500, 500)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row of `docs` (doc_id, text)."""
    def vectors(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"),
                "statistics": [statistics(t) for t in texts_of(batch.column("text"))]}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_batch(vectors), f"doc_id {kind}, statistics array<double>")


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and class: the sums of products of (1, statistics), one row per pair of entries."""
    size = len(FEATURES) + 1
    sums = np.zeros((2, size, size))
    for batch in batches:
        if batch.num_rows:
            x = np.array(batch.column("statistics").to_pylist())
            x, y = np.hstack([np.ones((len(x), 1)), x]), np.array(batch.column("label").to_pylist())
            for label in (0, 1):
                sums[label] += x[y == label].T @ x[y == label]
    label, i, j = np.indices(sums.shape).reshape(3, -1)
    yield pa.RecordBatch.from_pydict({"label": label, "i": i, "j": j, "total": sums.ravel()})


def fit_quality(stats: DataFrame, labels: DataFrame, shrinkage: float = 0.05, ridge: float = 1e-4) -> QualityModel:
    """Fit on the rows of `stats` that `labels` (doc_id, quality 0 or 1) covers, all of them.

    `shrinkage` moves each class covariance towards the pooled one; `ridge` adds
    a share of the pooled variances to the diagonal, so that a constant
    statistic does no harm.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    rows = stats.join(known, "doc_id").select("statistics", "label") \
        .mapInArrow(_moments, "label long, i long, j long, total double") \
        .groupBy("label", "i", "j").agg(F.sum("total").alias("total")).collect()
    size = len(FEATURES)
    sums = np.zeros((2, size + 1, size + 1))
    for label, i, j, total in rows:
        sums[label, i, j] = total
    n = sums[:, 0, 0]
    if n.min() < 2:
        rate = (n[1] + 0.5) / (n.sum() + 1)
        return QualityModel(np.zeros((2, size)), np.zeros((2, size, size)), np.log([1 - rate, rate]))
    means = sums[:, 0, 1:] / n[:, None]
    spread = sums[:, 1:, 1:] - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = spread.sum(axis=0) / n.sum()
    floor = ridge * np.diag(np.diag(pooled) + 1e-6)
    factors, constants = [], []
    for k in (0, 1):
        cov = (1 - shrinkage) * spread[k] / n[k] + shrinkage * pooled + floor
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(constants))


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, quality_score) of every row of `stats`; higher means better."""
    def scored(batch: pa.RecordBatch) -> dict:
        x = np.array(batch.column("statistics").to_pylist()).reshape(-1, len(FEATURES))
        return {"doc_id": batch.column("doc_id"), "quality_score": model.score(x)}
    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.mapInArrow(per_batch(scored, 10_000), f"doc_id {kind}, quality_score double")
