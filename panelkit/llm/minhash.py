"""Document fingerprints by MinHash, their likeness, and near-duplicate groups.

A fingerprint keeps, for each of PERMUTATIONS universal hash functions, the least
value over the text's word shingles, of which the low 16 bits are stored. The share of
equal places in two fingerprints estimates the Jaccard similarity of the shingle
sets (standard error below 0.045). Words are separated by white space and
compared in lower case; texts shorter than a shingle are one shingle.

Near-duplicates are found by bands of the fingerprint joined in Spark: texts with an
equal band meet in a cell, where their shingle sets are compared exactly. A crowded cell is
dealt into blocks, so no text leaves before it was compared and no task holds a whole crowd.

NULL and empty texts have no shingle; they share one fingerprint and one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.jaccard import groups_in_cells
from panelkit.llm.ngrams import frequent_filter, holds
from panelkit.llm.store import per_batch, stored, texts_of
from panelkit.operators.ordering import key_ranges

PERMUTATIONS = 128
BAND = 4
SHINGLE = 5
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Shingles hashed at a time; a longer text is continued in the next block.
BLOCK = 1 << 16


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_words = _WordHashes()


def shingle_hashes(text: str, size: int = SHINGLE) -> np.ndarray:
    """One 64-bit hash per shingle of `size` words, repeats included."""
    words = text.lower().split()
    hashed = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashed
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashed[k:k + n] * _PLACES[k]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    return total ^ total >> np.uint64(29)


def signatures(texts: list[str]) -> np.ndarray:
    """The fingerprints of `texts`, one row of PERMUTATIONS 16-bit values each."""
    return _least_values([shingle_hashes(text) for text in texts])


def _least_values(hashed: list[np.ndarray]) -> np.ndarray:
    """The fingerprints of texts given by the hashes of their shingles."""
    least = np.full((PERMUTATIONS, len(hashed)), 0xFFFFFFFF, np.uint32)
    parts, owners, size = [], [], 0

    def close() -> None:
        values = np.concatenate(parts)
        starts = np.cumsum([0, *map(len, parts[:-1])])
        for k in range(PERMUTATIONS):
            found = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
            if len(set(owners)) == len(owners):
                least[k, owners] = np.minimum(least[k, owners], found)
            else:
                np.minimum.at(least[k], owners, found)

    for i, hashes in enumerate(hashed):
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(0, len(hashes), BLOCK):
            parts.append(hashes[k:k + BLOCK])
            owners.append(i)
            size += len(parts[-1])
            if size >= BLOCK:
                close()
                parts, owners, size = [], [], 0
    if parts:
        close()
    return (least.T & np.uint32(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places of two arrays of fingerprints, row by row."""
    return (a == b).mean(axis=1)


def _digest(hashes: np.ndarray) -> tuple[bytes, int]:
    """A digest and the size of a text's shingle set."""
    distinct = np.unique(hashes)
    return xxhash.xxh3_128_digest(distinct.tobytes()), len(distinct)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, digest, n_shingles) of every row; `digest` names the text's shingle set."""
    def hashed(batch: pa.RecordBatch) -> dict:
        found = [shingle_hashes(text) for text in texts_of(batch.column("text"))]
        digests = [_digest(h) for h in found]
        return {"doc_id": batch.column("doc_id"), "fingerprint": [row.tobytes() for row in _least_values(found)],
                "digest": [d for d, _ in digests], "n_shingles": [n for _, n in digests]}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_batch(hashed, 500), f"doc_id {kind}, fingerprint binary, digest binary, n_shingles long")


def in_order_with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Partitions of (doc_id, text) in descending order of doc_id, each followed by the row that comes next.

    Adds `_range` (all rows of a range are neighbours in one partition) and `_next`
    (true on the added copy). After the last row of all comes the first. Only one
    row per range is copied; only the greatest id of each range reaches the driver.
    Rows without an id come last; rows with equal ids are ordered by their text.
    """
    spark = docs.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("_key"), "doc_id", "text")
    cut = keyed.withColumn("_range", key_ranges(keyed.select("_key"), ["_key"], ranges))
    tops = {r["_range"]: r["top"] for r in cut.groupBy("_range").agg(F.max("_key").alias("top")).collect()}
    order = sorted(tops, reverse=True)
    previous = {b: a for a, b in zip(order, order[1:] + order[:1])}
    targets = F.array(F.struct(F.col("_range"), F.lit(False).alias("_next")))
    if tops:
        lead = F.create_map(*[x for r in order for x in (F.lit(tops[r]).cast("long"), F.lit(previous[r]))])
        more = F.array(F.struct(lead[F.col("_key")].alias("_range"), F.lit(True).alias("_next")))
        targets = F.when(F.col("_key").isin(list(tops.values())), F.concat(targets, more)).otherwise(targets)
    return cut.select("_key", "doc_id", "text", F.explode(targets).alias("_to")).select("_key", "doc_id", "text", "_to.*") \
        .repartition(ranges, "_range").sortWithinPartitions("_range", "_next", F.desc("_key"), "text")


def fingerprints_with_edits(docs: DataFrame, edit) -> DataFrame:
    """Fingerprints of every text, of its edited text, and their likeness.

    `edit(text, next_text)` makes the edited text from a text and the one that follows
    in descending order of doc_id. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint (binary), near_edited and near_next, and the text's digest and n_shingles.
    """
    import hashlib

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        """`rows` hold (id, text, range, is copy) and one row more than is reported."""
        texts = [r[1] for r in rows]
        own = [i for i, (a, b) in enumerate(zip(rows, rows[1:])) if not a[3] and a[2] == b[2]]
        edited = [edit(texts[i], texts[i + 1]) for i in own]
        hashed = [shingle_hashes(t) for t in texts]
        plain, changed, sets = _least_values(hashed), signatures(edited), [_digest(hashed[i]) for i in own]
        here, after = plain[own], plain[[i + 1 for i in own]]
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([rows[i][0] for i in own], kind_arrow), "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([x.tobytes() for x in here], pa.binary()),
            "edited_fingerprint": pa.array([x.tobytes() for x in changed], pa.binary()),
            "near_edited": likeness(here, changed), "near_next": likeness(here, after),
            "digest": pa.array([d for d, _ in sets], pa.binary()), "n_shingles": pa.array([n for _, n in sets], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows += zip(part.column("doc_id").to_pylist(), texts_of(part.column("text")),
                            part.column("_range").to_pylist(), part.column("_next").to_pylist())
                yield finished(rows)
                rows = rows[-1:]

    kind = docs.schema["doc_id"].dataType.simpleString()
    kind_arrow = pa.int64() if kind == "bigint" else pa.int32()
    return in_order_with_next(docs).select("doc_id", "text", "_range", "_next").mapInArrow(
        run, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
             "near_edited double, near_next double, digest binary, n_shingles long")


def _buckets(fingerprints: pa.Array) -> np.ndarray:
    """The bucket of every band, one row per fingerprint."""
    words = np.frombuffer(b"".join(fingerprints.to_pylist()), "<u8").reshape(len(fingerprints), PERMUTATIONS // BAND)
    mixed = (words + np.arange(words.shape[1], dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(31)


def near_duplicate_groups(docs: DataFrame, percent: int = 80, prints: DataFrame | None = None) -> DataFrame:
    """The rows of `prints` with component_id: the least id among the texts reachable over links of
    Jaccard similarity `percent` hundredths or more, itself included.

    `prints` are the stored fingerprints of `docs`, made here unless given.
    """
    prints = stored(fingerprints(docs), "minhashes") if prints is None else prints
    nodes = stored(prints.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("fingerprint").alias("fingerprint"),
                                                F.first("n_shingles").alias("n")), "minhash-nodes")
    # a bucket's hash takes the place of about seven bytes of text in the filter's parts
    size = nodes.count() * PERMUTATIONS // BAND * 7
    met = docs.sparkSession.sparkContext.broadcast(
        frequent_filter(nodes.select("fingerprint"), lambda batches: (_buckets(b.column("fingerprint")).ravel() for b in batches), [2], size))

    def entries(batch: pa.RecordBatch) -> dict:
        buckets = _buckets(batch.column("fingerprint"))
        shared = holds(met.value, buckets.ravel()).reshape(buckets.shape)
        at = pa.array(np.nonzero(shared)[0])
        return {"bucket": buckets[shared].view(np.int64), "digest": batch.column("digest").take(at), "n": batch.column("n").take(at)}

    entered = stored(nodes.mapInArrow(per_batch(entries), "bucket long, digest binary, n long"), "buckets")
    met.destroy()
    # one member names the cell of all its buckets, so near copies share a few cells and not one for each band
    named = entered.groupBy("bucket").agg(F.min("digest").alias("cell"), F.max("digest").alias("last")).where("cell <> last")
    cells = stored(entered.join(named, "bucket").select("cell", "digest", "n").distinct(), "minhash-cells")
    groups = groups_in_cells(docs.select("doc_id", "text"), nodes.select("digest", "doc_id"), cells,
                             lambda column: [np.unique(shingle_hashes(t)) for t in texts_of(column)], percent)
    return prints.join(groups, "digest")
