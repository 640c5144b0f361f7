"""Near-duplicate documents by SimHash, searched on a grid of segment bit counts.

A text's fingerprint has a bit set when more than half of its word shingles'
hashes have it set. Texts are linked when their fingerprints differ in at most
`max_distance` bits.

The search embeds each fingerprint as the bit counts of its sixteen 4-bit
segments. The Manhattan distance of two such vectors never exceeds the number of
differing bits, so linked fingerprints lie within `max_distance` of each other on
the grid of vectors. Each fingerprint is entered in all cells within half that
distance; linked ones share a cell, and the pairs of a cell are verified bit by
bit. A crowded cell never forms pairs: its fingerprints are entered under every bit
pattern within half the distance, and each links to one other under the same
pattern, which joins exactly the same groups with a number of rows in proportion.

Equal fingerprints are searched once, whatever the number of copies. Texts
without words (NULL and empty ones too) have fingerprint zero and are linked
like any other. Rows without an id get a fingerprint and the component of their group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.store import per_batch, stored, texts_of

HASH_SEED = 42
CHUNK = 1 << 16
# A cell with more fingerprints than this is linked without pairs.
CROWDED = 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles (ASCII white space separates words, A-Z are lower-cased)."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    stops = ends[size - 1:].tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[k:k + CHUNK], stops[k:k + CHUNK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's bits as a signed long."""
    def hashed(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, shingle) for t in texts_of(batch.column("text"))], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": values.view(np.int64)}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_batch(hashed), f"doc_id {kind}, fingerprint long")


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The bit counts (0 to 4) of the sixteen 4-bit segments, each in the segment's own place."""
    pairs = prints - (prints >> np.uint64(1) & np.uint64(0x5555555555555555))
    twos = np.uint64(0x3333333333333333)
    return (pairs & twos) + (pairs >> np.uint64(2) & twos)


def _grid_steps(cells: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row, cell) of every cell one step away on the grid."""
    out = []
    for place in range(0, 64, 4):
        count, one = cells >> np.uint64(place) & np.uint64(15), np.uint64(1 << place)
        up, down = np.flatnonzero(count < 4), np.flatnonzero(count > 0)
        out += [(up, cells[up] + one), (down, cells[down] - one)]
    return out


def _bit_steps(patterns: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row, pattern) of every pattern that differs in one bit."""
    rows = np.arange(len(patterns))
    return [(rows, patterns ^ np.uint64(1 << bit)) for bit in range(64)]


def _around(start, steps, radius: int, name: str):
    """A batch function: (fingerprint, `name`, steps) for all places within `radius` steps of start(fingerprint)."""
    def entered(batch: pa.RecordBatch) -> dict:
        prints = np.asarray(batch.column("fingerprint")).view(np.uint64)
        row, place, away = np.arange(len(prints)), start(prints), np.zeros(len(prints), np.int32)
        last_row, last = row, place
        for step in range(1, radius + 1):
            found = steps(last)
            last_row, last = np.concatenate([last_row[r] for r, _ in found]), np.concatenate([p for _, p in found])
            row, place = np.concatenate([row, last_row]), np.concatenate([place, last])
            away = np.concatenate([away, np.full(len(last), step, np.int32)])
        if radius > 1:  # a place can be reached in several ways; the shortest comes first
            _, first = np.unique(np.stack([row.astype(np.uint64), place]), axis=1, return_index=True)
            row, place, away = row[first], place[first], away[first]
        return {"fingerprint": prints[row].view(np.int64), name: place.view(np.int64), "steps": away}
    return per_batch(entered, 2_000)


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of `prints`: each differs in at most `max_distance` bits,
    and any two that do are connected by links."""
    near, nearer = (max_distance + 1) // 2, max_distance // 2
    cells = prints.mapInArrow(_around(segment_counts, _grid_steps, near, "cell"), "fingerprint long, cell long, steps int")
    shared = stored(cells.select("fingerprint", "cell", F.count("*").over(Window.partitionBy("cell")).alias("n")).where("n > 1"), "cells")
    few = shared.where(F.col("n") <= CROWDED)
    pairs = few.select("cell", F.col("fingerprint").alias("a")).join(few.select("cell", F.col("fingerprint").alias("b")), "cell") \
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")
    crowded = shared.where(F.col("n") > CROWDED).select("fingerprint").distinct()
    patterns = crowded.mapInArrow(_around(lambda x: x, _bit_steps, near, "pattern"), "fingerprint long, pattern long, steps int")
    hubs = patterns.where(F.col("steps") <= nearer).groupBy("pattern").agg(F.min("fingerprint").alias("a"))
    stars = patterns.join(hubs, "pattern").select("a", F.col("fingerprint").alias("b")).where("a <> b")
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs`; component_id is the least id of its group."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    members = stored(found.join(distinct, found["node"] == distinct["fingerprint"]).select("fingerprint", "component", "first_id"), "members")
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(least, "component").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left") \
        .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
