"""Passages that repeat across or within documents, found and removed exactly.

A byte is removed when a string of `length` bytes that covers it also starts
somewhere else in the corpus, the same document included. Strings never cross
documents and are judged on the input.

Sorting every suffix of a corpus would move hundreds of bytes per byte of text,
so suffixes are first dealt to groups. Every string of `length` bytes names an anchor:
the 48-byte string inside it with the least hash, the leftmost of equals.
Equal strings have equal anchors at equal distances, so

1. a scan finds each document's anchors, each with the run of strings that it
   serves; anchors that occur once are settled: nothing there repeats;
2. anchors whose whole run recurs elsewhere are settled too: all of it repeats;
3. the distinct runs left under one anchor, at the edges of repeated passages,
   are sorted as suffixes, from every start in them, by deep-shallow sorting:
   whole columns of 8-byte words for the first 16 bytes, then blind tries, which look only at
   the places where the members of a group differ. Neighbours that agree over
   `length` bytes are repeats.

A task holds one anchor's distinct runs at a time (about 300 bytes each), copies
collapsed. NULL and empty texts and texts shorter than `length` keep everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.store import per_batch, stored

GRAM = 48
SHALLOW_WORDS = 2
# Bytes scanned at a time; positions in a block take 20 bits.
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from every position."""
    parts, size = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while size < 32:
        shorter = parts[size]
        parts[2 * size] = shorter[:-size] * np.uint64(pow(_BASE, size, _WRAP + 1)) + shorter[size:]
        size *= 2
    hashed = parts[32][:-16] * np.uint64(pow(_BASE, 16, _WRAP + 1)) + parts[16][32:]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ hashed >> np.uint64(32)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    size, total = 1, len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:total], values[width - size:][:total])


def anchors(data: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(anchor position, its hash, first start, last start) of every run of strings with one anchor."""
    found = []
    for low in range(0, len(data) - length + 1, BLOCK):
        part = np.frombuffer(data, np.uint8, min(len(data) - low, BLOCK + length - 1), low)
        hashed = _gram_hashes(part)
        packed = hashed >> np.uint64(20) << np.uint64(20) | np.arange(len(hashed), dtype=np.uint64)
        at = (_window_least(packed, length - GRAM + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
        edges = np.flatnonzero(np.diff(at)) + 1
        first, last = np.concatenate([[0], edges]), np.concatenate([edges, [len(at)]]) - 1
        where = at[first]
        found += zip((where + low).tolist(), hashed[where].view(np.int64).tolist(), (first + low).tolist(), (last + low).tolist())
    return found


def _anchor_rows(length: int):
    def scanned(batch: pa.RecordBatch) -> dict:
        columns = [[], [], [], [], [], []]
        for key, data in zip(batch.column("key").to_pylist(), batch.column("data").to_pylist()):
            if data and len(data) >= length:
                for at, gram, first, last in anchors(data, length):
                    run = xxhash.xxh3_64_intdigest(data[first:last + length], at - first)
                    for column, value in zip(columns, (key, gram, run - (1 << 63), at, first, last)):
                        column.append(value)
        kinds = (pa.binary(), *[pa.int64()] * 5)
        return {name: pa.array(c, kind) for name, c, kind in zip(("key", "gram", "run", "at", "first", "last"), columns, kinds)}
    return per_batch(scanned, 500)


def equal_suffixes(words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which rows of `words` (8-byte words, big-endian order) equal another row of the same group, by deep-shallow sorting."""
    order = np.lexsort((*words[:, SHALLOW_WORDS - 1::-1].T, groups))
    split = groups[order[1:]] != groups[order[:-1]]
    for k in range(SHALLOW_WORDS):
        split |= words[order[1:], k] != words[order[:-1], k]
    repeated = np.zeros(len(words), bool)
    while len(order):
        starts = np.concatenate([[0], np.flatnonzero(split) + 1])
        sizes = np.diff(np.append(starts, len(order)))
        several = np.repeat(sizes > 1, sizes)
        order, sizes = order[several], sizes[sizes > 1]
        if not len(order):
            break
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        # a trie node branches at the first word in which a member differs from the group's first one
        differs = words[order] != words[np.repeat(order[starts], sizes)]
        place = np.where(differs.any(axis=1), differs.argmax(axis=1), words.shape[1])
        branch = np.minimum.reduceat(place, starts)
        alike = np.repeat(branch == words.shape[1], sizes)
        repeated[order[alike]] = True
        node = np.repeat(np.arange(len(sizes)), sizes)[~alike]
        order = order[~alike]
        if not len(order):
            break
        value = words[order, branch[node]]
        by = np.lexsort((value, node))
        order, node, value = order[by], node[by], value[by]
        split = (node[1:] != node[:-1]) | (value[1:] != value[:-1])
    return repeated


def _repeated_starts(length: int):
    """A streaming function over runs sorted by anchor: which starts of each unsettled run repeat, as one bit each."""
    reach = length - GRAM
    width = length + reach

    def settled(rows: list[tuple]) -> pa.RecordBatch:
        frames = np.zeros((len(rows), width), np.uint8)
        grams, low, high = (np.array([r[k] for r in rows]) for k in (0, 3, 4))  # low, high: distance from start to anchor
        for row, (_, _, _, _, far, _, data) in enumerate(rows):
            frames[row, reach - far:reach - far + len(data)] = np.frombuffer(data, np.uint8)
        bits = np.zeros((len(rows), reach + 1), bool)
        for away in range(reach + 1):
            rows_here = np.flatnonzero((low <= away) & (away <= high))
            if len(rows_here) > 1:
                suffixes = np.ascontiguousarray(frames[rows_here, reach - away:reach - away + length])
                suffixes = np.pad(suffixes, ((0, 0), (0, -length % 8))).view(">u8").astype(np.uint64)
                bits[rows_here, away] = equal_suffixes(suffixes, grams[rows_here])
        found = [i for i in np.flatnonzero(bits.any(axis=1)) if rows[i][5]]
        return pa.RecordBatch.from_pydict({
            "key": pa.array([rows[i][1] for i in found], pa.binary()), "at": pa.array([rows[i][2] for i in found], pa.int64()),
            "starts": pa.array([np.packbits(bits[i]).tobytes() for i in found], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("gram", "key", "at", "low", "high", "open", "data"))):
                if len(rows) >= 4096 and rows[-1][0] != row[0]:
                    yield settled(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield settled(rows)
    return run


def _covered(size: int, runs: list[dict], length: int) -> np.ndarray:
    """Which bytes of a document the repeated strings cover."""
    change = np.zeros(size + 1, np.int64)
    reach = length - GRAM
    for run in runs:
        if run["starts"] is None:
            change[run["first"]] += 1
            change[run["last"] + length] -= 1
        else:
            begin = run["at"] - np.flatnonzero(np.unpackbits(np.frombuffer(run["starts"], np.uint8))[:reach + 1])
            np.add.at(change, begin, 1)
            np.add.at(change, begin + length, -1)
    return np.cumsum(change[:-1]) > 0


def text_key() -> Column:
    """The name of a row of (doc_id, text) in 16 bytes; 64 bits would be shared by different rows of a very large corpus."""
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col("text"))))


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """(key, text, removed) of every distinct row of `docs` (doc_id, text) with removed bytes.

    `key` is the row's `text_key`; `removed` lists [start, end) byte ranges.
    """
    keyed = docs.select(text_key().alias("key"), F.col("text").cast("binary").alias("data"))
    rows = keyed.mapInArrow(_anchor_rows(length), "key binary, gram long, run long, at long, first long, last long")
    same = Window.partitionBy("gram", "run")
    shared = stored(
        rows.withColumn("all", F.count("*").over(Window.partitionBy("gram"))).where("all > 1")
        .withColumn("alike", F.count("*").over(same))
        .withColumn("leads", F.row_number().over(same.orderBy("key", "at")) == 1)
        # one row per distinct run takes part in the sorting, and only where an anchor has several
        .select("key", "gram", "at", "first", "last", (F.col("alike") > 1).alias("settled"),
                (F.col("leads") & (F.col("alike") < F.col("all"))).alias("sorted")), "anchors")
    mine = shared.groupBy("key").agg(F.collect_list(F.struct("gram", "at", "first", "last", "settled", "sorted")).alias("runs"))
    active = stored(keyed.join(mine, "key"), "active-texts")

    def runs_to_sort(batch: pa.RecordBatch) -> dict:
        out = {k: [] for k in ("gram", "key", "at", "low", "high", "open", "data")}
        for key, data, runs in zip(*(batch.column(c).to_pylist() for c in ("key", "data", "runs"))):
            for r in runs:
                if r["sorted"]:
                    values = (r["gram"], key, r["at"], r["at"] - r["last"], r["at"] - r["first"], not r["settled"], data[r["first"]:r["last"] + length])
                    for column, value in zip(out.values(), values):
                        column.append(value)
        kinds = {"key": pa.binary(), "open": pa.bool_(), "data": pa.binary()}
        return {k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()}

    edges = active.where(F.exists("runs", lambda r: r["sorted"])).mapInArrow(
        per_batch(runs_to_sort, 500), "gram long, key binary, at long, low long, high long, open boolean, data binary")
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = edges.repartition(slots, "gram").sortWithinPartitions("gram") \
        .mapInArrow(_repeated_starts(length), "key binary, at long, starts binary") \
        .groupBy("key").agg(F.collect_list(F.struct("at", "starts")).alias("partly"))

    def removed(batch: pa.RecordBatch) -> dict:
        out = []
        for data, runs, partly in zip(*(batch.column(c).to_pylist() for c in ("data", "runs", "partly"))):
            whole = [r | {"starts": None} for r in runs if r["settled"]]
            covered = _covered(len(data), whole + (partly or []), length)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
            out.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        return {"key": batch.column("key"), "data": batch.column("data"),
                "removed": pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}

    return active.join(found, "key", "left").select("key", "data", "runs", "partly") \
        .mapInArrow(per_batch(removed, 500), "key binary, data binary, removed array<struct<start:long,end:long>>").where("size(removed) > 0")


def without_passages(passages: DataFrame) -> DataFrame:
    """(key, removed, kept) with the bytes that remain."""
    def cut(batch: pa.RecordBatch) -> dict:
        kept = []
        for data, spans in zip(batch.column("data").to_pylist(), batch.column("removed").to_pylist()):
            bounds = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        return {"key": batch.column("key"), "removed": batch.column("removed"), "kept": pa.array(kept, pa.binary())}
    return passages.mapInArrow(per_batch(cut), "key binary, removed array<struct<start:long,end:long>>, kept binary")
