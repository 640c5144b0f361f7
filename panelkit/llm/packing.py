"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised once; longer ones are cut into full sequences, the first
piece taking the remainder. Only the histogram of piece lengths (at most one row
per length) reaches the driver, so planning costs the same for any corpus.

The plan solves the configuration linear program: a configuration is a multiset
of lengths that fits one sequence, and its variable says how many sequences use
it. Multiplicative weights price the lengths, dearer the more of them is still
uncovered, and a knapsack dynamic program finds the best configuration under the
prices. The fractional solution is rounded down; the few pieces left over are
placed by best fit.

Pieces are numbered within their length and read their place from the plan, so
no task holds a whole length or the whole corpus. NULL and empty texts are one
piece that holds only the end token. Repeated rows are packed like any others.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkit.llm.secret_scan import byte_encoding
from panelkit.llm.store import per_batch, stored, texts_of


@lru_cache(maxsize=2)
def _full_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, tokenizer_dir: str) -> np.ndarray:
    """Ids of `text` under the byte-level vocabulary.

    The rank file gives the same ids as the full tokenizer several times faster;
    only a text that spells out a special token needs the full one.
    """
    if "<|endoftext|>" in text:
        full = _full_tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
        return np.array(full.encode(text, add_special_tokens=False).ids, np.uint32)
    ranks = byte_encoding(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return np.array(ranks.encode_ordinary(text), np.uint32)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids themselves
    (`ids`, little-endian unsigned 32-bit integers)."""
    def cut(batch: pa.RecordBatch) -> dict:
        out = {k: [] for k in ("row", "piece", "start", "length", "ids_crc32", "ids")}
        for row, text in enumerate(texts_of(batch.column("text"))):
            ids = np.append(token_ids(text, tokenizer_dir), np.uint32(end_id)).astype("<u4")
            first = len(ids) % capacity or capacity
            starts = [0, *range(first, len(ids), capacity)]
            for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                raw = ids[start:stop].tobytes()
                for key, value in zip(out, (row, piece, start, stop - start, zlib.crc32(raw), raw if keep_ids else None)):
                    out[key].append(value)
        columns = {"doc_id": batch.column("doc_id").take(pa.array(out.pop("row"), pa.int64()))}
        columns["piece"] = pa.array(out["piece"], pa.int32())
        columns |= {k: pa.array(out[k], pa.int64()) for k in ("start", "length", "ids_crc32")}
        return columns | ({"ids": pa.array(out["ids"], pa.binary())} if keep_ids else {})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_batch(cut), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def _best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """Knapsack: the multiset of `lengths` within `capacity` with the highest total price."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        totals = value[room - lengths[:fits]] + prices[:fits]
        best = int(totals.argmax())
        value[room], choice[room] = totals[best], best
    counts: dict[int, int] = {}
    room = capacity
    while choice[room] >= 0:
        length = int(lengths[choice[room]])
        counts[length] = counts.get(length, 0) + 1
        room -= length
    return counts


def fractional_plan(histogram: dict[int, int], capacity: int, rate: float = 0.05) -> list[tuple[dict[int, int], float]]:
    """(configuration, sequences that use it) covering the histogram, by multiplicative weights.

    Every step uses one configuration until a length of it is covered, so there
    are at most as many steps as lengths.
    """
    lengths = np.array(sorted(histogram))
    total = np.array([histogram[x] for x in lengths], float)
    left, plan = total.copy(), []
    while (open_ := left > 1e-9).any():
        behind = left[open_] / total[open_]
        # slightly more than its share of the room, so that long pieces are not left to the end
        prices = (lengths[open_] / capacity) ** 1.05 * np.exp(rate * (behind - behind.mean()))
        counts = _best_configuration(lengths[open_], prices, capacity)
        used = np.searchsorted(lengths, list(counts))
        times = (left[used] / list(counts.values())).min()
        left[used] -= times * np.array(list(counts.values()))
        left[left < 1e-9] = 0
        plan.append((counts, float(times)))
    return plan


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """(configuration, number of sequences) that places every piece of the histogram exactly once."""
    left, plan = dict(histogram), []
    for counts, times in fractional_plan(histogram, capacity):
        whole = min(int(times), *(left[x] // n for x, n in counts.items()))
        if whole:
            plan.append((counts, whole))
            for x, n in counts.items():
                left[x] -= n * whole
    # best fit for the rest: sequences ordered by the room they have left
    rooms: list[int] = []
    held: dict[int, list[dict[int, int]]] = {}
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            at = bisect_left(rooms, length)
            counts = held[rooms[at]].pop() if at < len(rooms) else {}
            room = rooms.pop(at) if at < len(rooms) else capacity
            counts[length] = counts.get(length, 0) + 1
            room -= length
            rooms.insert(bisect_left(rooms, room), room)
            held.setdefault(room, []).append(counts)
    return plan + [(counts, 1) for group in held.values() for counts in group]


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """The plan as runs: pieces `first`.. of a length go to sequences `sequence`.. at `offset`."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for counts, times in plan:
        offset = 0
        for length, n in counts.items():
            for _ in range(n):
                rows.append((length, taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + times
                offset += length
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), columns))


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to every row of `pieces` (doc_id, piece, start, length, ids_crc32, ...).

    `pieces` must be stored or otherwise repeatable.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = _places(pack_histogram(histogram, capacity))
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    group = Window.partitionBy("length", "_slice")
    numbered = sliced.withColumn("_n", F.row_number().over(group.orderBy("doc_id", "piece", "ids_crc32")))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("length", "_slice").count() \
        .select("length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    kept = pieces.columns

    def placed(batch: pa.RecordBatch) -> dict:
        length, number = (np.asarray(batch.column(c)) for c in ("length", "_number"))
        # runs are sorted by (length, first): the last one at or before the piece holds it
        span = runs["first"].max() + number.max() + 1 if len(number) else 1
        at = np.searchsorted(runs["length"] * span + runs["first"], length * span + number, side="right") - 1
        return {c: batch.column(c) for c in kept} | {
            "sequence_id": runs["sequence"][at] + number - runs["first"][at], "offset": runs["offset"][at]}

    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.join(offsets, ["length", "_slice"]) \
        .select(*kept, (F.col("_n") - 1 + F.col("_before")).cast("long").alias("_number")) \
        .mapInArrow(per_batch(placed, 10_000), schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and place every piece in a sequence."""
    return pack(stored(token_pieces(docs, tokenizer_dir, capacity, end_id, keep_ids), "pieces"), capacity)
