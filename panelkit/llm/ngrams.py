"""Hashes of word n-grams, and fixed-size filters of hashes.

A filter is a bit array of fixed size, small enough to be sent to every task: each
hash that was entered has its bit set, and so have a few others. Callers use
it to leave out work, never to decide a result.

`frequent_filter` enters the n-grams that are frequent over all rows. Tasks send them in
sorted blocks of 32-bit values, one block per part of the hash space, so counting takes
a few bytes per n-gram.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 28
# Text bytes whose n-grams one task merges at a time.
PART_BYTES = 4 << 20
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PER_BITMAP = 32_768  # bits in one value of Spark's bitmap functions
_NEXT = 0x9E3779B1  # a hash times this has its bit for the next limit


def numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """(number of each word, the distinct words by number, their 64-bit hashes)."""
    ids: defaultdict = defaultdict()
    ids.default_factory = ids.__len__
    numbers = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    distinct = list(ids)
    return numbers, distinct, np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))


def ngram_hashes(hashed: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per run of `size` words, given the words' hashes."""
    n = max(len(hashed) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashed[k:k + n] * _FACTORS[k]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    return total ^ total >> np.uint64(29)


class HashFilter:
    """A filter's bits, packed for sending: most of them are unset as long as there are few hashes."""

    def __init__(self, bits: np.ndarray):
        self.packed = zlib.compress(bits, 1)

    def __getstate__(self) -> dict:
        return {"packed": self.packed}

    @cached_property
    def bits(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.packed), np.uint8)


def holds(entered: HashFilter, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter has each hash (64-bit, unsigned)."""
    bits = entered.bits
    place = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequency_levels(entered: HashFilter, hashes: np.ndarray, limits: int) -> np.ndarray:
    """How many of the filter's `limits` limits each hash reaches."""
    levels = np.zeros(len(hashes), np.int8)
    for _ in range(limits):
        levels += holds(entered, hashes)
        hashes = hashes * np.uint64(_NEXT)
    return levels


def filter_of(hashes: DataFrame) -> HashFilter:
    """The filter of all values of the one long column of `hashes`."""
    # the bitmap functions count positions from one
    places = hashes.select((F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1).alias("place"))
    bitmaps = places.groupBy(F.bitmap_bucket_number("place").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in bitmaps.toLocalIterator():  # 32 MB at most
        start = (row["at"] - 1) * _PER_BITMAP // 8
        bits[start:start + _PER_BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return HashFilter(bits)


def frequent_filter(docs: DataFrame, hashed: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
                    limits: list[int], text_bytes: int, shards: int = 1) -> HashFilter:
    """The filter of all hashes that occur as often as a limit in at least one of `shards` shards.

    `hashed` turns a partition's batches into arrays of 64-bit hashes, repeats included. With several
    rising limits, `frequency_levels` tells which ones a hash reaches.
    """
    parts = text_bytes // shards // PART_BYTES + 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() % shards
        for hashes in hashed(batches):
            values, counts = np.unique(hashes, return_counts=True)
            ends = np.searchsorted((values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
            filled = np.flatnonzero(np.diff(ends)).tolist()
            low, counts = values.astype("<u4"), counts.astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard] * len(filled), pa.int32()), "part": pa.array(filled, pa.int64()),
                "hashes": pa.array([low[ends[k]:ends[k + 1]].tobytes() for k in filled], pa.binary()),
                "counts": pa.array([counts[ends[k]:ends[k + 1]].tobytes() for k in filled], pa.binary())})

    def often(table: pa.Table) -> pa.Table:
        values, counts = (np.concatenate([np.frombuffer(b.as_buffer(), "<u4") for b in table.column(c)]) for c in ("hashes", "counts"))
        order = np.argsort(values, kind="stable")
        values = values[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        counts, values = np.add.reduceat(counts[order].astype(np.int64), first), values[first].astype(np.uint64)
        found = []
        for limit in limits:
            found.append(values[counts >= limit].view(np.int64))
            values = values * np.uint64(_NEXT)
        return pa.table({"hash": np.concatenate(found)})

    return filter_of(docs.mapInArrow(blocks, "shard int, part long, hashes binary, counts binary")
                     .groupBy("shard", "part").applyInArrow(often, "hash long"))


def text_size(docs: DataFrame, column: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
