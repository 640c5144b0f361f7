"""Joining ordered part files into one complete file.

The parts' sizes give each one's place in the file, as a running sum in the order of their
names. Tasks then copy the parts to their places side by side, a block at a time, so
no task and not the driver holds the file. Writing inside a file needs a shared folder that is
mounted on all machines; stores without such writes are refused.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20
PART = 64 << 20


def mounted(path: str) -> str:
    """The path of a mounted file or folder, without its scheme."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"single files need a mounted folder, not {parts.scheme}://")
    return unquote(parts.path) if parts.scheme else path


def join_parts(spark: SparkSession, folder: str, target: str) -> int:
    """Write the part files of `folder`, in the order of their names, as the one file `target`; returns its size."""
    target = mounted(target)
    so_far = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder) \
        .select("path", "length", F.coalesce(F.sum("length").over(so_far), F.lit(0)).alias("start"))
    size = parts.agg(F.sum("length")).first()[0] or 0
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "xb") as out:
        out.truncate(size)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open(mounted(path), "rb") as part, open(target, "r+b") as out:
                    out.seek(start)
                    while block := part.read(BLOCK):
                        out.write(block)
            yield pa.RecordBatch.from_pydict({"copied": pa.array([batch.num_rows], pa.int64())})

    spread = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    spread.mapInArrow(copy, "copied long").agg(F.sum("copied")).collect()
    return size


def csv_records(spark: SparkSession, path: str) -> int:
    """How many records a CSV file has, its header included: the line breaks outside quotes.

    Each task reads PART bytes. Whether a part begins within quotes depends on the quotes before it, so both
    cases are counted, and the quotes of all parts then tell which one holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("id").to_pylist():
                breaks, quotes, left = [0, 0], 0, PART
                with open(mounted(path), "rb") as file:
                    file.seek(part * PART)
                    while left and (block := np.frombuffer(file.read(min(BLOCK, left)), np.uint8)).size:
                        within = (np.cumsum(block == ord('"')) + quotes) % 2
                        found = np.bincount(within[block == ord("\n")], minlength=2)
                        breaks = [breaks[0] + int(found[0]), breaks[1] + int(found[1])]
                        quotes, left = int(within[-1]), left - block.size
                yield pa.RecordBatch.from_pydict({"part": [part], "outside": breaks[:1], "inside": breaks[1:], "quotes": [quotes]})

    parts = -(-os.path.getsize(mounted(path)) // PART)
    counts = spark.range(0, parts, 1, max(parts, 1)).mapInArrow(count, "part long, outside long, inside long, quotes long")
    before = F.coalesce(F.sum("quotes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row per part
    records = counts.select(F.when(before % 2 == 0, F.col("outside")).otherwise(F.col("inside")).alias("n"))
    return records.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def file_sha256(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file, sha256) of each path, by name. A checksum follows the file from begin to end, so each file is read by one task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                digest = hashlib.sha256()
                with open(mounted(path), "rb") as file:
                    while block := file.read(BLOCK):
                        digest.update(block)
                yield pa.RecordBatch.from_pydict({"file": [os.path.basename(path)], "sha256": [digest.hexdigest()]})

    return spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths), "path").mapInArrow(read, "file string, sha256 string")
