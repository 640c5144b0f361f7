"""Intermediate tables in the shared work folder, and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs at most a new read, and every
    later step sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, NULL as the empty text."""
    return [t or "" for t in column.to_pylist()]


def per_batch(fn: Callable[[pa.RecordBatch], dict], rows: int = 1000) -> Callable:
    """A `mapInArrow` function that applies `fn` to slices of at most `rows` rows.

    `fn` returns the output columns by name. Small slices bound the memory that
    a worker needs beside the batch Spark sends.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(fn(batch.slice(start, rows)))
    return run


def crc_bucket(doc_id: str, modulus: int):
    """crc32 of the id as text, modulo `modulus`: a fixed split of the documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows of `df` whose `key` hashes lowest, `rows` of them (more only if keys repeat).

    Only hashes are sorted to find the limit, so texts are never gathered in one place.
    """
    hashed = F.xxhash64(key)
    limit = df.select(hashed.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(hashed <= F.lit(limit)) if limit is not None else df.limit(0)
