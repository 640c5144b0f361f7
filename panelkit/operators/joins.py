"""Joins against small derived tables, broadcast only behind a size check.

The calendar, its periods and the day map are derived from the data but hold
one row per date, not per fact. They are computed once, kept in executor
storage (recomputed from their lineage if an executor is lost) and counted;
the count decides whether a join broadcasts them. Beyond the limit the join
falls back to an ordinary shuffle join, so nothing unbounded is ever shipped
to every executor.

Large tables that several actions read (the published panel) are instead
materialised with a reliable checkpoint in the shared checkpoint folder,
which also cuts their lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import checkpoint_root

# Largest derived table (in rows) that is broadcast; about 16 bytes a row.
BROADCAST_ROW_LIMIT = 2_000_000


@dataclass
class Pinned:
    """A table computed once, with its exact row count."""

    df: DataFrame
    rows: int

    @property
    def broadcastable(self) -> bool:
        return self.rows <= BROADCAST_ROW_LIMIT


def pin_small(df: DataFrame) -> Pinned:
    """Compute a derived table once (kept in executor storage, spilling to disk) and count it, in one job.

    Meant for tables reused by several steps of one job; a lost block is
    recomputed from its lineage. The stored blocks live as long as the session
    or until ``spark.catalog.clearCache()``, which a long-running session calls
    between jobs.
    """
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    return Pinned(stored, stored.count())


def pin(df: DataFrame) -> Pinned:
    """Materialise a table reliably in the checkpoint folder (never a local checkpoint) and count it.

    The table is persisted first so the checkpoint write does not compute it a
    second time; the persisted copy is released once the checkpoint exists.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    rows = stored.count()
    cached.unpersist()
    return Pinned(stored, rows)


def join_small(big: DataFrame, small: Pinned, on, how: str = "inner") -> DataFrame:
    """Join `big` with a counted small table, broadcasting it only if its count is within the limit."""
    right = F.broadcast(small.df) if small.broadcastable else small.df
    return big.join(right, on=on, how=how)
