"""Groups of documents whose word shingles overlap, by an exact join on Jaccard similarity.

Two texts are linked when they share at least `percent` hundredths of all their distinct
shingles. The join multiplies the incidence matrix of texts and shingles with its own transpose, in
blocks, and only where a link is possible:

* Texts with equal sets are one row of the matrix, however many copies there are.
* All shingles have one order, the often used ones last. Linked texts share most of their shingles, so
  they share a certain number of their first ones. Only these are exchanged, and a text that
  has fewer of them in common with all others is dropped.
* Of the texts that meet in a shingle, the one with the most shared shingles names a cell,
  and all of them enter it. So linked texts share a cell, and similar texts a few cells only. A large cell is
  dealt into blocks, and each pair of blocks is multiplied on its own.
* A block adds up the overlaps a range of shingles at a time and drops the texts that can no longer reach the
  bound given by their sizes. Texts that are already in one group are not compared again, and
  a task returns at most one link per text.

Words are separated by ASCII white space and A-Z are lower-cased. A text shorter than a
shingle is one shingle. Texts without words (NULL and empty ones too) have no set and are linked with nothing. Rows
without an id belong to the group of the texts equal to theirs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.ngrams import FILTER_BITS, filter_of, frequency_levels, frequent_filter, holds, ngram_hashes, numbered, text_size
from panelkit.llm.store import per_batch, stored

SHINGLE = 5
# Shingles of the texts that are multiplied in one task, and those added up in one step.
CELL_SHINGLES = 2_000_000
COLUMNS = 1024
# Texts compared with all others at once.
ROWS = 256
GATHERED = 1 << 20


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    words = [(t or b"").lower().split() for t in texts.cast(pa.binary()).to_pylist()]
    numbers, _, hashes = numbered([w for text in words for w in text])
    hashed, sets, start = hashes[numbers], [], 0
    for text in words:
        own = hashed[start:start + len(text)]
        start += len(text)
        sets.append(np.unique(ngram_hashes(own, min(size, len(text)))) if text else own)
    return sets


def _gathered(batches: Iterator[pa.RecordBatch], sets) -> Iterator[np.ndarray]:
    """The hashes of many rows at a time; `sets` turns a batch into arrays."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            for hashes in sets(batch.slice(start, 500)):
                held.append(hashes)
                size += len(hashes)
                if size > GATHERED:
                    yield np.concatenate(held)
                    held, size = [], 0
    if held:
        yield np.concatenate(held)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of linked sets that connect exactly those that all links together connect; fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    _, column, used = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = used[column] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(used > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    degree = np.bincount(owner, minlength=len(sets))
    edges = np.searchsorted(column, np.arange(0, (used > 1).sum() + COLUMNS, COLUMNS)).tolist()

    def linked(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each of `rows`, which of `others` it is linked with."""
        needed = percent * (sizes[rows][:, None] + sizes[others]) / (100 + percent) - 1e-6
        overlap, rest, open_ = np.zeros(needed.shape), degree.copy(), np.arange(len(others))
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            possible = overlap[:, open_] + np.minimum(rest[rows][:, None], rest[others[open_]]) >= needed[:, open_]
            open_ = open_[possible.any(axis=0)]
            if not len(open_):
                break
            block = np.zeros((len(sets), COLUMNS), np.float32)
            block[owner[a:b], column[a:b] - k * COLUMNS] = 1
            overlap[:, open_] += block[rows] @ block[others[open_]].T
            rest -= np.bincount(owner[a:b], minlength=len(sets))
        return overlap >= needed

    links, waiting, known = [], deque(), {}
    new = np.ones(len(sets), bool)
    for root in np.argsort(-degree, kind="stable").tolist():
        if not new[root]:
            continue
        waiting.append(root)
        new[root] = False
        while waiting and new.any():
            at = waiting.popleft()
            if at not in known:
                others = np.flatnonzero(new)
                rows = np.array([at, *waiting, *others[np.argsort(-degree[others], kind="stable")]][:ROWS])
                known = dict(zip(rows.tolist(), linked(rows, others)))
            found = others[known[at] & new[others]]
            new[found] = False
            links += [(at, b) for b in found.tolist()]
            waiting.extend(found.tolist())
        waiting.clear()
    return links


def _least_shared(n: int, percent: int) -> int:
    """The fewest shingles that a text with `n` of them shares with one it is linked with."""
    return -(-percent * n // 100)


def _common(n: int) -> int:
    """How many common shingles are looked for at the start of a text with `n` of them."""
    return n // 10 + 1


def _cells(prefixes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(cell, digest, n) of all texts that may be linked with another; linked texts share a cell.

    `texts` names one row (digest, doc_id) of `prefixes` for each set. A filter leaves out the other copies
    without an exchange; the few that pass it change nothing.
    """
    share = prefixes.sparkSession.sparkContext.broadcast
    chosen = share(filter_of(texts.select(F.xxhash64("digest", "doc_id"))))
    rows = prefixes.select("digest", "n", "first", F.xxhash64("digest", "doc_id").alias("row"))

    def once(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(holds(chosen.value, np.asarray(batch.column("row")).view(np.uint64))))

    def arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(b, np.uint64) for b in batch.column("first").to_pylist()]

    size = prefixes.agg(F.sum(F.octet_length("first"))).first()[0] or 0
    met = share(frequent_filter(rows, lambda batches: _gathered(batches, lambda part: arrays(once(part))), [2], size))

    def entries(batch: pa.RecordBatch) -> dict:
        batch = once(batch)
        kept = [a[holds(met.value, a)] for a in arrays(batch)]
        # the smallest text it can be linked with guarantees the fewest common ones
        kept = [a if len(a) >= _common(_least_shared(n, percent)) else a[:0] for a, n in zip(kept, batch.column("n").to_pylist())]
        at = np.repeat(np.arange(len(kept)), [len(a) for a in kept])
        return {"shingle": np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64), "digest": batch.column("digest").take(pa.array(at)),
                "n": batch.column("n").take(pa.array(at)), "shared": np.array([len(a) for a in kept], np.int64)[at]}

    shown = stored(rows.mapInArrow(per_batch(entries), "shingle long, digest binary, n long, shared long"), "shingles")
    for used in (chosen, met):
        used.destroy()
    first = shown.groupBy("shingle").agg(F.max(F.struct("shared", "digest"))["digest"].alias("cell"), F.min("digest").alias("least"),
                                         F.max("digest").alias("greatest")).where("least <> greatest")
    return shown.join(first, "shingle").select("cell", "digest", "n").distinct()


def groups_in_cells(docs: DataFrame, texts: DataFrame, cells: DataFrame, sets_of: Callable[[pa.Array], list[np.ndarray]], percent: int) -> DataFrame:
    """(digest, component_id) of every row of `texts`, by the exact links between the members of each cell.

    `texts` (digest, doc_id) names one row of `docs` for each set, `cells` (cell, digest, n) has the sets to be compared and
    their sizes, and `sets_of` turns texts into sorted arrays of hashes. Both tables must be stored.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(texts.join(cells, "digest", "left_semi").select(F.xxhash64("doc_id"))))

    def whole(batch: pa.RecordBatch) -> dict:
        rows = np.flatnonzero(holds(wanted.value, np.asarray(batch.column("id_hash")).view(np.uint64)))
        sets = [s.tobytes() for s in sets_of(batch.column("text").take(pa.array(rows)))]
        return {"digest": pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()), "shingles": pa.array(sets, pa.binary())}

    sets = docs.select(F.xxhash64("doc_id").alias("id_hash"), "text").mapInArrow(per_batch(whole, 500), "digest binary, shingles binary")
    blocks = cells.groupBy("cell").agg(F.ceil(F.sum("n") / CELL_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.hash("digest"), F.col("blocks"))
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = cells.join(blocks, "cell").withColumn("own", own).withColumn("other", F.explode(other)) \
        .select("cell", "digest", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))

    def multiplied(table: pa.Table) -> pa.Table:
        digests = table.column("digest").to_pylist()
        links = spanning_links([np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": pa.array([digests[a] for a, _ in links], pa.binary()), "b": pa.array([digests[b] for _, b in links], pa.binary())})

    links = dealt.join(sets, "digest").groupBy("cell", "row", "column").applyInArrow(multiplied, "a binary, b binary")
    found = connected_components(links)
    wanted.destroy()
    members = stored(found.join(texts, found["node"] == texts["digest"]).select("digest", "component", "doc_id"), "members")
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return texts.join(members.join(least, "component").select("digest", "component_id"), "digest", "left") \
        .select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups(docs: DataFrame, percent: int = 80, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of `docs` (doc_id, text).

    component_id is the least id among the texts that links reach from it, itself included.
    """
    docs = docs.select("doc_id", "text")
    kind, size = docs.schema["doc_id"].dataType.simpleString(), text_size(docs)
    share = docs.sparkSession.sparkContext.broadcast
    # The filter decides the order only. Its first limit keeps the shingles that reach it fewer than its bits:
    # each of them takes that many places in the text, of seven bytes or so.
    limits = [max(2, size >> FILTER_BITS + 2) * 8 ** k for k in range(4)]
    often = share(frequent_filter(docs.select("text"), lambda b: _gathered(b, lambda part: shingle_sets(part.column("text"), shingle)), limits, size))

    def first_shingles(hashes: np.ndarray) -> bytes:
        count = len(hashes) - _least_shared(len(hashes), percent) + _common(len(hashes))
        return hashes[np.argsort(frequency_levels(often.value, hashes, len(limits)), kind="stable")[:count]].tobytes()

    def described(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column("text"), shingle)
        return {"doc_id": batch.column("doc_id"), "n": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "first": [first_shingles(s) if len(s) else b"" for s in sets]}

    described_docs = stored(docs.mapInArrow(per_batch(described, 500), f"doc_id {kind}, n long, digest binary, first binary"), "shingle-sets")
    often.destroy()
    texts = stored(described_docs.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    cells = stored(_cells(described_docs.where("n > 0"), texts, percent), "cells")

    groups = groups_in_cells(docs, texts, cells, lambda column: shingle_sets(column, shingle), percent)
    return described_docs.join(groups, "digest", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
