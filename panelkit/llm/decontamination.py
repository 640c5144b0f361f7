"""Documents that hold benchmark items, found by latent semantic retrieval and checked word by word.

Texts are cut into overlapping passages of WINDOW words, and for shorter items of
about their length. Words are weighted by how few passages of the whole corpus
hold them. A randomised singular value decomposition, whose matrix
products run in Spark tasks, gives a latent space in which the passages of the
corpus are compared with those of the benchmark by cosine, in proportion to the
share of the benchmark passage that the space keeps. Passages above `min_cosine`
are candidates, all of them. A candidate counts when the longest common
subsequence of words covers `min_overlap` of the item; one that covers only
`min_paraphrase` counts when the item's answer, its last words, stands there too.
Items that stand word for word in a text are also looked up by their first words,
so they are found whatever surrounds them.

The space is fitted on the benchmark and a bounded sample of documents; words are
counted in all documents, and every passage of every document is searched. A
passage whose words outside the benchmark's vocabulary leave too little weight for
the cosine is skipped before any vector is formed, which loses nothing. The benchmark is searched in blocks of
`block` items, so each task holds a bounded part of it. Only word counts are shuffled.

NULL and empty texts match nothing, and items without words match no text.
Repeated items are reported once each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.store import bounded_sample, per_batch, stored, texts_of

WINDOW = 32
STEP = WINDOW // 2
WINDOWS = (4, 8, 16, WINDOW)  # an item is searched with the least that holds it
OPENING = 4  # words by which copies of an item are looked up
ANSWER_WORDS = 5
SLICE = 1024
_PLACES = np.random.default_rng(5).integers(0, 1 << 63, OPENING, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Letters and digits stay, other ASCII characters separate words.
_SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(_SEPARATED).split()


def word_places(item: list[bytes]) -> dict[bytes, int]:
    """The places of each word of `item`, one bit per place."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    return places


def common_subsequence(item: list[bytes], text: list[bytes], places: dict[bytes, int] | None = None, least: float = 0) -> int:
    """Length of the longest common subsequence, with one bit per word of `item`; 0 if it is certainly below `least`.

    `places` are the item's `word_places`, for callers that compare it with many texts.
    """
    hits = [*filter(None, map((places or word_places(item)).get, text))]
    # no subsequence is longer than the item's places whose word occurs; different words have different bits
    if len(hits) < least or sum(set(hits)).bit_count() < least:
        return 0
    everything = (1 << len(item)) - 1
    state = everything
    for mask in hits:
        hit = state & mask
        state = (state + hit | state - hit) & everything
    return len(item) - state.bit_count()


@dataclass
class WordWeights:
    """Inverse passage frequencies over the whole corpus."""

    known: dict[bytes, float]
    other: float  # for all other words: not above the weight of any of them


def word_weights(docs: DataFrame, wanted: frozenset[bytes], most: int = 20_000) -> WordWeights:
    """Weights of the `wanted` words and of the `most` most frequent others, counted in all of `docs` (text).

    The rarer words share the least weight that one of them can have. That makes
    passages look closer to an item than they are, never farther.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "wanted": [w in wanted for w in seen],
                                               "n": pa.array(list(seen.values()), pa.int64())})

        seen: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch.column("text")):
                words = words_of(text)
                seen.update(chain.from_iterable(set(words[k:k + WINDOW]) for k in range(0, len(words), WINDOW)))
                seen[b""] += -(-len(words) // WINDOW)  # no word is empty: the number of passages
                if len(seen) > 500_000:
                    yield rows()
                    seen.clear()
        if seen:
            yield rows()

    counts = stored(docs.select("text").mapInArrow(counted, "word binary, wanted boolean, n long")
                    .groupBy("word", "wanted").agg(F.sum("n").alias("n")), "word-counts")
    least, held = 1, 0
    for n, words in sorted(((r["n"], r["count"]) for r in counts.where(~F.col("wanted") & (F.col("word") != b"")).groupBy("n").count().collect()), reverse=True):
        held += words
        if held > most:
            least = n + 1
            break
    found = {bytes(r["word"]): r["n"] for r in counts.where(F.col("wanted") | (F.col("n") >= least) | (F.col("word") == b"")).collect()}
    total = found.pop(b"", 0)
    weight = lambda n: float(np.log((total + 2) / (n + 1)))
    return WordWeights({w: weight(found.get(w, 0)) for w in wanted | found.keys()}, weight(least - 1))


@dataclass
class Passages:
    """Passages of the items searched with one window length."""

    window: int
    vectors: np.ndarray  # per word of the items: its weighted place in the latent space; last row zero
    places: np.ndarray | None  # the passages, scaled so that a text passage of unit length gives the cosine; None: part of `vectors`
    owners: np.ndarray  # item number of each passage


@dataclass
class LatentIndex:
    """Benchmark items with their passages in the latent space."""

    items: list[tuple[int, list[bytes]]]
    vocabulary: dict[bytes, int]  # the items' `size` words first, then those of the corpus
    size: int
    weights: np.ndarray  # per word; the one at `size` is for all other words
    passages: list[Passages]
    openings: dict[int, dict[int, list[int]]]  # number of words -> code of an item's first words -> item numbers


def _passage_starts(n: int) -> range:
    return range(0, max(n - STEP, 1), STEP)


def _sums(values: np.ndarray, rows: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` owners, the sum of the rows of `values` that it holds."""
    order = np.argsort(owners, kind="stable")
    found, first, counts = np.unique(owners[order], return_index=True, return_counts=True)
    total = np.zeros((size, values.shape[1]), values.dtype)
    many = counts > 32
    for owner, start, count in zip(found[many], first[many], counts[many]):
        total[owner] = values[rows[order[start:start + count]]].sum(axis=0)
    # of the others, each step takes one row of every owner that has one left
    found, first, counts = found[~many], first[~many], counts[~many]
    for turn in range(counts.max(initial=0)):
        left = counts > turn
        total[found[left]] += values[rows[order[first[left] + turn]]]
    return total


def _gram_product(passages: list[np.ndarray], scales: np.ndarray, thin: np.ndarray) -> np.ndarray:
    """The passages' incidence matrix, transposed, times itself times `thin`."""
    words, owners = np.concatenate(passages), np.repeat(np.arange(len(passages)), [len(p) for p in passages])
    sums = _sums(thin, words, owners, len(passages)) * (scales * scales).astype(np.float32)[:, None]
    return _sums(sums, owners, words, len(thin))


def _latent_space(rows: DataFrame, weights: np.ndarray, rank: int, passes: int) -> np.ndarray:
    """Leading right singular vectors of the weighted passages in `rows` (words array<int>, scale double).

    Each pass multiplies a thin matrix by the passages and back in the tasks. The tasks' parts are summed there
    too, in slices of SLICE words, so the driver gets one vocabulary-sized matrix however many tasks there are.
    """
    size = len(weights) - 1
    basis = np.random.default_rng(11).standard_normal((size, min(rank + 8, size)))
    for _ in range(passes):
        basis = np.linalg.qr(basis)[0]
        thin = (basis * weights[:-1, None]).astype(np.float32)

        def multiplied(batches: Iterator[pa.RecordBatch], thin: np.ndarray = thin) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(thin)
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    total += _gram_product([np.array(w, np.int32) for w in part.column("words").to_pylist()], np.asarray(part.column("scale")), thin)
            starts = range(0, len(total), SLICE)
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(starts)), pa.int32()), "part": [total[k:k + SLICE].tobytes() for k in starts]})

        def summed(table: pa.Table) -> pa.Table:
            parts = (np.frombuffer(b.as_buffer(), np.float32) for b in table.column("part"))
            return pa.table({"slice": table.column("slice")[:1], "part": [sum(parts).tobytes()]})

        schema = "slice int, part binary"
        parts = rows.mapInArrow(multiplied, schema).groupBy("slice").applyInArrow(summed, schema).collect()
        total = np.concatenate([np.frombuffer(r["part"], np.float32) for r in sorted(parts, key=lambda r: r["slice"])])
        basis = total.reshape(thin.shape) * weights[:-1, None]
    left, _, _ = np.linalg.svd(basis, full_matrices=False)
    return left[:, :rank]


def _codes(ids: np.ndarray, size: int) -> np.ndarray:
    """One number for every `size` consecutive words."""
    n = max(len(ids) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += (ids[k:k + n] + 1).astype(np.uint64) * _PLACES[k]
    return total


def fit_index(sample: DataFrame, items: list[tuple[int, list[bytes]]], known: WordWeights, rank: int, passes: int = 3) -> LatentIndex:
    """The latent space and the items' passages in it. `sample` (text) is a bounded part of the corpus."""
    own_words = sorted({w for _, words in items for w in words})
    vocabulary = {w: i for i, w in enumerate(own_words)}
    weights = np.array([known.known[w] for w in own_words] + [known.other])

    def cut(batch: pa.RecordBatch) -> dict:
        rows = []
        for text in texts_of(batch.column("text")):
            words = words_of(text)
            rows += [[i for i in map(vocabulary.get, words[k:k + WINDOW]) if i is not None] for k in _passage_starts(len(words))]
        return {"words": pa.array(rows, pa.list_(pa.int32()))}

    passages = sample.mapInArrow(per_batch(cut), "words array<int>").persist()
    try:
        total = passages.count()
        queries = [(i, words[k:k + WINDOW]) for i, (_, words) in enumerate(items) for k in _passage_starts(len(words)) if words]
        numbered = [[vocabulary[w] for w in words] for _, words in queries]
        # the items weigh as much as the sample, so that their own words shape the space
        own = sample.sparkSession.createDataFrame([(x, float(np.sqrt(total / len(numbered) + 1))) for x in numbered],
                                                  "words array<int>, scale double")
        rows = passages.where(F.size("words") > 0).select("words", F.lit(1.0).alias("scale")).unionByName(own).coalesce(8)
        space = _latent_space(rows, weights, rank, passes)
    finally:
        passages.unpersist()
    vectors = np.vstack([space * weights[:-1, None], np.zeros(space.shape[1])]).astype(np.float32)
    found = np.array([vectors[x].sum(axis=0) for x in numbered])
    full = np.array([np.sqrt((weights[x] ** 2).sum()) for x in numbered])
    found = (found * (full / np.maximum((found ** 2).sum(axis=1), 1e-9))[:, None]).astype(np.float32)
    owners = np.array([i for i, _ in queries])
    windows = np.array([next((w for w in WINDOWS if len(items[i][1]) <= w), WINDOW) for i in owners])
    groups = []
    for window in sorted(set(windows.tolist())):
        places = found[windows == window]
        small = len(places) < vectors.shape[1]  # then the products with all passages are shorter than the vectors
        groups.append(Passages(window, vectors @ places.T if small else vectors, None if small else places, owners[windows == window]))
    openings: dict[int, dict[int, list[int]]] = {}
    for i, (_, words) in enumerate(items):
        first = np.array([vocabulary[w] for w in words[:OPENING]], np.int32)
        openings.setdefault(len(first), {}).setdefault(int(_codes(first, len(first))[0]), []).append(i)
    size = len(own_words)
    others = [w for w in known.known if w not in vocabulary]
    vocabulary = vocabulary | {w: i for i, w in enumerate(others, size + 1)}
    return LatentIndex(items, vocabulary, size, np.concatenate([weights, [known.known[w] for w in others]]).astype(np.float32), groups, openings)


@dataclass
class _Numbered:
    """The word numbers of several texts, each from a new multiple of STEP on."""

    ids: np.ndarray
    starts: np.ndarray
    square: np.ndarray  # squared weight per word, zero between texts

    @classmethod
    def of(cls, index: LatentIndex, texts: list[list[bytes]]) -> _Numbered:
        padded = np.array([-(-len(t) // STEP) * STEP for t in texts], np.int64)
        starts = np.concatenate([[0], np.cumsum(padded)])
        ids = np.full(int(starts[-1]) + STEP, index.size, np.int32)
        square = np.zeros(len(ids), np.float32)
        for words, at in zip(texts, starts):
            ids[at:at + len(words)] = np.fromiter(map(index.vocabulary.get, words, repeat(index.size)), np.int32, len(words))
            square[at:at + len(words)] = 1
        square *= index.weights[ids] ** 2
        return cls(np.minimum(ids, index.size), starts, square)


def _candidates(group: Passages, texts: _Numbered, min_cosine: float) -> Iterator[tuple[int, int, int, float]]:
    """(text number, first word, item number, cosine) of every passage close to a benchmark passage."""
    other, step = len(group.vectors) - 1, group.window // 2
    known = np.where(texts.ids < other, texts.square, 0).reshape(-1, step).sum(axis=1)
    whole = texts.square.reshape(-1, step).sum(axis=1)
    owner = np.repeat(np.arange(len(texts.starts)), np.diff(texts.starts, append=len(texts.ids)) // step)
    joined = owner[1:] == owner[:-1]
    known, whole = known[:-1] + known[1:] * joined, whole[:-1] + whole[1:] * joined
    at = np.flatnonzero((known > 0) & (known >= min_cosine ** 2 * whole))
    halves = texts.ids.reshape(-1, step)
    for k in range(0, len(at), 2048):
        part = at[k:k + 2048]
        # neighbouring passages share a half, which is summed once
        used, place = np.unique([part, np.where(joined[part], part + 1, len(halves) - 1)], return_inverse=True)
        sums = np.zeros((len(used), group.vectors.shape[1]), np.float32)
        for words in halves[used].T:
            sums += group.vectors[words]
        first, second = place.reshape(2, -1)
        cosine = sums[first] + sums[second]
        if group.places is not None:
            cosine = cosine @ group.places.T
        cosine /= np.sqrt(whole[part])[:, None]
        for row, passage in zip(*np.nonzero(cosine >= min_cosine)):
            text = int(owner[part[row]])
            yield text, int(part[row] * step - texts.starts[text]), int(group.owners[passage]), float(cosine[row, passage])


def _copies(index: LatentIndex, numbered: _Numbered, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
    """(text number, first word, item number) of every place where an item stands word for word."""
    for size, items in index.openings.items():
        codes = _codes(numbered.ids, size)
        wanted = np.zeros(1 << 16, bool)
        wanted[np.fromiter(items, np.uint64, len(items)) >> np.uint64(48)] = True
        for at in np.flatnonzero(wanted[codes >> np.uint64(48)]).tolist():
            for item in items.get(int(codes[at]), ()):
                text = int(np.searchsorted(numbered.starts, at, "right")) - 1
                start, words = at - int(numbered.starts[text]), index.items[item][1]
                if text < len(texts) and texts[text][start:start + len(words)] == words:
                    yield text, start, item


def _holds(text: list[bytes], answer: list[bytes]) -> bool:
    return b" " + b" ".join(answer) + b" " in b" " + b" ".join(text) + b" "


def _leaks(index: LatentIndex, texts: list[list[bytes]], min_cosine: float, min_overlap: float,
           min_paraphrase: float) -> dict[tuple[int, int], tuple[float, float, int]]:
    """(text number, item number) -> (overlap, cosine, first word) of every item that a text holds."""
    best: dict[tuple[int, int], tuple[float, float, int]] = {}
    numbered = _Numbered.of(index, texts)
    places: dict[int, dict[bytes, int]] = {}
    least = min(min_overlap, min_paraphrase)
    for group in index.passages:
        tried = set()
        for text, start, item, cosine in _candidates(group, numbered, min_cosine):
            if (text, item, start) in tried:
                continue
            tried.add((text, item, start))
            words = index.items[item][1]
            region = texts[text][max(0, start - len(words)):start + group.window + len(words)]
            if item not in places:
                places[item] = word_places(words)
            # a word less than the share, so that rounding never decides
            overlap = common_subsequence(words, region, places[item], least * len(words) - 1) / len(words)
            if overlap >= min_overlap or overlap >= min_paraphrase and _holds(region, words[-ANSWER_WORDS:]):
                best[text, item] = max((overlap, cosine, start), best.get((text, item), (0.0, 0.0, 0)))
    for text, start, item in _copies(index, numbered, texts):
        best.setdefault((text, item), (1.0, 1.0, start))  # the cosine of the item's own words
    return best


def _indexes(docs: DataFrame, benchmark: DataFrame, rank: int, sample_docs: int, block: int) -> list[LatentIndex]:
    """One index per block of benchmark items, with the same word weights and sample of at most `sample_docs` documents."""
    items = [(r["item_id"], w) for r in benchmark.select("item_id", "text").where("text is not null").orderBy("item_id", "text")
             .toLocalIterator() if (w := words_of(r["text"]))]
    if not items:
        return []
    known = word_weights(docs, frozenset(w for _, words in items for w in words))
    sample = bounded_sample(docs.where("text is not null"), "doc_id", sample_docs).select("text").repartition(6).persist()
    try:
        return [fit_index(sample, items[k:k + block], known, rank) for k in range(0, len(items), block)]
    finally:
        sample.unpersist()


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 256, min_cosine: float = 0.35, min_overlap: float = 0.8,
               min_paraphrase: float = 0.6, sample_docs: int = 3_000, block: int = 500) -> DataFrame:
    """(doc_id, item_id, overlap, cosine, first_word) for every document and benchmark item it holds.

    `overlap` is the share of the item's words in the longest common subsequence.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, overlap double, cosine double, first_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(docs, benchmark, rank, sample_docs, block):
        def searched(batch: pa.RecordBatch, index: LatentIndex = index) -> dict:
            best = _leaks(index, [words_of(t) for t in texts_of(batch.column("text"))], min_cosine, min_overlap, min_paraphrase)
            rows = [(t, index.items[i][0], *v) for (t, i), v in sorted(best.items())]
            text, item, overlap, cosine, start = zip(*rows) if rows else ((),) * 5
            return {"doc_id": batch.column("doc_id").take(pa.array(text, pa.int64())), "item_id": pa.array(item, pa.int64()),
                    "overlap": pa.array(overlap, pa.float64()), "cosine": pa.array(cosine, pa.float64()),
                    "first_word": pa.array(start, pa.int64())}

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(per_batch(searched, 250), schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 256, min_cosine: float = 0.35, min_overlap: float = 0.8,
                  min_paraphrase: float = 0.6, sample_docs: int = 3_000, block: int = 500) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, all columns unchanged, filtered where they are read."""
    kept, columns = docs, docs.columns
    for index in _indexes(docs, benchmark, rank, sample_docs, block):
        def clean(batch: pa.RecordBatch, index: LatentIndex = index) -> dict:
            best = _leaks(index, [words_of(t) for t in texts_of(batch.column("text"))], min_cosine, min_overlap, min_paraphrase)
            leaked = {text for text, _ in best}
            rows = pa.array([i for i in range(batch.num_rows) if i not in leaked], pa.int64())
            return {c: batch.column(c).take(rows) for c in columns}

        kept = kept.mapInArrow(per_batch(clean, 250), docs.schema)
    return kept
