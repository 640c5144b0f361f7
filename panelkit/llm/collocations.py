"""Phrases whose words belong together, by language.

Phrases are runs of words within a piece of text between punctuation marks. They are
mined in two passes. The first deals the corpus into shards and mines each one completely, at a
support lowered to the shard's share: a phrase that is frequent overall is frequent in at
least one of them. The phrases found in any shard are the candidates, which the second pass
counts over all documents. It names words by 64-bit keys and longer phrases by two of them; only
phrases that are frequent overall are then written out, from their words.

A phrase's score compares its count with those of its two parts, at the cut where they
explain it best. Phrases that mostly occur inside one longer phrase are left out.

NULL texts are empty, rows without a language count as `und`, and repeated rows count each time.
Texts are read whole; a task holds one text or CHUNK_BYTES of shorter ones at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.ngrams import PART_BYTES, HashFilter, frequent_filter, holds, numbered, text_size
from panelkit.llm.store import stored

CHUNK_BYTES = 4 << 20
BREAK = b"\xff"  # never part of UTF-8
# Lower-cases A-Z, makes tabs spaces, and marks the ends of pieces.
_TABLE = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Copies of a single word's count, so that the phrases with one very common word meet it in several tasks.
COPIES = 16


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) of many texts at a time; pieces are separated by BREAK."""
    texts, size = defaultdict(list), 0

    def full() -> Iterator[tuple[str, list[bytes]]]:
        for lang, group in texts.items():
            yield lang, BREAK.join(group).translate(_TABLE).replace(BREAK, b" \xff ").split()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            text = text.as_py()
            texts[lang].append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from full()
                texts, size = defaultdict(list), 0
    yield from full()


def language_key(lang: str) -> int:
    """What the keys of a language's words are combined with; no word has this hash, not even the language's own name."""
    return xxhash.xxh3_64_intdigest(BREAK + lang.encode())


def longer_keys(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of the phrases that continue those with the keys `starts` by the words with the keys `ends`."""
    keys = starts * np.uint64(0x9E3779B97F4A7C15) + ends
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(29)


def runs(lang: str, words: list[bytes], max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
    """(first words within pieces, keys at all places, all words' numbers, distinct words) of the runs of 1 to `max_words` words."""
    numbers, distinct, hashes = numbered(words)
    hashes ^= np.uint64(language_key(lang))
    breaks = np.cumsum(np.append(0, numbers == (distinct.index(BREAK) if BREAK in distinct else -1)))
    single = keys = hashes[numbers]
    for size in range(1, min(max_words, len(words)) + 1):
        if size > 1:
            keys = longer_keys(keys[:-1], single[size - 1:])
        yield np.flatnonzero(breaks[size:] == breaks[:-size]), keys, numbers, distinct


def phrase_keys(sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The keys of phrases named by `starts` and `ends`; a single word's key is its start."""
    return np.where(sizes < 2, starts, longer_keys(starts, ends))


def counted_runs(lang: str, words: list[bytes], max_words: int, candidates: HashFilter, parts: int) -> pa.RecordBatch:
    """Counts of the candidates among the runs of `words`, in one block per part of the keys.

    Only single words are written out. A longer phrase is named by the key of all its words but the last (`starts`) and the
    key of the last one (`ends`), so its entry stays small however many phrases are frequent.
    """
    # the number of all words counts as a phrase without words
    sizes, spelled = [np.zeros(1, np.uint8)], [b""]
    starts, ends = [np.full(1, language_key(lang), np.uint64)], [np.zeros(1, np.uint64)]
    counts = [np.full(1, len(words) - words.count(BREAK))]
    single = before = None
    for size, (at, keys, numbers, distinct) in enumerate(runs(lang, words, max_words), 1):
        at = at[holds(candidates, keys[at])]
        _, first, count = np.unique(keys[at], return_index=True, return_counts=True)
        at = at[first]
        if size == 1:
            single = keys
            spelled += [distinct[k] for k in numbers[at].tolist()]
        sizes.append(np.full(len(at), size, np.uint8))
        starts.append(keys[at] if size == 1 else before[at])
        ends.append(np.zeros(len(at), np.uint64) if size == 1 else single[at + size - 1])
        counts.append(count)
        before = keys
    sizes, starts, ends, counts = map(np.concatenate, (sizes, starts, ends, counts))
    part = ((phrase_keys(sizes, starts, ends) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    filled = np.flatnonzero(np.diff(bounds)).tolist()
    short = order[order < len(spelled)]
    spelled, short = [spelled[k] for k in short.tolist()], np.searchsorted(part[short], np.arange(parts + 1))

    def blocks(values: np.ndarray, kind: str) -> pa.Array:
        values = values[order].astype(kind)
        return pa.array([values[bounds[k]:bounds[k + 1]].tobytes() for k in filled], pa.binary())

    return pa.RecordBatch.from_pydict({
        "part": pa.array(filled, pa.int64()), "lang": pa.array([lang] * len(filled), pa.string()),
        "sizes": blocks(sizes, "u1"), "starts": blocks(starts, "<u8"), "ends": blocks(ends, "<u8"), "counts": blocks(counts, "<u4"),
        "spelled": pa.array([BREAK.join(spelled[short[k]:short[k + 1]]) for k in filled], pa.binary())})


def summed(table: pa.Table, min_count: int) -> pa.Table:
    """The phrases of one part of the keys that occur `min_count` times or more, and the numbers of all words."""
    sizes, starts, ends, counts = (np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in table.column(name)])
                                   for name, kind in (("sizes", "u1"), ("starts", "<u8"), ("ends", "<u8"), ("counts", "<u4")))
    keys = phrase_keys(sizes, starts, ends)
    order = np.lexsort((starts, keys))
    first = np.flatnonzero(np.append(True, (np.diff(keys[order]) != 0) | (np.diff(starts[order]) != 0)))
    total = np.add.reduceat(counts[order].astype(np.int64), first)
    at = order[first]
    kept = (total >= min_count) | (sizes[at] == 0)
    at, total = at[kept], total[kept]
    spelled = []
    for lang, block, size in zip(table.column("lang").to_pylist(), table.column("spelled").to_pylist(), table.column("sizes")):
        if size.as_buffer()[0] < 2:  # the shortest come first
            spelled += [(lang, word.decode()) for word in block.split(BREAK)]
    place = np.cumsum(sizes < 2) - 1
    names = [spelled[k] if short else (None, None) for k, short in zip(place[at].tolist(), (sizes[at] < 2).tolist())]
    return pa.table({"lang": pa.array([n[0] for n in names], pa.string()), "phrase": pa.array([n[1] for n in names], pa.string()),
                     "words": sizes[at].astype(np.int32), "start": starts[at].view(np.int64), "end": ends[at].view(np.int64),
                     "key": keys[at].view(np.int64), "count": total})


def _spelled(phrases: DataFrame, shorter: DataFrame, part: str, name: str, copies: int = 1) -> DataFrame:
    """`phrases` with the language and words of the shorter phrase whose key is in column `part` as `name`."""
    words = shorter.select(F.col("key").alias(part), F.struct("lang", "phrase").alias(name), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    return phrases.withColumn("copy", F.pmod(F.hash("start", "end"), F.lit(copies))).join(words, [part, "copy"]).drop("copy")


def count_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, shards: int = 4) -> DataFrame:
    """(lang, phrase, words, count) of every phrase of up to `max_words` words that occurs `min_count` times
    or more in a language. A row with the empty phrase and no words holds the language's number of words.
    The rows are stored, so they can be read several times."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for lang, words in chunks(batches):
            yield np.concatenate([np.zeros(0, np.uint64), *(keys[at] for at, keys, _, _ in runs(lang, words, max_words))])

    size = text_size(texts)
    # with equal shares, a phrase below this support in every shard stays below min_count in all of them
    candidates = frequent_filter(texts, mined, [-(-min_count // shards)], size, shards)
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    parts = size // (2 * PART_BYTES) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in chunks(batches):
            yield counted_runs(lang, words, max_words, shared.value, parts)

    found = texts.mapInArrow(counted, "part long, lang string, sizes binary, starts binary, ends binary, counts binary, spelled binary") \
        .groupBy("part").applyInArrow(lambda table: summed(table, min_count),
                                      "lang string, phrase string, words int, start long, end long, key long, count long")
    found = stored(found, "phrase-keys")
    # the parts of a frequent phrase are frequent too, so each length is written out from the one before
    single = shorter = found.where("words = 1").select("lang", "phrase", "words", "count", "key")
    counts = found.where("words < 2").select("lang", "phrase", "words", "count")
    for n in range(2, max_words + 1):
        ends = _spelled(found.where(F.col("words") == n).drop("lang", "phrase"), single, "end", "last", COPIES)
        spelled = _spelled(ends, shorter, "start", "first", COPIES if n == 2 else 1)
        shorter = stored(spelled.select("last.lang", F.concat_ws(" ", "first.phrase", "last.phrase").alias("phrase"), "words", "count", "key"),
                         f"phrases-{n}")
        counts = counts.unionByName(shorter.drop("key"))
    return counts


def _with_count(cuts: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """`cuts` with the count of the phrase in column `part` as `name`."""
    single = F.col("words") == 1
    copies = counts.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("count").alias(name),
                                              F.explode(F.sequence(F.lit(0), F.when(single, COPIES - 1).otherwise(0))).alias("copy"))
    copy = F.when(F.instr(part, " ") == 0, F.pmod(F.hash("phrase"), F.lit(COPIES))).otherwise(0)
    return cuts.withColumn("copy", copy).join(copies, ["lang", part, "copy"]).drop("copy")


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000, shards: int = 4) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    `a` counts the phrase, `l` and `r` its two parts at the cut with the lowest score (the first such cut), and `n` all
    words of the language. The score is floor(2000000 * a / (l + r)). A phrase is left out
    when a longer one that contains it is at least 0.8 times as frequent.
    """
    counts = count_phrases(docs, min_count, max_words, shards)
    words, size = F.split("phrase", " "), F.col("words")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
                F.array_join(F.slice(words, F.col("k") + 1, size), " ").alias("rest"))
    counted = _with_count(_with_count(cuts, counts, "first", "l"), counts, "rest", "r")
    lowest = counted.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda k: F.array_join(F.slice(words, k, n), " "))))
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left") \
        .where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
