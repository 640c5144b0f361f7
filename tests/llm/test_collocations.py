"""Collocations against direct counting on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from panelkit.llm import collocations
from panelkit.llm.ngrams import FILTER_BITS, HashFilter


def expected(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        totals[lang] += 0
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {}
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    for (lang, words), a in frequent.items():
        score, k = min((2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words)))
        inside = any(len(w) > len(words) and b * 100 >= a * 80 and any(w[i:i + len(words)] == words for i in range(len(w)))
                     for (other, w), b in frequent.items() if other == lang)
        if not inside:
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, group in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(group)[:top], 1)]


def test_equals_direct_counting(spark):
    rng = random.Random(4)
    words = ["New", "york", "city", "the", "of", "a", "Über", "ünder", "x y", "\x1c", "漢字", "the", "the", "--"]
    rows = [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ".", "\r"])
                                                          for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", None), ("en", "the the the the the the"), ("de", "in new york city"), ("de", "in new york city")] * 8
    rows += [("long", "again and " * 20_000)]
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, count int").repartition(7)
    for min_count, top, shards in [(8, 2000, 4), (30, 10, 7)]:
        got = collocations.collocations(docs, min_count=min_count, top=top, shards=shards).collect()
        assert sorted(map(tuple, got)) == sorted(expected(rows, min_count, top))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_counts_of_longer_phrases_are_sent_as_keys():
    """However many phrases are frequent, a phrase of several words takes 21 bytes of its block; only single words are spelled out."""
    words = b"in new york city \xff in new york city".split()
    everything = HashFilter(np.full(1 << FILTER_BITS - 3, 255, np.uint8))
    batch = collocations.counted_runs("en", words, 4, everything, 3)
    entries = sum(len(b) for b in batch.column("sizes").to_pylist())
    assert entries == 1 + 4 + 3 + 2 + 1
    assert sum(len(b) for c in ("sizes", "starts", "ends", "counts") for b in batch.column(c).to_pylist()) == 21 * entries
    assert sorted(w for b in batch.column("spelled").to_pylist() for w in b.split(b"\xff") if w) == [b"city", b"in", b"new", b"york"]


def test_words_that_name_another_language(spark):
    rows = [("de", "berg en tal"), ("en", "hill de vale")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs, min_count=8).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 8, 2000))
