"""Groups by shingle overlap against a comparison of all pairs on small made-up texts."""

import random
import re

import numpy as np
import pytest

from panelkit.llm import jaccard


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(texts, percent=80):
    sets = [shingles(t) for t in texts]
    groups = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and groups[i] != groups[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, groups))]


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def corpus():
    """Copies, near copies at all distances, texts from shared sections, shared passages, short and odd texts."""
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    base, passage = prose(150), prose(60)
    sections = [[" ".join(prose(15)) for _ in range(3)] for _ in range(10)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "a b c d e f", "a b c d f", " ", "É x", "é x"]
    texts += [" ".join(base)] * 5 + [edited(base, rng.randrange(9), rng) for _ in range(150)]
    texts += [" ".join(rng.choice(s) if rng.random() < 0.3 else s[0] for s in sections) for _ in range(150)]
    texts += [" ".join(prose(rng.randrange(100)) + passage + prose(rng.randrange(20))) for _ in range(80)]
    texts += [" ".join(prose(40_000))]
    return texts


@pytest.mark.parametrize("cell", [2_000_000, 3000])
def test_groups_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", cell)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, digest string, n int").repartition(5)
    got = sorted(map(tuple, jaccard.similar_groups(docs).collect()))
    assert got == expected(texts)


def test_spanning_links_join_what_all_links_join(monkeypatch):
    monkeypatch.setattr(jaccard, "COLUMNS", 7)
    monkeypatch.setattr(jaccard, "ROWS", 3)
    rng = np.random.default_rng(1)
    for percent in (50, 80, 100):
        sets = [np.unique(rng.choice(30, rng.integers(1, 25))).astype(np.uint64) + np.uint64(rng.integers(3) * 10) for _ in range(120)]
        pairs = [(i, j) for i in range(120) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))]
        found = jaccard.spanning_links(sets, percent)
        assert {(max(p), min(p)) for p in found} <= set(pairs)
        groups = lambda links: _groups(120, links)
        assert groups(found) == groups(pairs)


def _groups(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_empty_table_and_missing_ids(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b"), (3, "a b"), (None, "c d"), (None, None), (4, None)]
    got = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 1, 3), (3, 1, 3), (None, 1, None), (None, 0, None), (4, 0, 4)]))
