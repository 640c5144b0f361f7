"""License notices in texts, by fixed phrases and an exact set-similarity join with templates.

Words are runs of ASCII letters (lower-cased), digits and characters beyond
ASCII. Three phrases are reported wherever their words stand consecutively.
Beyond them, every text block (a line, or a paragraph of several lines) is
joined with a table of license notices: a block matches when it holds at least
`threshold` of a notice's distinct words.

The join is exact: words are ordered by how many blocks of the whole corpus hold
them, rarest first; a matching block must hold one of the first words of the
notice in that order (prefix filter), have enough words of notices (length filter), and
from the first shared word on both sides must have enough words left (positional
filter). Survivors are compared in full, and every block that reaches the threshold is
reported. The templates are a fixed short table, so each task holds them; the corpus is never shuffled.

Relatives such as two versions of one license share most words. Where a block matches
both, the words that tell them apart decide which one gives the label.

NULL and empty texts have no words, no labels and a score of 0. Repeated rows each get
their result. The time grows in proportion to a text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.store import per_batch, texts_of

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, words that tell the license from its relatives, and the notice as it is commonly printed.
TEMPLATES = (
    ("mit", "permission charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files, to deal in the Software without restriction"),
    ("mit", "substantial portions", "The above copyright notice and this permission notice shall be included in all copies or substantial "
     "portions of the Software"),
    ("apache-2", "apache license 2", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "bsd license", "Use of this source code is governed by a BSD style license"),
    ("bsd", "redistribution binary", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("gpl-2", "gnu general 2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3", "gnu general 3", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl-3", "gnu lesser 3", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("mpl-2", "mozilla 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "cc nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "creative noncommercial", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
     "License"),
    ("cc-by-sa", "creative sharealike", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0", "cc0", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal"),
)

# Keeps line feeds, lower-cases A-Z, keeps digits and bytes beyond ASCII, and turns the rest into spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256)).lower()


def _folded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD)


def _blocks(folded: bytes) -> Iterator[list[bytes]]:
    """The words of every line, and of every paragraph of several lines."""
    paragraph: list[list[bytes]] = []
    for line in folded.split(b"\n"):
        words = line.split()
        if words:
            yield words
            paragraph.append(words)
        else:
            if len(paragraph) > 1:
                yield [w for x in paragraph for w in x]
            paragraph = []
    if len(paragraph) > 1:
        yield [w for x in paragraph for w in x]


def _template_words() -> list[tuple[str, frozenset, frozenset]]:
    return [(label, frozenset(_folded(key).split()), frozenset(_folded(notice).split())) for label, key, notice in TEMPLATES]


def word_ranks(docs: DataFrame) -> dict[bytes, int]:
    """Rank of every template word by the number of blocks of `docs` that hold it, rarest first."""
    vocabulary = frozenset().union(*(words for _, _, words in _template_words()))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in texts_of(batch.column("text")):
                for words in _blocks(_folded(text)):
                    seen.update(vocabulary.intersection(words))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "blocks": pa.array(list(seen.values()), pa.int64())})

    rows = docs.select("text").mapInArrow(counts, "word binary, blocks long").groupBy("word").agg(F.sum("blocks").alias("n")).collect()
    seen = {bytes(r["word"]): r["n"] for r in rows}  # at most one row per template word
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (seen.get(w, 0), w)))}


class NoticeIndex:
    """The templates in global word order, indexed by their prefix words."""

    def __init__(self, ranks: dict[bytes, int], threshold: float):
        self.ranks, self.threshold = ranks, threshold
        self.notices = _template_words()
        self.prefixes: dict[bytes, list[tuple[int, int, int]]] = {}
        for number, (_, _, words) in enumerate(self.notices):
            needed = math.ceil(threshold * len(words) - 1e-9)
            for position, word in enumerate(sorted(words, key=ranks.__getitem__)[:len(words) - needed + 1]):
                self.prefixes.setdefault(word, []).append((number, position, needed))
        self.first_words = frozenset(self.prefixes)

    def matches(self, block: list[bytes]) -> dict[int, float]:
        """Containment of every notice of which the block holds at least the threshold, by the notice's number."""
        if self.first_words.isdisjoint(block):
            return {}
        held = sorted(self.ranks.keys() & set(block), key=self.ranks.__getitem__)  # other words are in no notice
        tried, found = set(), {}
        for at, word in enumerate(held):
            for number, position, needed in self.prefixes.get(word, ()):
                words = self.notices[number][2]
                if number in tried:
                    continue
                tried.add(number)
                # this is the first word they share, so the others follow it on both sides
                if min(len(held) - at, len(words) - position) >= needed and (both := len(words.intersection(held))) >= needed:
                    found[number] = both / len(words)
        return found

    def labels(self, block: list[bytes]) -> dict[str, float]:
        """Label and containment of the matching notices, without those that only resemble another one in the block."""
        found, best = self.matches(block), {}
        if not found:
            return best
        held = {n: self.notices[n][2].intersection(block) for n in found}
        told = {n for n in found if self.notices[n][1].issubset(block)}
        for number, share in found.items():
            own, label = held[number], self.notices[number][0]
            covered = any(own < held[n] or number not in told and len(own & held[n]) >= self.threshold * len(own) for n in told)
            if not covered:
                best[label] = max(share, best.get(label, 0.0))
        return best


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(word index, label) of every place where the words of a phrase stand consecutively."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at, word, counted = joined.find(wanted), 0, 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            found.append((word, label))
            at = joined.find(wanted, at + 1)
    return sorted(found)


SCHEMA = "n_words long, places array<struct<word:long,label:string>>, notices array<struct<label:string,containment:double>>"


def scan_licenses(docs: DataFrame, ranks: dict[bytes, int], threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_words, places, notices) for every row of `docs` (doc_id, text)."""
    def scanned(batch: pa.RecordBatch) -> dict:
        index, out = NoticeIndex(ranks, threshold), {"n_words": [], "places": [], "notices": []}
        for text in texts_of(batch.column("text")):
            folded = _folded(text)
            words, best = folded.split(), {}
            for block in _blocks(folded):
                for label, share in index.labels(block).items():
                    best[label] = max(share, best.get(label, 0))
            out["n_words"].append(len(words))
            out["places"].append([{"word": i, "label": label} for i, label in phrase_places(words)])
            out["notices"].append([{"label": label, "containment": x} for label, x in sorted(best.items())])
        kinds = {"n_words": pa.int64(), "places": pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])),
                 "notices": pa.list_(pa.struct([("label", pa.string()), ("containment", pa.float64())]))}
        return {"doc_id": batch.column("doc_id")} | {k: pa.array(v, kinds[k]) for k, v in out.items()}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_batch(scanned), f"doc_id {kind}, {SCHEMA}")
