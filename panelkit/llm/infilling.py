"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts fall between units: runs of ASCII letters and single other characters (`unit="word"`),
or single characters. Which units, and the form of the output, follow from a
digest of the seed and the document's id, so a rerun gives the same texts.

The work is done on UTF-8 bytes. An index of exceptions holds only the multibyte
characters: where each starts, and how many bytes more than characters precede it. A binary search in it
converts a cut between characters and bytes; ASCII text adds nothing to the index.

NULL and empty texts, and texts that already contain a mark, stay as they are
(form `plain`). Rows without an id are cut like a document whose id is the empty text; rows with
equal ids and texts get equal outputs.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.store import per_batch

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class Exceptions(NamedTuple):
    """The multibyte characters of a text."""

    starts: np.ndarray  # first byte of each
    excess: np.ndarray  # bytes beyond one per character, before the k-th of them; one entry more than starts

    @classmethod
    def of(cls, data: np.ndarray) -> Exceptions:
        starts = np.flatnonzero(data >= 0xC0)
        lead = data[starts]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        return cls(starts, np.concatenate([[0], np.cumsum(extra)]))

    def characters(self, cut):
        """Characters before a byte cut that lies between two characters."""
        return cut - self.excess[np.searchsorted(self.starts, cut)]

    def bytes(self, cut):
        """Bytes before the cut that follows `cut` characters."""
        return cut + self.excess[np.searchsorted(self.starts - self.excess[:-1], cut)]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """First byte of every run of ASCII letters and of every other character."""
    letter = ((data | 0x20) - np.uint8(97)) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def draws(seed: int, doc_id) -> list[int]:
    """Four numbers below 2^32 that depend only on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def rearranged(text: bytes, numbers: list[int], unit: str, plain_share: int, spm_share: int) -> tuple:
    """(output, form, units, prefix_chars, middle_chars) of one text."""
    data = np.frombuffer(text, np.uint8)
    index = Exceptions.of(data)
    starts = unit_starts(data) if unit == "word" else None
    n = int(index.characters(len(text))) if starts is None else len(starts)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= 100 - plain_share:
        return text, "plain", n, None, None
    cuts = np.sort([numbers[0] % (n + 1), numbers[1] % (n + 1)])
    at = index.bytes(cuts) if starts is None else np.append(starts, len(text))[cuts]
    first, second = index.characters(at).tolist()
    a, b = at.tolist()
    if numbers[3] % 100 < spm_share:
        form, output = "spm", SUFFIX + text[b:] + PREFIX + text[:a] + MIDDLE + text[a:b]
    else:
        form, output = "psm", PREFIX + text[:a] + SUFFIX + text[b:] + MIDDLE + text[a:b]
    return output, form, n, first, second - first


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "word", plain_share: int = 10, spm_share: int = 20) -> DataFrame:
    """(doc_id, output, form, n, prefix_chars, middle_chars) of every row of `docs` (doc_id, text).

    `plain_share` percent of the texts stay as they are; of the others `spm_share` percent
    begin with the suffix (`spm`), the rest with the prefix (`psm`). `n` counts units.
    """
    def cut(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        rows = [rearranged(t or b"", draws(seed, i), unit, plain_share, spm_share)
                for i, t in zip(batch.column("doc_id").to_pylist(), texts)]
        output, form, n, prefix, middle = zip(*rows)
        return {"doc_id": batch.column("doc_id"), "output": pa.array(output, pa.binary()).cast(pa.string()),
                "form": pa.array(form, pa.string()), "n": pa.array(n, pa.int64()),
                "prefix_chars": pa.array(prefix, pa.int64()), "middle_chars": pa.array(middle, pa.int64())}
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_batch(cut, 500), f"doc_id {kind}, output string, form string, n long, prefix_chars long, middle_chars long")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output; the marks separate exactly its parts."""
    part = F.split(output, "<[PSM]>", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])) \
        .otherwise(F.concat(part[2], part[3], part[1]))
