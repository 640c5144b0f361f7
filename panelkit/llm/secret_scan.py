"""Secrets in texts: known patterns, and random strings found by their token efficiency.

Ordinary words and identifiers are cheap for a subword tokenizer: several
characters per token. Keys and passwords are random, so their characters per
token are few. Strings of 8 or more letters, digits and key symbols are measured
that way. Set aside are known digests (a digest name before them), UUIDs, numbers,
words and identifiers made of words, and paths whose every part is one of these
or cheap for the tokenizer.

Known patterns: assignments to names such as `password`, access keys that start
with AKIA, and long runs of hexadecimal digits. Spans are code points, end
exclusive. NULL and empty texts have no spans; repeated rows each get theirs. The time
grows in proportion to a text's length.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from panelkit.llm.store import per_batch, texts_of

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
# A word with capitals only at its start or throughout, and one with numbers around it; both are too short to be told from random letters above 19 characters.
_PLAIN = re.compile(r"[A-Z]*[a-z]*|[a-z][A-Z]*")
_NUMBERED = re.compile(r"\d*(?:[A-Z]*[a-z]*|[a-z][A-Z]*)\d*")
_JOINTS = re.compile(r"[-_+=]+")
LONG = 20
_UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", re.I)
_DIGEST_NAME = re.compile(r"(md5|sha-?(1|224|256|384|512)|checksum|digest|integrity|commit|etag)\W{0,4}$", re.I)

# The pre-tokenisation pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (base64 token and rank per line), loaded once per worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known patterns, leftmost and non-overlapping per kind."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    return spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _named(s: str, word: re.Pattern) -> bool:
    """Whether `s` is words of the form `word`, joined by symbols."""
    return all(len(w) < LONG and word.fullmatch(w) for w in _JOINTS.split(s))


def _ordinary(s: str, cheap: Callable[[str], bool]) -> bool:
    """Whether `s` is recognised as a number, word, identifier or path."""
    if not re.search("[A-Za-z]", s):
        return True
    parts = s.split("/")
    if len(parts) > 1:
        return all(_named(p, _NUMBERED) or cheap(p) for p in parts)
    return _named(s, _NUMBERED if len(s) < LONG else _PLAIN)


def random_spans(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of strings with few characters per token that are no digest or identifier."""
    def cheap(s: str) -> bool:
        return len(s) > max_chars_per_token * len(encoding.encode_ordinary(s))

    found = []
    for m in _CANDIDATE.finditer(text):
        s = m[0]
        if len(s) < LONG and _PLAIN.fullmatch(s) or cheap(s) or _ordinary(s, cheap) or _UUID.search(s):
            continue
        if _DIGEST_NAME.search(text, max(0, m.start() - 20), m.start()):
            continue
        found.append((m.start(), 3, m.end()))
    return found


def find_secrets(text: str, encoding: tiktoken.Encoding, max_chars_per_token: float = 2.0) -> list[tuple[int, int, int]]:
    """All spans in order of start, then kind; random strings only where no known pattern lies."""
    spans = sorted(known_spans(text))
    starts, reached = [s for s, _, _ in spans], list(accumulate((e for _, _, e in spans), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # known spans that begin before `end`
        return not before or reached[before - 1] <= start

    return sorted(spans + [r for r in random_spans(text, encoding, max_chars_per_token) if free(r[0], r[2])])


def scan_secrets(docs: DataFrame, ranks: str, max_chars_per_token: float = 2.0) -> DataFrame:
    """(doc_id, spans) for every row; a span is a struct of kind, start and end. `ranks`: path of a rank file."""
    def scanned(batch: pa.RecordBatch) -> dict:
        encoding = byte_encoding(ranks)
        return {"doc_id": batch.column("doc_id"), "spans": pa.array(
            [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t, encoding, max_chars_per_token)]
             for t in texts_of(batch.column("text"))],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        per_batch(scanned), f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, ranks: str, max_chars_per_token: float = 2.0, mark: str = "[secret]") -> DataFrame:
    """Every row of `docs` with each secret in `text` replaced by `mark`, other columns unchanged; NULL stays NULL."""
    columns = docs.columns

    def redacted(batch: pa.RecordBatch) -> dict:
        encoding, out = byte_encoding(ranks), []
        for text in batch.column("text").to_pylist():
            if text:
                parts, at = [], 0
                for start, _, end in find_secrets(text, encoding, max_chars_per_token):
                    if end > at:
                        parts += [text[at:start], mark] if start >= at else []
                        at = end
                text = "".join(parts) + text[at:]
            out.append(text)
        return {c: batch.column(c) for c in columns} | {"text": pa.array(out, pa.string())}

    return docs.mapInArrow(per_batch(redacted), docs.schema)
