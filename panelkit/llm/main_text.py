"""Main text of web pages by a maximum-scoring contiguous region.

A page is read as a sequence of words and tags. Words score positive and tags
negative, each with a weight learned from pages whose author marked the content
(an `article` or `main` element): the share of such words and tags that lie in
the marked part. One linear scan finds the contiguous region with the highest
total. The region names the content's container; its text blocks, without
navigation, forms, notices, adverts, comments and hidden parts inside it, are
the result. An element that looks like such a part but holds the content itself,
as a form around the whole page does, stays.

White space inside a block becomes one space and blocks are joined by two line
feeds. NULL, empty and tag-only pages give an empty text. Malformed markup is
read leniently: unclosed elements end with their parent, an unfinished tag is text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.store import bounded_sample, per_batch, texts_of

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>"""
                     r"""|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

RAW = {"script", "style", "title", "textarea", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"article", "main", "section", "div", "td", "body", "html"}
DROPPED_TAGS = {"nav", "footer", "aside", "form", "button", "select", "iframe", "noscript", "template", "svg", "dialog",
                "menu", "object", "canvas", "audio", "video", "head"}
# What can stand in a head; anything else ends it.
HEAD_TAGS = {"head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}
# Words in a class, id or role that mark parts beside the content.
DROPPED_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo
    consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related
    replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Names of parts that are often longer than a short article beside them.
WORDY_NAMES = set("""breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus footer masthead menu nav navbar
    navigation replies""".split())
# Share of the region's words above which an element is the content and no part beside it; hidden parts stay out.
BESIDE, WORDY, HIDDEN = 0.5, 0.9, 1.0
# Elements that end an open element of the same set without an end tag.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Page:
    """A page as scanned: elements as a tree, text blocks, and the sequence of scored items."""

    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: ["html"])
    drops: list[float] = field(default_factory=lambda: [0.0])  # per element: 0, or the share of words that keeps it
    blocks: list[tuple[int, list[tuple[int, str]]]] = field(default_factory=list)  # element, texts with their elements
    items: list[tuple[str, int, int, int]] = field(default_factory=list)  # kind, words, element, marked as content

    def path(self, element: int) -> list[int]:
        """The element and its ancestors, innermost first."""
        out = []
        while element >= 0:
            out.append(element)
            element = self.parents[element]
        return out


def _dropped(name: str, attributes: str, in_content: bool) -> float:
    """0 for an element that may be content, else the share of the region's words above which it is kept all the same."""
    share = HIDDEN if name in ("head", "template") else BESIDE if name == "form" else \
        WORDY if name in DROPPED_TAGS or name == "header" and not in_content else 0.0
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return HIDDEN
        if key == "style" and re.search(r"display\s*:\s*none", value):
            return HIDDEN
        if key in ("class", "id", "role") and name not in ("html", "body"):
            named = DROPPED_NAMES.intersection(w.lower() for w in _WORD.findall(value))
            if named:
                share = max(share, WORDY if named & WORDY_NAMES else BESIDE)
    return share


def scan(source: str) -> Page:
    """Read a page in one pass."""
    page = Page()
    stack = [(0, False)]  # element, inside a marked content element
    parts: list[tuple[int, str]] = []
    at, end = 0, len(source)

    def flush() -> None:
        if any(not text.isspace() for _, text in parts):
            page.blocks.append((stack[-1][0], parts[:]))
        parts.clear()

    def add(raw: str) -> None:
        text = html.unescape(raw)
        words = len(text.split())
        if words and page.names[stack[-1][0]] == "head":
            stack.pop()
        element, content = stack[-1]
        if words:
            page.items.append((f"word:{page.names[element]}", words, element, content))
        parts.append((element, text))

    while at < end:
        tag = _MARKUP.search(source, at)
        if tag is None or tag.start() > at:
            add(source[at:tag.start() if tag else end])
        if tag is None:
            break
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            parts.append((stack[-1][0], " "))
        if name not in INLINE:
            flush()
        page.items.append((f"tag:{name}", 0, stack[-1][0], stack[-1][1]))
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if page.names[stack[depth][0]] == name:
                    del stack[depth:]
                    break
            continue
        if name not in HEAD_TAGS:
            heads = [depth for depth, (e, _) in enumerate(stack) if page.names[e] == "head"] if name == "body" else \
                [len(stack) - 1] if page.names[stack[-1][0]] == "head" else []
            if heads:
                del stack[heads[0]:]
        if name in VOID:
            continue
        if name in RAW:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
            at = close.end() if close else end
            continue
        ends = SIBLINGS.get(name, ())
        while len(stack) > 1 and name not in INLINE and (
                (top := page.names[stack[-1][0]]) == "p" or top in ends or top in INLINE and "p" in
                [page.names[e] for e, _ in stack[-8:]]):
            stack.pop()
        content = stack[-1][1]
        page.parents.append(stack[-1][0])
        page.names.append(name)
        page.drops.append(_dropped(name, attributes, content))
        stack.append((len(page.names) - 1, content or name in ("article", "main")))
    flush()
    return page


def _region(page: Page, weights: dict[str, float]) -> tuple[int, int]:
    """First and last item of the contiguous run with the highest total, by one linear scan."""
    best, total, start, found = 0.0, 0.0, 0, (0, -1)
    for i, (kind, words, _, _) in enumerate(page.items):
        share = weights.get(kind, 0.5)
        total += words * share if words else -1 - 9 * (1 - share)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, found = total, (start, i)
    return found


def _left_out(page: Page, held: list[int], content: set[int]) -> list[bool]:
    """Per element, whether its text is beside the content. `held`: words of the region directly in each element;
    elements in `content` stay."""
    held = held[:]
    for e in range(len(held) - 1, 0, -1):  # parents come before their children
        held[page.parents[e]] += held[e]
    out = [False] * len(held)
    for e in range(1, len(held)):
        out[e] = out[page.parents[e]] or page.drops[e] > 0 and e not in content and held[e] <= page.drops[e] * held[0]
    return out


def main_text(source: str, weights: dict[str, float]) -> str:
    """The main text of one page; `weights` gives the share of content per kind of word and tag."""
    page = scan(source)
    first, last = _region(page, weights)
    marked, shared, held = Counter(), None, [0] * len(page.names)
    for _, words, element, _ in page.items[first:last + 1]:
        if words:
            held[element] += words
            path = page.path(element)
            contents = [e for e in path if page.names[e] in ("article", "main")]
            if contents:
                articles = [e for e in contents if page.names[e] == "article"]
                marked[(articles or contents)[-1]] += words
            shared = path if shared is None else [e for e in shared if e in set(path)]
    if shared is None:
        return ""
    container = marked.most_common(1)[0][0] if marked else \
        next((e for e in shared if page.names[e] in CONTAINERS), 0)
    if not marked and any(words and content for _, words, _, content in page.items):
        held = [0] * len(held)  # the region missed the marked content, so it tells nothing about the other parts
    out = _left_out(page, held, set(page.path(container)) if marked else set())
    texts = (" ".join("".join(text for e, text in parts if not out[e]).split())
             for element, parts in page.blocks if container in page.path(element))
    return "\n\n".join(filter(None, texts))


def content_weights(pages: DataFrame, max_pages: int = 1_000) -> dict[str, float]:
    """Share of content per kind of word and tag, counted on the marked ones among `max_pages` pages."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, seen = Counter(), Counter()
        for batch in batches:
            for source in texts_of(batch.column("html")):
                for kind, words, _, content in scan(source).items:
                    seen[kind] += words or 1
                    inside[kind] += (words or 1) * content
        yield pa.RecordBatch.from_pydict({"kind": pa.array(list(seen), pa.string()), "seen": pa.array(list(seen.values()), pa.int64()),
                                          "inside": pa.array([inside[k] for k in seen], pa.int64())})

    marked = bounded_sample(pages, "page_id", max_pages).where(F.lower("html").rlike("<(article|main)[\\s>]")).select("html")
    rows = marked.mapInArrow(counts, "kind string, seen long, inside long") \
        .groupBy("kind").agg(F.sum("seen").alias("seen"), F.sum("inside").alias("inside")) \
        .orderBy(F.desc("seen"), "kind").limit(500).collect()
    return {r["kind"]: (r["inside"] + 1) / (r["seen"] + 2) for r in rows}


def extract_main_text(pages: DataFrame, weights: dict[str, float], column: str = "main_text") -> DataFrame:
    """Replace `html` by the main text in `column`; every other column and row is kept."""
    kept = [c for c in pages.columns if c not in ("html", column)]
    schema = pages.select(*kept, F.lit("").alias(column)).schema

    def extracted(batch: pa.RecordBatch) -> dict:
        return {c: batch.column(c) for c in kept} | {column: [main_text(t, weights) for t in texts_of(batch.column("html"))]}

    return pages.select(*kept, "html").mapInArrow(per_batch(extracted), schema)
