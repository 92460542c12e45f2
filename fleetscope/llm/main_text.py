"""Main text of web pages by composite text density.

A page is parsed into a tree without what is never part of an article (scripts, menus, notices,
adverts, reader comments). Forms, and elements whose names may also be those of chapters, go only
if they hold little text or mostly links or input fields; else they count as less dense. Every node
gets a density: its characters per tag, lowered by the share of them that sit in links. The node whose children have the largest density sum is
the heart of the article; it grows to those ancestors that are at least as dense as the page
body, so that headings and neighbouring sections belong to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Quotes count only after an equals sign; a tag that the end of the page cuts off is one too.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>|<[!?/][^>]*>
                 |<[a-zA-Z/!?][^>]*\Z""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea noscript template iframe xmp".split())
BLOCK = set("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements that are never part of an article.
FURNITURE = set("nav footer aside button select svg canvas menu dialog object audio video head".split())
# A class, id or role that consists of such names marks furniture too.
PLACE = r"(?:(?:site|page|main|top|bottom|global|left|right|user|reader)[-_]?)?"
NAME = r"""(?:ads?|adv|advert\w*|adsense|sponsor\w*|promo\w*|banner|sidebar|side|complementary|menu|menubar|nav|navbar|
    navigation|breadcrumbs?|footer|contentinfo|header|masthead|cookies?|consent|gdpr|notices?|alert|popup|modal|
    overlay|newsletter|subscribe|signup|login|search|comments?|commentlist|disqus|respond|replies|reply|discussion|
    share|sharing|social|related|recommended|teaser|widget|tags|toolbar|pagination|pager)"""
PART = rf"""(?:[-_](?:{NAME}|area|bar|block|body|box|button|container|content|form|group|icons?|inner|item|items|links?|list|
    message|outer|panel|policy|posts?|section|slot|text|thread|title|unit|wrap|wrapper|[0-9]\w*))*"""
FURNITURE_NAME = re.compile(rf"{PLACE}{NAME}{PART}", re.I | re.X)
# With other words after them, as in "footer-notes", they may name an article's chapter, and so may
# some of them by themselves or with any word, such as "related-work".
DOUBTFUL_NAME = re.compile(rf"{PLACE}{NAME}(?:[-_].*)?", re.I | re.X)
AMBIGUOUS_NAME = re.compile(rf"""{PLACE}(?:
    side|menu|navigation|header|notices?|alert|signup|login|search|discussion|share|sharing|social|related|
    recommended|widget|tags|toolbar|pagination|pager)(?:[-_].*)?""", re.I | re.X)
# A doubtful element is furniture with fewer characters than this, or than this for each input field.
LITTLE_TEXT, FIELD_TEXT = 100, 40
DOUBTFUL_SHARE = 0.5  # of its density counts
NEVER_FURNITURE = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
# An article element is no part of the article if it holds a comment or leads to another page.
COMMENT_NAME = re.compile(rf"(?:user|reader)?[-_]?(?:comments?|replies|reply|respond|related|teaser|promo\w*){PART}", re.I | re.X)

# A start tag ends these open elements, which page authors leave unclosed.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "blockquote"}


def _furniture(tag: str, attributes: str, inside_article: bool) -> tuple[bool, bool]:
    """Whether an element is furniture for certain, and whether it may be."""
    if tag in FURNITURE or tag == "header" and not inside_article:
        return True, True
    if not attributes or tag in NEVER_FURNITURE - {"article"}:
        return False, tag == "form"
    found = [name for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()
             if DOUBTFUL_NAME.fullmatch(name)]
    if tag == "article":
        return any(COMMENT_NAME.fullmatch(name) and not AMBIGUOUS_NAME.fullmatch(name) for name in found), any(
            COMMENT_NAME.fullmatch(name) for name in found)
    return any(FURNITURE_NAME.fullmatch(name) and not AMBIGUOUS_NAME.fullmatch(name) for name in found), (
        bool(found) or tag == "form")


class _Page:
    """Tree of a page in document order: a node's descendants follow it up to ``last``."""

    def __init__(self, html: str):
        self.tags, self.parents, self.last = ["html"], [-1], [0]
        self.pieces: list[tuple[int, str | None]] = []  # text with its node; None between blocks
        self.doubtful: set[int] = set()
        self.fields: list[int] = []  # the node of every input field
        self._parse(html)
        self.last = [x if x else len(self.tags) - 1 for x in self.last]
        if self.doubtful:
            self._judge_doubtful()

    def _parse(self, html: str) -> None:
        open_nodes, dropped, at, articles = [0], 0, 0, 0

        def close(depth: int) -> None:
            nonlocal dropped, articles
            while len(open_nodes) > depth:
                node = open_nodes.pop()
                self.last[node] = len(self.tags) - 1
                articles -= self.tags[node] in ("article", "main")
                if dropped and len(open_nodes) < dropped:
                    dropped = 0

        while at < len(html):
            m = TAG.search(html, at)
            text = html[at:m.start() if m else len(html)]
            if text and not dropped:
                self.pieces.append((open_nodes[-1], unescape(text) if "&" in text else text))
            if not m:
                break
            at, tag = m.end(), (m[2] or "").lower()
            if not tag:
                continue
            if tag in BLOCK:
                self.pieces.append((open_nodes[-1], None))
            elif tag == "br":
                self.pieces.append((open_nodes[-1], " "))
            if m[1]:
                for depth in range(len(open_nodes) - 1, 0, -1):
                    if self.tags[open_nodes[depth]] == tag:
                        close(depth)
                        break
                continue
            if tag in ("input", "textarea", "select") and "hidden" not in m[3].lower():
                self.fields.append(open_nodes[-1])
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if tag in VOID:
                continue
            ends = CLOSES.get(tag, {"p"} if tag in BLOCK else ())
            for depth in range(len(open_nodes) - 1, 0, -1) if ends else ():
                name = self.tags[open_nodes[depth]]
                if name in ends:
                    close(depth)
                    if tag != "tr":
                        break
                elif name in SCOPE:
                    break
            if not dropped:
                certain, possible = _furniture(tag, m[3], articles > 0)
                if certain:
                    dropped = len(open_nodes) + 1
                elif possible:
                    self.doubtful.add(len(self.tags))
            self.tags.append(tag)
            self.parents.append(open_nodes[-1])
            self.last.append(0)
            open_nodes.append(len(self.tags) - 1)
            articles += tag in ("article", "main")
        close(0)

    def _judge_doubtful(self) -> None:
        """Drop the text of doubtful elements that are furniture by what they hold.

        One with most of the page's text wraps the page, so it is judged by its input fields only.
        """
        count = len(self.tags)
        chars, link_chars, fields, linked = [0] * count, [0] * count, [0] * count, [False] * count
        for node in range(1, count):
            linked[node] = linked[self.parents[node]] or self.tags[node] == "a"
        for node, text in self.pieces:
            if text:
                n = len("".join(text.split()))
                chars[node] += n
                link_chars[node] += n if linked[node] else 0
        for node in self.fields:
            fields[node] += 1
        whole, gone = sum(chars), bytearray(count)
        for node in range(count - 1, 0, -1):
            if node in self.doubtful:
                n = chars[node]
                wraps = 2 * n > whole
                if n < FIELD_TEXT * fields[node] or not wraps and (n < LITTLE_TEXT or 2 * link_chars[node] > n):
                    gone[node] = 1
                    continue
                if wraps:
                    self.doubtful.discard(node)
            for sums in (chars, link_chars, fields):
                sums[self.parents[node]] += sums[node]
        for node in range(1, count):
            gone[node] |= gone[self.parents[node]]
        self.pieces = [(node, text) for node, text in self.pieces if text is None or not gone[node]]

    def densities(self) -> list[float]:
        count = len(self.tags)
        chars, link_chars, tags, links = [0] * count, [0] * count, [1] * count, [0] * count
        linked = [False] * count
        for node in range(1, count):
            linked[node] = linked[self.parents[node]] or self.tags[node] == "a"
            links[node] = int(linked[node])
        for node, text in self.pieces:
            if text:
                n = len(text) - text.count(" ")
                chars[node] += n
                link_chars[node] += n if linked[node] else 0
        for node in range(count - 1, 0, -1):
            up = self.parents[node]
            for sums in (chars, link_chars, tags, links):
                sums[up] += sums[node]
        page_share = link_chars[0] / max(chars[0], 1)

        def density(c: int, lc: int, t: int, lt: int) -> float:
            damping = math.log(c * lc / max(c - lc, 1) + page_share * c + math.e)
            return c / t * math.log(max(c / max(lc, 1) * t / max(lt, 1), 1)) / damping

        return [density(*x) * (DOUBTFUL_SHARE if node in self.doubtful else 1)
                for node, x in enumerate(zip(chars, link_chars, tags, links))]

    def article(self) -> list[int]:
        """Roots of the subtrees that make up the article."""
        density = self.densities()
        sums = [0.0] * len(self.tags)
        for node in range(1, len(self.tags)):
            sums[self.parents[node]] += density[node]
        body = self.tags.index("body") if "body" in self.tags else 0
        node = max(range(len(sums)), key=lambda k: (sums[k], -k))
        if not sums[node] or node <= body:
            return [0]
        path = [node]
        while self.parents[path[-1]] > body:
            path.append(self.parents[path[-1]])
        root = node
        for up in path[1:]:
            if density[up] < density[body]:
                break
            root = up
        threshold = min(density[k] for k in path)
        siblings = [k for k in range(1, len(self.tags)) if self.parents[k] == self.parents[root]]
        chosen = [k for k in siblings if k == root or density[k] >= threshold or self.tags[k] == "h1"]
        # What the page itself marks as its article belongs to it, with the titles and further
        # articles beside it.
        named = [k for k in path if self.tags[k] == "article"] or [k for k in path if self.tags[k] == "main"]
        if named:
            beside = self.parents[named[-1]]
            chosen += [named[-1], *(k for k in range(1, len(self.tags)) if self.parents[k] == beside and (
                self.tags[k] == "h1" or self.tags[k] == "article" and density[k] >= threshold))]
        return chosen

    def text(self) -> str:
        inside = bytearray(len(self.tags))
        for root in self.article():
            inside[root:self.last[root] + 1] = b"\1" * (self.last[root] + 1 - root)
        blocks, block = [], []
        for node, text in [*self.pieces, (0, None)]:
            if text is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif inside[node]:
                block.append(text)
        return "\n".join(filter(None, blocks))


def main_text(html: str) -> str:
    """The article's blocks in page order, one per line; '' for a page without text."""
    return _Page(html).text()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    A null or empty page gives an empty text, repeated rows give equal texts, and broken markup is
    read as browsers do: unclosed paragraphs end where the next one starts. Pages are handled one
    by one without a shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
