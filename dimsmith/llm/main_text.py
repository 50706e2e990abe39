"""The main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks. A linear classifier over each block's
mark-up and text says how strongly it looks like content or boilerplate; this
strength is what it costs to label the block otherwise. Blocks that follow each
other, and blocks in the same element, cost extra if their labels differ. The
cheapest labelling is a minimum cut, found by maximum flow, so a doubtful block
goes with its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose text is never shown as part of the page. The line of text around them goes on after them.
HIDDEN = {
    "script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "canvas", "select", "textarea", "button", "audio", "video",
    "annotation", "annotation-xml",
}
# Elements that can stand in a page's head; all others, and text, end a head that was left open.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that go on within a line of text; all others begin a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "map", "meter", "nobr", "output", "picture", "progress",
    # formulas
    "math", "merror", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle",
    "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
} | VOID - {"hr"}
# Elements that hold a page's text, and elements that hold what stands around it.
CONTENT = {"article", "main"}
WHOLE = {"html", "body"} | CONTENT
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that pages often leave open; the next of the kind ends them.
UNCLOSED = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in class, id and role that name what stands around the text. An article inside such an element is the page's own
# all the same, unless a word of OTHER_WORDS says that it holds other texts.
AROUND_WORDS = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|footer|sidebar|side|widget|related|recommended|"
    r"comments?|disqus|respond|reply|replies|share|sharing|social|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|signup|login|search|"
    r"pagination|pager|contentinfo|complementary|navigation|alert)($|[\s_-])",
    re.IGNORECASE,
)
OTHER_WORDS = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|related|recommended|comments?|disqus|respond|reply|replies|widget|sidebar|footer)($|[\s_-])", re.IGNORECASE,
)
# These name a part of the text where they stand in it or on a heading.
HEADER_WORDS = re.compile(r"(^|[\s_-])(header|masthead)($|[\s_-])", re.IGNORECASE)
# has-sidebar and the like tell what stands beside an element, not what it is.
BESIDE = re.compile(r"(?<![^\s_-])(has|have|with|without|no)[_-]\S*", re.IGNORECASE)
SPACE = re.compile(r"\s+")
# What the classifier adds up for a block: above 0 speaks for content.
WEIGHTS = {"bias": -0.5, "content": 4.0, "around": -12.0, "other": -12.0, "named": -8.0, "links": -3.0, "words": 1.0, "sentence": 0.5, "heading": 0.5}
FOLLOWING, SAME_ELEMENT = 0.5, 1.0


class Element(NamedTuple):
    """An open element; all but ``tag`` also tell of the elements around it. ``named`` has the numbers of those that a word puts around the text."""

    tag: str
    box: int
    hidden: bool = False
    link: bool = False
    content: bool = False
    around: bool = False
    heading: bool = False
    named: tuple[int, ...] = ()


class Block:
    """Text between two block boundaries, and the element that it is in."""

    def __init__(self, element: Element):
        self.element, self.parts, self.linked = element, [], 0

    def score(self, text: str, words: dict[int, str]) -> float:
        w, e = WEIGHTS, self.element
        named = min((w[words[n]] for n in e.named if n in words), default=0.0)
        return (
            w["bias"] + w["content"] * e.content + w["around"] * e.around + named + w["links"] * min(1.0, self.linked / len(text))
            + w["words"] * min(2.0, text.count(" ") / 10) + w["sentence"] * (text[-1] in ".!?:;") + w["heading"] * e.heading
        )


class PageReader(HTMLParser):
    """Collects the blocks of a page. Unclosed elements end with the element around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0)]
        self.blocks: list[Block] = []
        self.count, self.fresh = 0, True
        self.words: dict[int, str] = {}
        self.titled: set[int] = set()
        self.articles: list[tuple[int, ...]] = []

    def updatepos(self, i, j):
        """Line numbers aren't needed."""
        return j

    def handle_starttag(self, tag, attrs):
        if tag == "body" and any(e.tag == "head" for e in self.open) or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag == "br":
            self.handle_data(" ")
        self._end_line(tag)
        if tag in VOID:
            return
        if tag in UNCLOSED and any(e.tag == tag for e in self.open[-3:]):
            self._close(tag)
        self.count += 1
        outer, around, hidden = self.open[-1], tag in AROUND, tag in HIDDEN
        named = outer.named
        if tag == "header":
            around = not outer.content
        elif tag == "h1":
            self.titled.update(named)
        elif tag == "main":
            named = ()
        elif tag == "article":
            if not any(e.tag == tag for e in self.open):
                named = tuple(n for n in named if self.words[n] == "other")
            self.articles.append(named)
        if attrs:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            if names and tag not in WHOLE:
                names = BESIDE.sub("", names)
                if AROUND_WORDS.search(names) or not outer.content and tag not in HEADINGS and HEADER_WORDS.search(names):
                    named = (*named, self.count)
                    self.words[self.count] = "other" if OTHER_WORDS.search(names) else "named"
            hidden = hidden or any(k == "hidden" for k, _ in attrs)
        self.open.append(Element(
            tag, outer.box if tag in INLINE or tag in UNCLOSED else self.count, outer.hidden or hidden, outer.link or tag == "a",
            outer.content or tag in CONTENT, outer.around or around, outer.heading or tag in HEADINGS, named,
        ))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if any(e.tag == tag for e in self.open):
            self._close(tag)
        self._end_line(tag)

    def _end_line(self, tag: str) -> None:
        if tag not in INLINE and tag not in HIDDEN and not self.open[-1].hidden:
            self.fresh = True

    def _close(self, tag: str) -> None:
        while self.open.pop().tag != tag:
            pass

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._close("head")
        element = self.open[-1]
        if element.hidden:
            return
        if self.fresh:
            if not data.strip():
                return
            self.blocks.append(Block(element))
            self.fresh = False
        block = self.blocks[-1]
        block.parts.append(data)
        if element.link:
            block.linked += len(data)


def page_wrappers(reader: PageReader) -> set[int]:
    """Elements that hold over half of the page's text, with its title or only article: no word in their class makes them boilerplate."""
    held, total = Counter(), 0
    for block in reader.blocks:
        if not block.element.around:
            size = sum(map(len, block.parts)) - block.linked
            total += size
            for n in block.element.named:
                held[n] += size
    holders = reader.titled.union(*reader.articles) if len(reader.articles) == 1 else reader.titled
    return {n for n in holders if 2 * held[n] > total}


def cheapest_labels(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for content. A label against a block's score costs the score, an edge between unlike labels its weight.

    Flow runs from blocks that score above 0 to those below it, each time over
    the shortest way with room left; what can still reach a block below 0 in
    the end is boilerplate. A block that nothing speaks against is content.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left, cut_off = list(scores), set()
    for source in range(len(scores)):
        while left[source] > 1e-9 and source not in cut_off:
            came, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and b not in cut_off:
                        came[b] = a
                        if left[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink is None:
                cut_off.update(came)
                break
            way = [sink]
            while way[-1] != source:
                way.append(came[way[-1]])
            flow = min(left[source], -left[sink], *(room[a][b] for b, a in zip(way, way[1:])))
            for b, a in zip(way, way[1:]):
                room[a][b] -= flow
                room[b][a] += flow
            left[source] -= flow
            left[sink] += flow
    content, queue = [s >= -1e-9 for s in left], deque(i for i, s in enumerate(left) if s < -1e-9)
    while queue:
        b = queue.popleft()
        for a in room[b]:
            if content[a] and room[a][b] > 1e-9:
                content[a] = False
                queue.append(a)
    return content


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, one per line, white space in a block turned into single spaces.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out. An empty or null page gives an empty text.
    """
    if not html:
        return ""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    blocks = [(b, t) for b in reader.blocks if (t := SPACE.sub(" ", "".join(b.parts)).strip())]
    edges, last = [], {}
    for i, (block, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWING))
        if block.element.box in last:
            edges.append((last[block.element.box], i, SAME_ELEMENT))
        last[block.element.box] = i
    wrappers = page_wrappers(reader)
    words = {n: kind for n, kind in reader.words.items() if n not in wrappers}
    labels = cheapest_labels([b.score(t, words) for b, t in blocks], edges)
    return "\n".join(t for (_, t), keep in zip(blocks, labels) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``; repeated rows are kept, a column that was named text is replaced."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(h) for h in frame.pop("html")]
            yield frame

    columns = [f for f in pages.schema if f.name != "text"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns if f.name != "html")
    return pages.select(*[f"`{f.name}`" for f in columns]).mapInPandas(batches, f"{kinds}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
