"""Main text of web pages by scoring the element tree.

Paragraphs give points for their length and commas to the elements around
them, fewer the further up. Elements full of links lose most of theirs. The
best element, or the article element around it, is the article; neighbours
that score well belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns
from reelscope.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|math)\b[^>]*+(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold an article's text.
_ASIDE = frozenset("head nav footer aside form button select option menu dialog object canvas audio video datalist".split())
#: Words in an element's class, id or role that mark menus, adverts, notices and comments.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies"
    " disqus footer login masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply search"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that describe a page's layout or its list of hits, though they hold one of these words.
_LAYOUT_NAME = re.compile(r"(?:has|no|with|without|is|hide|show)[-_].*|search[-_]results?")
_PARAGRAPHS = frozenset("p pre td blockquote li dd h1 h2 h3 h4 h5 h6 figcaption".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element of the key ends where one of its values begins.
_ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Often used as paragraphs: text directly in them counts like one.
_TEXT_BLOCKS = frozenset(["div", "section"])
_FIRST_SCORES = {"article": 50.0, "main": 25.0, "section": 3.0, "div": 3.0, "td": 2.0}


class _Element:
    __slots__ = ("tag", "parent", "start", "end", "chars", "direct", "linked", "commas", "score", "aside", "in_article", "block")

    def __init__(self, tag, parent, start, aside, depth):
        self.tag, self.parent, self.start, self.end, self.aside = tag, parent, start, start, aside
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        #: Place in the stack of the innermost element around the text that is not inline.
        self.block = parent.block if tag in _INLINE else depth
        self.chars = self.direct = self.linked = self.commas = 0
        self.score = _FIRST_SCORES.get(tag, 0.0)

    def rated(self) -> float:
        return self.score * (1 - self.linked / self.chars) if self.chars else 0.0

    def mostly_links(self) -> bool:
        return self.linked > 0.5 * self.chars


def _names_aside(names: str, whole: bool) -> bool:
    """Whether a class, id or role names an aside, by one of its words or, if ``whole``, by a whole name."""
    if whole:
        return not _ASIDE_NAMES.isdisjoint(names.split())
    return any(not _LAYOUT_NAME.fullmatch(name) and not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", name)) for name in names.split())


def _is_aside(tag: str, attributes: str, inside_article: bool, whole_names: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not inside_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role") and _names_aside(value, whole_names):
            return True
    return False


def _parse(html: str, whole_names: bool) -> tuple[list[str], list[_Element]]:
    """Pieces of visible text in page order, and the elements as ranges of them."""
    root = _Element("", None, 0, False, 0)
    pieces, elements, stack, at, links = [], [root], [root], 0, 0
    unclosed = Counter()

    def close(depth: int) -> None:
        nonlocal links
        while len(stack) > depth:
            done = stack.pop()
            done.end = len(pieces)
            links -= done.tag == "a"
            unclosed[done.tag] -= 1
            if stack:
                above = stack[-1]
                above.chars += done.chars
                above.linked += done.linked
                above.commas += done.commas
                if done.tag in _INLINE:
                    above.direct += done.direct

    def add(text: str) -> None:
        if not stack[-1].aside and text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if size := len(text) - text.count(" ") if text.isspace() else len(text):
                stack[-1].chars += size
                stack[-1].direct += size
                stack[-1].linked += size * (links > 0)
                stack[-1].commas += text.count(",") + text.count("、") + text.count("，")

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _INLINE and not stack[-1].aside:
            pieces.append(" ")
        if token["end"]:
            if unclosed[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag not in _VOID:
            if tag not in _INLINE:
                block = stack[-1].block
                if stack[block].tag == "p" or tag in _ENDS_AT.get(stack[block].tag, ()):
                    close(block)
            above = stack[-1]
            aside = above.aside or _is_aside(tag, token["attributes"], above.in_article, whole_names)
            element = _Element(tag, above, len(pieces), aside, len(stack))
            links += tag == "a"
            unclosed[tag] += 1
            stack.append(element)
            elements.append(element)
    add(html[at:])
    close(0)
    return pieces, elements


def _share_points(elements: list[_Element]) -> None:
    for e in elements:
        size = e.chars if e.tag in _PARAGRAPHS else e.direct if e.tag in _TEXT_BLOCKS else 0
        if size and not e.aside:
            points = (1 + e.commas * size / e.chars + min(size / 100, 3)) * (1 - e.linked / e.chars)
            above, part = e.parent, 1.0
            for level in range(2, 6):
                if above is None:
                    break
                above.score += points * part
                above, part = above.parent, 1 / level


def _whole_article(best: _Element) -> _Element:
    """The nearest article around an element, else the nearest main, else itself."""
    around = [best]
    while around[-1].parent is not None:
        around.append(around[-1].parent)
    return next((e for tag in ("article", "main") for e in around if e.tag == tag), best)


def _text_without_menus(pieces: list[str], elements: list[_Element], top: _Element, best: _Element) -> str:
    """Text of ``top`` without the link lists that stand beside ``best``, or directly in the page if that is ``best``."""
    around = set()
    if best.tag in ("", "html", "body"):
        around.add(best)
    while best is not top:
        best = best.parent
        around.add(best)
    kept, at = [], top.start
    for e in elements if around else ():
        if e.parent in around and e.start >= at and e.tag not in _INLINE and e.tag not in _HEADINGS and e.mostly_links():
            kept += pieces[at : e.start]
            at = e.end
    return "".join(kept + pieces[at : top.end])


def main_text(html: str) -> str:
    """The article of a page as one line of text; empty if the page has none.

    Scripts, styles, menus, headers, footers, side bars, notices, adverts,
    forms and comments are left out. Broken markup is read as browsers do in
    the common cases: open paragraphs and list items end where the next begins.
    Class names mark such parts by any of their words. If that leaves nothing,
    a wrapper was misread, and only whole names count.
    """
    return _article(*_parse(html, whole_names=False)) or _article(*_parse(html, whole_names=True))


def _article(pieces: list[str], elements: list[_Element]) -> str:
    """Text of the best element and of the neighbours that belong to it."""
    _share_points(elements)
    open_elements = [e for e in elements if not e.aside and e.tag not in _INLINE and e.tag not in _PARAGRAPHS]
    best = max(open_elements, key=lambda e: (e.rated(), -e.start))
    if not best.chars:
        return ""
    top = _whole_article(best)
    least = max(10.0, 0.2 * top.rated())
    marked = top.tag in ("article", "main")

    def belongs(e: _Element) -> bool:
        if e.parent is not top.parent or e.aside:
            return False
        if e.rated() >= least or (e.tag == "p" and e.chars > 80 and e.linked < 0.25 * e.chars):
            return True
        return not marked and e.tag in _PARAGRAPHS and (e.tag in _HEADINGS or not e.mostly_links())

    texts = [
        _text_without_menus(pieces, elements, top, best) if e is top else "".join(pieces[e.start : e.end])
        for e in elements
        if e is top or (top.parent is not None and belongs(e))
    ]
    return " ".join(" ".join(texts).split())


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; a NULL page gives an empty text.

    A column named ``text`` is replaced.
    """
    return append_columns(pages, "text string", lambda rows: [pa.array([main_text(x) for x in rows.to_pylist()], pa.string())], html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
