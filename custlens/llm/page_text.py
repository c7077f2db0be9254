"""Main text of web pages: what the pages of a site repeat around their articles is found and removed.

Element subtrees are hashed by their content and, where they hold no prose, by their place in the page's structure.
Spark counts both over the pages of a host; subtrees that recur on pages with different articles are the site's template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.shared import checkpointed
from custlens.llm.url_rules import host_of

MIN_PAGES = 3
#: So many characters outside links are prose.
PROSE = 100
#: Text in these elements is never shown as prose.
HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "annotation", "canvas", "select", "button", "textarea", "datalist"}
#: These elements, and elements whose class, id or role has one of the words, say themselves that they are no article text.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "header"}
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|sidebar"
    r"|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|comments?|replies|share|sharing|social"
    r"|related(?=$|\s|[_-](?:posts?|articles?|links?|stories|news|content|items|pages)))(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that say what a page has, not what the element is.
STATES = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without|hide|show)[_-]\S*", re.IGNORECASE)
#: Forms, and elements with one of these words, may also wrap the whole page; they do if they hold most of its prose.
LAYOUT_WORDS = re.compile(r"(?:^|[\s_-])(?:sidebar|menu|nav|navbar|banner|footer|social|promo)(?:$|[\s_-])", re.IGNORECASE)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
INLINE |= set("math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover mtable mtr mtd".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: In an article these elements are its text, even if they recur.
TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption figcaption blockquote pre header hgroup summary".split())
#: An opening block element ends an open paragraph; these also end an open element of their own kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    tag: str
    name: str
    parent: Element | None
    aside: bool = False
    hidden: bool = False
    parts: list = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    #: Whether it is a main element or around one, and whether it is within one.
    main: bool = False
    inside: bool = False

    def above(self) -> Iterator[Element]:
        at: Element | None = self
        while at:
            yield at
            at = at.parent


class PageTree(HTMLParser):
    """The page as a tree of elements; missing and stray end tags are tolerated."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.open = Element("", "", None)
        self.elements = [self.top]
        self.named = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            ends = SIBLINGS.get(tag, set()) | {"p"}
            while self.open.tag in ends or self.open.tag in INLINE and any(e.tag in ends for e in self._near()):
                self.open = self.open.parent
        if tag in VOID:
            self.open.parts.append(" " if tag in INLINE else None)
            return
        name = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        name_says = STATES.sub("", name) if name else ""
        aside = tag in ASIDE or tag not in ("html", "body") and bool(name_says and ASIDE_WORDS.search(name_says))
        element = Element(tag, name, self.open, aside, tag in HIDDEN or "hidden" in dict(attrs))
        self.open.parts.append(element)
        self.elements.append(element)
        self.open = element

    def _near(self) -> Iterator[Element]:
        for element in self.open.above():
            if element.tag not in INLINE and element.tag not in SIBLINGS and element.tag != "p":
                return
            yield element

    def handle_endtag(self, tag: str) -> None:
        for element in self.open.above():
            if element.tag == tag and element.parent:
                self.open = element.parent
                return

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def clear_wrappers(tree: PageTree) -> None:
    """Forms and elements with a layout word that hold most of the page's prose, articles included, are no asides."""
    prose: dict[int, int] = {}
    for element in reversed(tree.elements):
        own = sum(len(p.strip()) if isinstance(p, str) else prose.get(id(p), 0) for p in element.parts if p)
        prose[id(element)] = 0 if element.hidden or element.tag == "a" else own
    for element in tree.elements:
        wraps = element.tag == "form" or element.tag not in ASIDE and LAYOUT_WORDS.search(element.name)
        if element.aside and wraps and 2 * prose[id(element)] > prose[id(tree.top)]:
            element.aside = False


def read_page(html: str) -> PageTree:
    """The tree, with text lengths and the main elements marked.

    These are the outermost ``article`` elements, or the longest ``main`` if it holds more text beside articles than in them.
    Without either, it is the innermost element beside which no prose stands, outside links and asides.
    """
    tree = PageTree(html)
    clear_wrappers(tree)
    for element in reversed(tree.elements):
        element.chars += sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        if element.hidden or element.aside:
            element.chars = element.link_chars = 0
        elif element.tag == "a":
            element.chars, element.link_chars = 0, element.chars + element.link_chars
        if element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
    named = [e for e in tree.elements if e.tag in ("article", "main") and e.chars and not any(x.hidden for x in e.above())]
    articles = [e for e in named if e.tag == "article" and not any(x.tag == "article" for x in e.parent.above())]
    longest = max((e for e in named if e.tag == "main"), key=lambda e: e.chars, default=None)
    if longest and 2 * sum(e.chars for e in articles) < longest.chars:
        articles = [longest]
    tree.named = bool(articles)
    if not articles:
        main = tree.top
        while inner := [p for p in main.parts if isinstance(p, Element) and p.tag not in INLINE and p.tag != "p" and p.chars > max(0.6 * main.chars, main.chars - PROSE)]:
            main = inner[0]
        articles = [main]
    for main in sorted(articles, key=lambda e: -e.chars):
        # The longest one is shown whatever the elements around it are called; others can be asides.
        if tree.top.main and any(x.aside for x in main.above()):
            continue
        for element in main.above():
            element.main, element.aside = True, False
        main.inside = True
    for element in tree.elements:
        if element.parent and element.parent.inside:
            element.inside = True
            # An article's own header holds its title.
            element.aside = element.aside and element.tag != "header"
    return tree


def subtree_hashes(tree: PageTree, host: str) -> tuple[dict[int, tuple[int, ...]], dict[int, int]]:
    """Hashes of the elements that can belong to the template of ``host``, by ``id``; and for each hash, one of the article.

    The article's hash tells whether a subtree recurs with different articles or only with copies of one. For subtrees within
    the article it is that of the longest passage, which changed copies mostly share.
    """
    from xxhash import xxh64_intdigest

    seed = xxh64_intdigest(host.encode("utf-8", "replace"))
    signed = lambda text: xxh64_intdigest(text.encode("utf-8", "replace"), seed) - (1 << 63)
    place, content, found, articles, shown = {}, {}, {}, {}, []
    for element in tree.elements:
        if not element.hidden and not element.aside and (element.parent is None or id(element.parent) in place):
            shown.append(element)
            place[id(element)] = f"{place.get(id(element.parent), '')}/{element.tag}.{element.name}"
    longest, whole = "", []
    for element in reversed(shown):
        if element.main and not element.inside:
            continue
        inner = "\x1f".join(p if isinstance(p, str) else str(content.get(id(p))) for p in element.parts)
        content[id(element)] = signed(f"{element.tag}.{element.name}\x1e{inner}")
        if element.inside:
            longest = max(longest, *(p for p in element.parts if isinstance(p, str)), "", key=len)
        if element.main:
            whole.append(content[id(element)])
        elif not element.chars + element.link_chars:
            continue
        elif element.inside:
            if element.tag not in INLINE and element.tag not in TEXT:
                found[id(element)] = (content[id(element)],)
        elif element.tag not in INLINE:
            bare = element.link_chars > element.chars or tree.named and element.chars < PROSE
            found[id(element)] = (content[id(element)], signed(place[id(element)])) if bare else (content[id(element)],)
        elif element.parent.main:
            found[id(element)] = (content[id(element)],)
    within, around = signed(longest), signed(str(whole))
    for element in shown:
        for h in found.get(id(element), ()):
            articles[h] = within if element.inside else around
    return found, articles


def main_text(html: str, host: str, template: set[int]) -> str:
    """Blocks of the page in order, without hidden elements, asides and subtrees whose hash is in ``template``."""
    tree = read_page(html)
    hashes, blocks, block = subtree_hashes(tree, host)[0] if template else {}, [], []

    def end_block() -> None:
        if text := " ".join("".join(block).split()):
            blocks.append(text)
        block.clear()

    todo: list = [tree.top]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            block.append(part)
        elif part is None:
            end_block()
        elif not part.hidden and not part.aside and template.isdisjoint(hashes.get(id(part), ())):
            edge = [] if part.tag in INLINE else [None]
            todo.extend(reversed([*edge, *part.parts, *edge]))
    end_block()
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, with ``text``: the main text of each page, empty for a null or empty page.

    A subtree belongs to the template if it recurs on at least ``MIN_PAGES`` pages of its host, however many there are, and
    not only with copies of one article. Its content must recur; a recurring place is enough only for blocks outside the
    article that hold mostly links or, where the page names its article, no prose. Within an article, paragraphs and the like
    stay. Elements that name themselves as menus, adverts, forms or comments go on any page, since a host with one page
    shows no recurrence. Pages without a host are treated as one host. Existing columns stay, but for ``text``, which is
    replaced.
    """
    hosted = pages.withColumns({"__host": host_of(F.col("url")), "__page": F.xxhash64("url", "html")})

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for page, host, html in zip(frame["__page"], frame["__host"], frame["html"], strict=True):
                rows += [(page, h, article) for h, article in subtree_hashes(read_page(html or ""), host or "")[1].items()]
            yield pd.DataFrame(rows, columns=["__page", "hash", "article"], dtype="int64")

    seen = checkpointed(hosted.select("__page", "__host", "html").mapInPandas(find, "__page long, hash long, article long"))
    counts = seen.groupBy("hash").agg(F.count("*").alias("n"), F.min("article").alias("a1"), F.max("article").alias("a2"))
    often = counts.where(f"n >= {MIN_PAGES} AND a1 < a2").select("hash")
    # Each page gets only what it holds itself, so a large host's template never meets in one place.
    templates = seen.join(often, "hash").groupBy("__page").agg(F.collect_set("hash").alias("__template"))
    kept = [c for c in pages.columns if c not in ("html", "text")]
    joined = hosted.select("__page", "__host", "html", *kept).join(templates, "__page", "left")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = zip(frame["html"], frame["__host"], frame["__template"], strict=True)
            found = [main_text(html or "", host or "", set() if t is None else set(t)) for html, host, t in rows]
            yield frame[kept].assign(text=found)

    from pyspark.sql.types import StringType, StructType

    schema = StructType([joined.schema[c] for c in kept]).add("text", StringType())
    return joined.select("html", "__host", "__template", *kept).mapInPandas(extract, schema)
