"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from html import unescape
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that never hold the main text.
SKIPPED = frozenset("""applet aside audio button canvas datalist dialog embed footer frame frameset head header
iframe input menu nav noembed noframes noscript object option script select style svg template textarea title
video""".split())
#: Classes, ids and roles of page parts beside the main text. Some themes also give such names to what holds the article.
LAYOUT_NAMES = frozenset("""banner breadcrumb breadcrumbs complementary contentinfo footer header masthead menu modal nav
navbar navigation overlay pager pagination search sidebar signup skip toolbar widget""".split())
#: Those of comments, adverts, notices and the like, which never hold the article.
BESIDE_NAMES = frozenset("""ad ads adsense advert advertisement adverts alert comment comments cookie cookies copyright
disclaimer disqus newsletter notice notices outbrain popup promo promoted promotion related replies reply respond share
sharing social sponsor sponsored subscribe taboola""".split())
#: Parts of a name that only say what a page is like, as in "no-sidebar" or "comments-open".
MODIFIERS = frozenset("closed disabled enabled free has is no off on open with without".split())
#: Elements that stand on lines of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot
thead tr ul caption""".split())
#: Blocks that hold text rather than other blocks.
TEXT_BLOCKS = frozenset("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tr".split())
VOID = frozenset("area base basefont bgsound br col embed hr img input keygen link meta param source track wbr".split())
#: A start tag ends an open element of these, up to the nearest element that may hold it.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
HOLDERS = frozenset("ul ol dl table menu dir body html select".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text of whole pages.

    `pages` needs ``page_id, url, html``; other columns are ignored. Returns one row per row of `pages`:
    ``page_id, url, text`` and ``n_chars``, the text's length in characters.

    Every element gets a density: its characters per tag, lowered as the share of link text in it rises. An
    element's density sum adds up the densities of its children, and the element with the largest sum is the
    core of the article. The text is that of the element around the core: the ``article`` or ``main`` it lies
    in, or else the outermost element on its path to ``body`` that is denser than ``body`` itself. Parts of the same
    kind beside it, and headings right above it, belong to it. Lists of links in it do not.

    Elements that by their tag, class, id or role are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles or reader comments count nowhere, however long they are. A name or being a form does not exclude an
    ``article``, a ``main``, an element with one of these or with the page's title heading in it, or the part of a page's
    layout that holds most of its text where no element is marked up as the article.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by
    one line feed in page order. Null and empty pages, and pages without main text, give an empty text. Broken
    markup is read as browsers do in the common cases: a new paragraph ends an open one, and stray end tags are
    ignored.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    kinds = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return (pages.mapInArrow(_extract_all, f"page_id {kinds[0]}, url {kinds[1]}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def extract(html: str | None) -> str:
    """The main text of one page."""
    if not html:
        return ""
    text = ""
    for whole_names in (False, True):  # if parts of names exclude everything, only whole ones count
        page = _Page()
        page.read(html)
        _leave_out_asides(page.root, whole_names)
        if text := "\n".join(filter(None, map(_text_of, _main_elements(page.root)))):
            break
    return text


class _Element:
    __slots__ = ("tag", "parent", "children", "chars", "link_chars", "tags", "link_tags", "names")

    def __init__(self, tag: str, parent: _Element | None, names: tuple[str, ...] = ()):
        self.tag, self.parent, self.names = tag, parent, names
        self.children: list[_Element | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0


class _Page:
    """Builds the tree of elements; those that are skipped, and all in them, are left out."""

    def __init__(self):
        self.root = self.at = _Element("html", None)
        self.open: Counter[str] = Counter()
        self.skipped: list[str] = []  # open elements from the outermost skipped one on

    def read(self, html: str) -> None:
        """Read markup from start to end. What a tag or comment leaves open at the end belongs to it."""
        at, end = 0, len(html)
        while at < end:
            mark = html.find("<", at)
            if mark < 0:
                mark = end
            if mark > at:
                self.text(html[at:mark])
            at, after = mark, html[mark + 1:mark + 2]
            if html.startswith("<!--", at):
                close = html.find("-->", at + 2)
                at = close + 3 if close >= 0 else end
            elif after in ("!", "?") or after == "/" and not html[at + 2:at + 3].isalpha():
                close = html.find(">", at)
                at = close + 1 if close >= 0 else end
            elif after == "/" or after.isascii() and after.isalpha():
                if not (tag := _TAG.match(html, at)):
                    return
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self.end_tag(name)
                    continue
                self.start_tag(name, tag[3])
                if name in RAW:
                    close = re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE).search(html, at)
                    at = close.start() if close else end
            elif at < end:
                self.text("<")
                at += 1

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in BLOCKS:
            self._end(("p",), BLOCKS)
        if tag in CLOSES:
            self._end(CLOSES[tag], HOLDERS)
        if tag in ("html", "body"):
            if tag == "body" and self.at is self.root:
                self._open(tag)
            return
        hidden, names = _names(attributes)
        if tag in SKIPPED or hidden:
            if tag not in VOID:
                self.skipped.append(tag)
            self.at.children.append("\n" if tag in BLOCKS else " ")
        elif tag in VOID:
            self.at.children.append("\n" if tag == "hr" else " " if tag == "br" else "")
        else:
            self._open(tag, names)

    def end_tag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                last = len(self.skipped) - 1 - self.skipped[::-1].index(tag)
                del self.skipped[last:]
                return
            if tag not in ("body", "html", "article", "main") or not self.open[tag]:
                return
            self.skipped.clear()  # an unclosed menu ends with the element around it
        self._end((tag,), () if tag in BLOCKS else BLOCKS)

    def text(self, data: str) -> None:
        if not self.skipped:
            self.at.children.append(unescape(data).replace("\n", " "))

    def _open(self, tag: str, names: tuple[str, ...] = ()) -> None:
        self.at.children.append(element := _Element(tag, self.at, names))
        self.at = element
        self.open[tag] += 1

    def _end(self, tags: tuple[str, ...], within: frozenset[str] | tuple) -> None:
        """End the nearest open element of `tags` and all in it, unless an element of `within` holds both apart."""
        if not any(self.open[tag] for tag in tags):
            return
        at = self.at
        while at.tag not in tags:
            if at.tag in within or not at.parent:
                return
            at = at.parent
        while self.at is not at.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent


def _in_order(root: _Element) -> list[_Element]:
    """All elements, parents before their children."""
    found, left = [], [root]
    while left:
        found.append(at := left.pop())
        left.extend(child for child in at.children if isinstance(child, _Element))
    return found


def _names(attributes: str) -> tuple[bool, tuple[str, ...]]:
    """Whether an element is hidden, and its classes, ids and roles."""
    names: list[str] = []
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True, ()
        if key in ("class", "id", "role"):
            names += value.split()
    return False, tuple(names)


def _is_named(at: _Element, kind: frozenset[str], whole: bool) -> bool:
    """Whether one of the element's names, or unless `whole` is set its first or last part, is of a kind."""
    for name in at.names:
        parts = [name] if whole else re.split("[-_]+", name)
        if name in kind or (parts[0] in kind or parts[-1] in kind) and MODIFIERS.isdisjoint(parts):
            return True
    return False


def _leave_out_asides(root: _Element, whole_names: bool) -> None:
    """Take out what is named as something beside the main text, unless it holds the article."""
    elements = _in_order(root)
    chars: dict[int, int] = {}
    marks: dict[int, int] = {}  # 1 for elements with an article in them, 2 and more for those with the main element or title
    for at in reversed(elements):
        inner = [child for child in at.children if isinstance(child, _Element)]
        chars[id(at)] = sum(len(child.strip()) for child in at.children if isinstance(child, str)) + sum(chars[id(c)] for c in inner)
        marks[id(at)] = reduce(or_, (marks[id(c)] for c in inner), {"article": 1, "main": 2, "h1": 2}.get(at.tag, 0))

    def is_aside(at: _Element) -> bool:
        if at.tag in ("article", "main", "body") or marks[id(at)] > 1:
            return False
        if _is_named(at, BESIDE_NAMES, whole_names):
            return True
        if at.tag != "form" and not _is_named(at, LAYOUT_NAMES, whole_names) or marks[id(at)]:
            return False
        return marks[id(root)] > 0 or 2 * chars[id(at)] <= chars[id(root)]

    for at in elements:
        at.children = [("\n" if child.tag in BLOCKS else " ") if isinstance(child, _Element) and is_aside(child) else child
                       for child in at.children]


def _main_elements(root: _Element) -> list[_Element]:
    """The elements that make up the article, in page order."""
    elements = _in_order(root)
    for at in reversed(elements):
        at.tags += 1
        at.chars += sum(len(child.strip()) for child in at.children if isinstance(child, str))
        if at.tag == "a":
            at.link_chars, at.link_tags = at.chars, at.tags
        if at.parent:
            for name in ("chars", "link_chars", "tags", "link_tags"):
                setattr(at.parent, name, getattr(at.parent, name) + getattr(at, name))
    body = next((at for at in elements if at.tag == "body"), root)
    share = body.link_chars / max(1, body.chars)
    density = {id(at): _density(at, share) for at in elements}

    def total(at: _Element) -> float:
        return sum(density[id(child)] for child in at.children if isinstance(child, _Element))

    core = max((at for at in elements if at.tag in BLOCKS and at.tag not in TEXT_BLOCKS), key=total, default=body)
    path = [core]
    while path[-1].parent and path[-1] is not body:
        path.append(path[-1].parent)
    denser = [at for at in path if density[id(at)] > density[id(body)]]
    main = next((at for at in path if at.tag in ("article", "main")), denser[-1] if denser else body)
    for at in _in_order(main):
        at.children = ["\n" if isinstance(child, _Element) and _is_link_list(child) else child for child in at.children]
    return _with_parts(main, path)


def _is_link_list(at: _Element) -> bool:
    """Whether an element holds several links and next to nothing else, as a menu does."""
    return at.tag in BLOCKS and at.tag not in TEXT_BLOCKS and at.link_tags >= 3 and 10 * at.link_chars >= 9 * at.chars


def _with_parts(main: _Element, path: list[_Element]) -> list[_Element]:
    """The main element with further parts of the same kind beside it, and with the headings above them."""
    if not main.parent or main.tag == "body":
        return [main]
    found: list[_Element] = []
    for at in reversed(path[path.index(main):]):
        beside = [child for child in at.parent.children if isinstance(child, _Element)] if at.parent and at.tag != "body" else []
        before = beside[:beside.index(at)] if at in beside else []
        if at is main:
            found += [child for child in beside if child is main or child.tag == main.tag and (main.tag == "article" or main.names and child.names == main.names)
                      or child in before and child.tag in ("h1", "h2")]
        else:
            found += [child for child in before if child.tag == "h1"]
    return found


def _density(at: _Element, body_share: float) -> float:
    """Characters per tag; the logarithm's base grows with link text, which lowers the density of link lists."""
    if not at.chars:
        return 0.0
    plain = max(1, at.chars - at.link_chars)
    base = math.log(at.chars / plain * at.link_chars + body_share * at.chars + math.e)
    ratio = at.chars / max(1, at.link_chars) * at.tags / max(1, at.link_tags)
    return at.chars / at.tags * math.log(max(ratio, 1.0) + 1e-9) / math.log(max(base, 1.0) + 1)


def _text_of(top: _Element) -> str:
    """Text with line feeds between blocks."""
    pieces: list[str] = []
    left: list[_Element | str] = [top]
    while left:
        at = left.pop()
        if isinstance(at, str):
            pieces.append(at)
            continue
        edge = "\n" if at.tag in BLOCKS else " " if at.tag in ("td", "th") else ""
        left.append(edge)
        left.extend(reversed(at.children))
        left.append(edge)
    lines = (" ".join(line.split()) for line in "".join(pieces).split("\n"))
    return "\n".join(line for line in lines if line)


def _extract_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            texts = [extract(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])
