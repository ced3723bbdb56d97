"""The main text of web pages, without what a site repeats on its pages.

Two things take out what is not the article.  Elements that say what they are
(menus, footers, forms, adverts, comments) go by their tag, role or class.  The
rest of a site's template is found by counting: every element's subtree is
hashed, and a subtree that recurs on most pages of a host is removed there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import lists, slices
from cardsentry.session import stored

#: Elements without content, and elements that go on within a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr img".split()
)
#: Elements that never hold the article's text.
DROPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe "
    "object svg canvas dialog menu audio video".split()
)
DROPPED_ROLES = frozenset(
    "navigation banner complementary contentinfo search dialog alertdialog alert menu menubar form".split()
)
#: Words in a class or id that name something beside the article.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion "
    "banner cookie cookies consent gdpr notice notices notification alert popup modal overlay "
    "newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination sidebar footer masthead share sharing social related recommended "
    "widget comment comments disqus replies toolbar skip".split()
)
#: Words that make a part of the page of such a name, as in "related-posts".
PART_NAMES = frozenset(
    "area articles bar block box button buttons card cards container content form group inner item "
    "items link links list panel post posts row section slot text title unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of running text.  Inside an article they are never taken for a template.
PROSE = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th tr br figcaption".split())
ARTICLE = ("article", "main")
#: A new one of these ends an open paragraph, or an open element of its own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
ENDS_OWN_KIND = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}


class Element:
    __slots__ = ("tag", "dropped", "parts")

    def __init__(self, tag: str, dropped: bool = False):
        self.tag, self.dropped, self.parts = tag, dropped, []


class _Tree(HTMLParser):
    """Builds the element tree of a page, also of one with missing end tags."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            self._end(("head",), ())
            return
        if tag in ENDS_PARAGRAPH:
            self._end(("p",), ("td", "th", "li", "div", "article", "main", "section", "button"))
        elif tag in ENDS_OWN_KIND:
            self._end(ENDS_OWN_KIND[tag], ("ul", "ol", "dl", "table", "select"))
        element = Element(tag, self._beside_article(tag, attrs))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), () if tag in ENDS_PARAGRAPH - {"p"} else ("article", "main", "td", "th"))

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def _end(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """Close the innermost open element with one of ``tags``, not looking beyond ``within``."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def _beside_article(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED:
            return True
        if tag == "header":  # an article's own header holds its title
            return not self._in_article()
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in DROPPED_ROLES:
                return True
            if name in ("class", "id") and value and (tag not in ARTICLE or self._in_article()):
                if any(map(self._names_other_part, value.lower().split())) and not (name == "id" and tag in HEADINGS):
                    return True
        return False

    def _names_other_part(self, name: str) -> bool:
        words = set(re.split(r"[^a-z]+", name))
        if self._in_article():  # ids are often made from what a section says, such as "related-work"
            words -= PART_NAMES | {""}
            return bool(words) and words <= DROPPED_NAMES
        # Names like "with-sidebar" are those of the article's own frame.
        return not name.startswith(("with-", "has-", "no-")) and not DROPPED_NAMES.isdisjoint(words)

    def _in_article(self) -> bool:
        return any(e.tag in ARTICLE for e in self.open)


def _articles(root: Element) -> list[Element]:
    """The page's articles; its main part if it has none, or else the whole page.

    Articles that hold less than half of the page's text are teasers or comments: they go,
    and the story is in the rest.
    """
    for tag in ARTICLE:
        found, todo = [], [root]
        while todo:
            element = todo.pop()
            if element.tag == tag:
                found.append(element)
            else:
                todo += [x for x in reversed(element.parts) if isinstance(x, Element) and not x.dropped]
        size = sum(map(_text_size, found))
        if size and 2 * size >= _text_size(root):
            return found
        if tag == "article":
            for element in found:
                element.dropped = True
    return [root]


def _text_size(top: Element) -> int:
    return sum(len("".join(x.split())) for x, _ in _walk(top) if isinstance(x, str))


def _walk(root: Element) -> Iterator[tuple[Element | str, bool]]:
    """An element's parts in page order; elements come twice, true when they end."""
    todo: list[tuple[Element | str, bool]] = [(root, False)]
    while todo:
        part, ends = todo.pop()
        yield part, ends
        if isinstance(part, Element) and not ends:
            todo.append((part, True))
            todo += [(x, False) for x in reversed(part.parts) if isinstance(x, str) or not x.dropped]


def _subtrees(root: Element) -> dict[int, int]:
    """The hash of every subtree with text, by the element's ``id()``."""
    found, inner = {}, [[]]
    for part, ends in _walk(root):
        if isinstance(part, str):
            if words := " ".join(part.split()):
                inner[-1].append(words)
        elif not ends:
            inner.append([])
        elif content := inner.pop():
            digest = xxhash.xxh3_64_intdigest("\0".join([part.tag, *content]))
            found[id(part)] = digest - (1 << 64) if digest >> 63 else digest
            inner[-1].append(f"{digest:x}")
    return found


def template_candidates(page: str) -> set[int]:
    """The hashes of all subtrees that may belong to the site's template.

    What an article says is no template, even if other pages say it too.
    """
    found: set[int] = set()
    for top in _articles(_Tree(page).root):
        whole, hashes = top.tag not in ARTICLE, _subtrees(top)
        for part, ends in _walk(top):
            if ends and part is not top and (whole or part.tag not in PROSE) and id(part) in hashes:
                found.add(hashes[id(part)])
    return found


def _text(top: Element, template: frozenset[int]) -> str:
    hashes = _subtrees(top) if template else {}
    pieces: list[str] = []
    skipped: Element | None = None
    inside_article = top.tag in ARTICLE
    for part, ends in _walk(top):
        if skipped:
            skipped = None if part is skipped else skipped
        elif isinstance(part, str):
            pieces.append(part)
        elif part.tag not in INLINE:
            pieces.append(" ")
        if not skipped and not ends and isinstance(part, Element) and hashes.get(id(part)) in template:
            if part is not top and not (inside_article and part.tag in PROSE):
                skipped = part
    return " ".join("".join(pieces).split())


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The text of a page's articles without the subtrees whose hashes are in ``template``."""
    texts = (_text(top, template) for top in _articles(_Tree(page).root))
    return " ".join(t for t in texts if t)


def site_templates(pages: DataFrame, least_pages: int = 5, least_share: float = 0.5) -> DataFrame:
    """The subtrees to remove from each page: ``page_id`` and ``template``, an array of hashes.

    A subtree belongs to the template of a host if it is on at least ``least_pages``
    pages and the share ``least_share`` of all pages of that host; copies of a page count once.  Pages without
    such a subtree are left out.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                rows = [
                    (page_id.as_py(), host.as_py(), content.as_py(), subtree)
                    for page_id, host, page, content in zip(*part.columns, strict=True)
                    for subtree in template_candidates(page.as_py() or "")
                ]
                columns = zip(*rows, strict=True) if rows else ((), (), (), ())
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, kinds)],
                    names=["page_id", "host", "content", "subtree"],
                )

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    by_host = pages.select("page_id", host.alias("host"), "html", F.xxhash64("html").alias("content"))
    found = stored(
        by_host.mapInArrow(candidates, "page_id long, host string, content long, subtree long"), "page-subtrees"
    )
    sizes = by_host.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    recurring = (
        found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("n"))
        .where(F.col("n") >= least_pages).join(sizes, "host")
        .where(F.col("n") >= least_share * F.col("pages")).select("host", "subtree")
    )
    return found.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(
        F.collect_set("subtree").alias("template")
    )


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.5) -> DataFrame:
    """The main text of every whole page: ``page_id``, ``url`` and ``text``.

    Character references are decoded.  White space within a block becomes one
    space, and blocks are joined by one space.  A NULL or empty page, or one
    without an article, gives an empty text.  Pages without a host count as
    one site.  Repeated rows give repeated results; other columns are ignored.
    """
    # Building the hash table from the templates spares the pages a sort.
    templates = site_templates(pages, least_pages, least_share).hint("shuffle_hash")
    rows = pages.select("page_id", "url", "html").join(templates, "page_id", "left")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                found = [
                    main_text(page.as_py() or "", frozenset(template.tolist()))
                    for page, template in zip(part.column(2), lists(part.column(3)), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(found, pa.string())],
                    names=["page_id", "url", "text"],
                )

    return rows.mapInArrow(texts, "page_id long, url string, text string")
