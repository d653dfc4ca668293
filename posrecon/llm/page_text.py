"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
them that are link text.  The sum of its children's densities is highest for
the element that holds the article's paragraphs side by side.  Everything in
it is kept, links too.  Only where that element is the page's body, nothing
sets the article apart from the site's own lists of links.  There such a list
before or after the article is left out if its density is below the body's.

A heading before that element is its title and stays, with what lies between.

Elements that are never part of an article go before that, by what they are
(navigation, forms, scripts) or by what their class or id calls them (menus,
adverts, notices, comments), unless an article lies inside them.  In an article,
paragraphs and other text are kept whatever they are called.  Of elements with
equal sums the one that ends first in the page counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
HOLDERS = frozenset("article blockquote body center div html main section table tbody td".split())
ARTICLE = frozenset(("article", "main"))
NEVER = frozenset("""aside button canvas dialog footer form head iframe nav noscript object script select style svg template
    textarea title""".split())
# What a class or id calls things that are no part of an article, and words that may follow such a name.
NAMES = frozenset("""ad ads banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer menu modal
    nav navbar navigation newsletter notice notices notification popup promo promos related replies share sharing sidebar social
    sponsor sponsored subscribe toolbar""".split())
HOLDING = frozenset("""area articles bar block box button buttons container content form group icons inner item items links list
    panel posts section slot stories thread unit widget wrap wrapper""".split())
# Elements that hold text itself; in an article their names say nothing against them.
TEXTUAL = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose end tag may be missing, and what ends the search for an open one.
IMPLIED = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}


def names_no_article(label: str) -> bool:
    """Whether one of the words of a class or id is such a name: "cookie-notice" or "comment-list", but not "share-price"."""
    for name in label.split():
        words = [w for w in re.split("[^a-z]+", name) if w]
        while len(words) > 1 and words[-1] in HOLDING:
            words.pop()
        if words and (words[-1] in NAMES or words[-1].startswith("advert")):
            return True
    return False


class Element:
    __slots__ = ("tag", "parent", "kids", "named", "inside", "holds_article", "chars", "tags", "link_chars", "link_tags", "sum", "before")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent, self.named = tag, parent, False
        self.inside = bool(parent) and (parent.inside or parent.tag in ARTICLE)  # an article
        self.kids: list[str | Element] = []
        self.holds_article = tag in ARTICLE
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.sum = 0.0

    def density(self, page_links: float) -> float:
        """Composite text density; ``page_links`` is the share of the body's characters that are link text."""
        chars, tags = self.chars, max(self.tags, 1)
        links, link_tags = max(self.link_chars, 1), max(self.link_tags, 1)
        base = math.log(chars / max(chars - self.link_chars, 1) * links + page_links * chars + math.e)
        return chars / tags * math.log(max(chars / links * tags / link_tags, 1)) / math.log(base) if chars else 0.0


class Page(HTMLParser):
    """Builds the tree of elements, without those that are never part of an article."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.holders = [self.root]
        self.counts: Counter[str] = Counter()  # open elements
        self.feed(html)
        self.close()
        while self.open.parent:
            self._leave()

    def _leave(self) -> None:
        e, up = self.open, self.open.parent
        self.open = up
        self.counts[e.tag] -= 1
        if e.tag in NEVER or e.tag == "header" and not e.inside or e.named and not e.holds_article:
            del self.holders[e.before:]
            up.kids[-1] = Element("div", up) if e.tag in BLOCK else " "
            return
        up.holds_article |= e.holds_article
        up.chars += e.chars
        up.tags += e.tags + 1
        up.link_chars += e.chars if e.tag == "a" else e.link_chars
        up.link_tags += e.link_tags + (e.tag == "a")
        if e.tag in HOLDERS:
            self.holders.append(e)

    def _leave_to(self, tags: set | frozenset, until: set | frozenset) -> None:
        """Close the nearest open element among ``tags``, unless one of ``until`` stands before it."""
        if not any(self.counts[t] for t in tags):
            return
        e = self.open
        while e.parent and e.tag not in tags:
            if e.tag in until:
                return
            e = e.parent
        if e.parent:
            while self.open is not e:
                self._leave()
            self._leave()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK:
            self._leave_to({"p"}, HOLDERS | NEVER)
        if tag in IMPLIED:
            self._leave_to({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}, IMPLIED[tag])
        if tag == "html":
            return
        if tag == "body":
            self._leave_to({"head"}, frozenset())
        if tag in VOID:
            self.open.kids.append(" " if tag not in BLOCK else Element(tag, self.open))
            self.open.tags += 1
            return
        label = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        e = Element(tag, self.open)
        e.named = tag not in ("body", *ARTICLE) and not (e.inside and tag in TEXTUAL) and names_no_article(label)
        self.counts[tag] += 1
        e.before = len(self.holders)
        self.open.kids.append(e)
        self.open = e

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID and tag != "html":
            self._leave_to({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.open.kids.append(data)
        self.open.chars += len(data.strip())


def _article(page: Page) -> list[str | Element]:
    """What stands in the element with the highest sum of child densities, or in the article around it."""
    body = page.root
    links = body.link_chars / max(body.chars, 1)
    for e in page.holders:
        e.sum = sum(len(k.strip()) if isinstance(k, str) else k.density(links) for k in e.kids)
    best = max(page.holders, key=lambda e: e.sum)
    path, e = [best], best
    while e.parent:
        e = e.parent
        path.append(e)
    within = [e for e in path if e.tag in ARTICLE]
    if within:
        best = within[0] if within[0].tag == "article" else within[-1]
    while best.tag == "section" and best.parent:
        best = best.parent
    if best.tag in ("html", "body"):
        return _without_site_links(best, min(e.density(links) for e in path), links)
    return best.kids if within else _title_before(best)


def _title_before(text: Element) -> list[str | Element]:
    """The text's element, from the nearest heading on that stands before it or before an element around it."""
    found, e = [text], text
    while e.parent:
        before = e.parent.kids[:e.parent.kids.index(e)]
        heading = next((i for i in range(len(before) - 1, -1, -1) if isinstance(before[i], Element) and before[i].tag in HEADINGS), None)
        if heading is not None:
            return before[heading:] + found
        if any(k.strip() if isinstance(k, str) else k.chars for k in before):
            break  # something else stands between
        e = e.parent
    return found


def _without_site_links(body: Element, threshold: float, links: float) -> list[str | Element]:
    """The body's content without the lists of links before and after the article; one under a heading is part of it."""
    def of_article(k: str | Element) -> bool:
        if isinstance(k, str):
            return bool(k.strip())
        listed = k.tag in BLOCK - HEADINGS and k.link_tags > 1 and 2 * k.link_chars > k.chars and k.density(links) < threshold
        return k.chars > 0 and not listed

    own = [i for i, k in enumerate(body.kids) if of_article(k)]
    if not own:
        return []
    last = body.kids[own[-1]]
    return body.kids[own[0]:None if isinstance(last, Element) and last.tag in HEADINGS else own[-1] + 1]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line, white space inside a block as one space."""
    if not html:
        return ""
    blocks, words = [], []

    def end_block() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append(text)
        words.clear()

    todo: list = _article(Page(html))[::-1]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            words.append(x)
        elif x is None:
            end_block()
        else:
            if x.tag in BLOCK:
                end_block()
                todo.append(None)
            todo.extend(reversed(x.kids))
    end_block()
    return "\n".join(blocks)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(h) for h in pages.to_pylist()], pa.string())


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page; '' for a null, empty or text-free page."""
    return pages.withColumn("text", F.arrow_udf(_main_texts, "string")(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
