"""Main text of web pages, found where most pages of the same host have it.

Pages of one host share a layout. Each page's containers are scored by the text
they hold outside links and boilerplate, and give their generalised path (tags
and classes, digits removed) a vote. Votes are added up per host in Spark, and
the text is extracted again from the containers on the winning path. A page
without such a container uses its own best one. Either is widened on each page
to the container that also holds the headline, lead and further sections.

An element with a class like "has-sidebar" may be boilerplate or wrap the whole
page, so marked elements are judged by the text they hold once a page is read.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A tag whose quoted values may hold ">", and one that ends at the next ">" whatever its quotes.
TAG = re.compile(r"<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>")
BROKEN_TAG = re.compile(r"<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>[^>]*)>")
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements that never belong to the main text.
DROPPED = frozenset("head nav header footer aside script style noscript iframe template svg canvas object button select textarea dialog menu title".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that may hold a page's main text.
CONTAINERS = frozenset("article main section div td body html".split())
ARTICLES = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An opening tag closes these open elements, up to the nearest listed barrier.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Words in a class, id or role that mark boilerplate.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert newsletter subscribe subscription signup paywall "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs toolbar share sharing social comment comments disqus reply replies related recommended recommendations "
    "footer header masthead popup modal overlay widget pagination pager tags login search complementary contentinfo".split()
)
#: Those of them that mark text which can be longer than the page's own.
OTHER_TEXT = frozenset("cookie cookies consent gdpr comment comments disqus reply replies related recommended recommendations".split())
COMMENTS = frozenset("comment comments disqus reply replies".split())
#: Words that say nothing about an element's content: "ad-slot" is an advert, "share-price" no share button.
NEUTRAL = frozenset("area bar block body bottom box button buttons container content form group icons inner item items left links list main outer panel posts right section site slot top unit wrap wrapper zone".split())
#: Share of a page's text that boilerplate does not hold.
MOST = 0.5
#: Characters of running text, which a short notice beside the main text does not have.
PASSAGE = 80
WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
SPACE = re.compile(r"\s+")


@dataclass(eq=False, slots=True)
class Mark:
    """An element that may be boilerplate, with the text outside links in it and in the article elements it holds.

    Unless its name is `certain`, it is judged together with the page's other elements of its `kind`.
    """

    kind: frozenset[str]
    certain: bool
    outer: Mark | None = None
    kinds: frozenset[frozenset[str]] = frozenset()
    text: int = 0
    articles: int = 0
    kept: bool = False


@dataclass(eq=False, slots=True)
class Container:
    """The containers of a page that share a path: their name and that of every container around them."""

    name: str = ""
    outer: Container | None = None
    article: Container | None = None
    inner: dict[str, Container] = field(default_factory=dict)
    #: Set while a page's main container is widened: the nearest container around both, and what lies between.
    level: int | None = None
    direct: bool = False
    cell: bool = False
    section: bool = False

    @property
    def tag(self) -> str:
        return self.name.partition(".")[0]

    def within(self, tag: str, kind: str) -> Container:
        """The container of this tag and generalised class inside this one."""
        name = f"{tag}.{kind}" if kind else tag
        if name not in self.inner:
            self.inner[name] = made = Container(name, self)
            made.article = made if tag in ARTICLES else self.article
        return self.inner[name]

    def around(self) -> list[Container]:
        """This container and those around it, from the innermost out."""
        found, at = [], self
        while at.outer is not None:
            found.append(at)
            at = at.outer
        return found

    def path(self) -> str:
        return ">".join(c.name for c in reversed(self.around()))

    def find(self, path: str | None) -> Container | None:
        at: Container | None = self if path else None
        for name in (path or "").split(">"):
            at = at and at.inner.get(name)
        return at


@dataclass(eq=False, slots=True)
class Element:
    """An open element: its container and the innermost element around it that may be boilerplate."""

    tag: str
    container: Container
    dropped: bool = False
    in_link: bool = False
    mark: Mark | None = None
    article: bool = False
    #: The innermost mark around the innermost article or main element.
    article_mark: Mark | None = None
    heading: bool = False


@dataclass
class Block:
    """A block's text, its innermost container, and its text outside and inside links."""

    parts: list[str]
    container: Container
    weight: int = 0
    linked: int = 0
    heading: bool = False


def markup(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """The page's text in pieces, each with the tag behind it; one pass, whatever is left open.

    After a tag with a quote that nothing closes, quotes have no meaning. A "<"
    that no ">" follows is text, with all behind it.
    """
    tag, start, at = TAG, 0, 0
    last_section, last_end = page.rfind("]]>"), page.rfind(">")
    while 0 <= (at := page.find("<", at)) < last_end:
        found, inside = None, ""
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
        elif page.startswith("<![CDATA[", at) and at < last_section:
            end = page.index("]]>", at) + 3
            inside = page[at + 9 : end - 3]
        elif page[at + 1] in "!?":
            end = page.index(">", at) + 1
        else:
            found = tag.match(page, at)
            if not found and tag is TAG and (found := BROKEN_TAG.match(page, at)):
                tag = BROKEN_TAG
            if not found:
                at += 1
                continue
            end = found.end()
            if not found["close"] and (name := found["tag"].lower()) in RAW:
                closing = re.compile(rf"</{name}\s*+>", re.I).search(page, end)
                end = closing.end() if closing else len(page)
        yield html.unescape(page[start:at]), found
        if inside:
            yield inside, None
        start = at = end
    yield html.unescape(page[start:]) if not page.startswith("<!--", start) else "", None


def boilerplate_kind(names: str, in_article: bool) -> tuple[frozenset[str], bool]:
    """The words among an element's names that mark boilerplate, and whether they surely do.

    Inside an article, only a name made of such words counts, or one of reader comments.
    """
    for name in names.split():
        words = frozenset(w.lower() for w in WORDS.findall(name))
        if kind := words & BOILERPLATE:
            whole = words <= BOILERPLATE | NEUTRAL
            if whole or kind & (COMMENTS if in_article else OTHER_TEXT):
                return kind, True
    found = frozenset(w.lower() for w in WORDS.findall(names)) & BOILERPLATE
    return (frozenset() if in_article else found), False


def described(tag: str, attributes: str, in_article: bool) -> tuple[bool, frozenset[str], bool, str]:
    """Whether an element is boilerplate whatever it holds, its kind of boilerplate, if that is certain, and its generalised class."""
    form = frozenset(["form"]) if tag == "form" else frozenset()
    if not attributes:
        return tag in DROPPED, form, False, ""
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    names = f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}"
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
    comment = tag == "article" and any(w.lower() in ("comment", "comments", "reply") for w in WORDS.findall(names))
    kind, certain = boilerplate_kind(names, in_article) if tag not in ("html", "body", *ARTICLES) else (frozenset(), False)
    return tag in DROPPED or hidden or comment, kind or form, certain, ".".join(sorted(re.sub(r"[\d>]+", "", given.get("class", "")).split()))


def page_blocks(page: str) -> tuple[list[Block], Container]:
    """Blocks of text outside boilerplate, in page order, and what holds all containers."""
    root = Container()
    blocks: list[list[tuple[str, Element]]] = [[]]
    stack, marks = [Element("", root)], []
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    for text, found in markup(page):
        if text and not stack[-1].dropped:
            blocks[-1].append((text, stack[-1]))
        if found is None:
            continue
        tag = found["tag"].lower()
        if tag in BLOCKS and blocks[-1]:
            blocks.append([])
        if found["close"]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag == "br" and not stack[-1].dropped:
            blocks[-1].append((" ", stack[-1]))
        if tag in VOID or tag in RAW:
            continue
        if tag in BLOCKS and opened["p"] > 0:
            # A block ends an open paragraph, with all that is open inside it.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p":
                    close(i)
                if i < len(stack) and stack[i].tag in BLOCKS or i >= len(stack):
                    break
        ended, barrier = IMPLIED_END.get(tag, ((), ()))
        if any(opened[t] > 0 for t in ended):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in barrier:
                    break
                if stack[i].tag in ended:
                    close(i)
        parent = stack[-1]
        dropped, kind, certain, classes = described(tag, found["attributes"], parent.article)
        if found["attributes"].endswith("/") and tag not in BLOCKS and tag not in ("a", "b", "i", "span"):
            continue
        mark = parent.mark
        if kind:
            mark = Mark(kind, certain, parent.mark, (parent.mark.kinds | {parent.mark.kind}) if parent.mark else frozenset())
            marks.append(mark)
        container = parent.container.within(tag, classes) if tag in CONTAINERS else parent.container
        article = tag in ARTICLES
        stack.append(
            Element(tag, container, parent.dropped or dropped, parent.in_link or tag == "a", mark, article or parent.article, mark if article else parent.article_mark, parent.heading or tag in HEADINGS)
        )
        opened[tag] += 1
    return without_boilerplate(blocks, marks), root


def without_boilerplate(blocks: list[list[tuple[str, Element]]], marks: list[Mark]) -> list[Block]:
    """The blocks without the text of marked elements, save those that hold most of the page.

    A marked element stays if it holds most of the text of article and main
    elements, or if elements of its kind hold most of all text. One that is surely named for boilerplate, like
    "sidebar" or "comments-area", only stays for the latter if there is no other text.
    """
    total = articles = 0
    for text, element in (run for block in blocks for run in block):
        if element.in_link:
            continue
        size = len(text.strip())
        total += size
        if element.mark:
            element.mark.text += size
        if element.article:
            articles += size
            if element.article_mark:
                element.article_mark.articles += size
    kinds: Counter[frozenset[str]] = Counter()
    for mark in reversed(marks):  # inner ones come after those around them
        if mark.outer:
            mark.outer.text += mark.text
            mark.outer.articles += mark.articles
        if not mark.certain and mark.kind not in mark.kinds:
            kinds[mark.kind] += mark.text
    for mark in marks:
        most = mark.text == total if mark.certain else kinds[mark.kind] > MOST * total
        mark.kept = (mark.outer is None or mark.outer.kept) and (most or mark.articles > MOST * articles)
    result = []
    for runs in blocks:
        runs = [(text, element) for text, element in runs if element.mark is None or element.mark.kept]
        if runs:
            sizes = [0, 0]
            for text, element in runs:
                sizes[element.in_link] += len(text.strip())
            result.append(Block([text for text, _ in runs], runs[0][1].container, *sizes, any(e.heading for _, e in runs)))
    return result


def best_container(blocks: list[Block]) -> Container | None:
    """The container with most text outside links; an article or main element takes all of its text."""
    scores: dict[Container, float] = defaultdict(float)
    for block in blocks:
        own = block.container
        if own.article:
            scores[own.article] += 2 * block.weight
        elif own.outer:
            scores[own] += block.weight
            if own.outer.outer:
                scores[own.outer] += block.weight / 2
    return max(scores, key=scores.__getitem__, default=None)


def set_levels(root: Container, chain: list[Container]) -> None:
    """Tell every container which of `chain`, numbered from the innermost out, is the nearest around it."""
    places = {id(c): i for i, c in enumerate(chain)}
    waiting = [root]
    while waiting:
        at = waiting.pop()
        for one in at.inner.values():
            place = places.get(id(one))
            if place is None:
                one.level, one.direct = at.level, False
                one.cell, one.section = at.cell or one.tag == "td", at.section or one.tag == "section"
            else:
                one.level, one.direct, one.cell, one.section = place, True, False, False
            waiting.append(one)


def widest_level(blocks: list[Block], chain: list[Container]) -> int:
    """The outermost container of `chain` that adds text of its own, a heading, a section or a passage.

    An article or main element is whole. Cells beside the main text are other
    columns of the page, and only a heading in them counts.
    """
    adding = {chain[b.container.level] for b in blocks if b.container.level is not None and b.weight > b.linked and adds(b)}
    widest = 0
    for level, outer in enumerate(chain):
        if chain[widest].tag in ARTICLES:
            break
        if outer in adding or outer.tag in ARTICLES:
            widest = level
    return widest


def adds(block: Block) -> bool:
    """Whether a block beside the main container belongs to the same text."""
    near = block.container
    return near.direct or block.heading or not near.cell and (near.section or block.weight >= PASSAGE)


def main_text(page: str | None, host_path: str | None) -> str:
    """Blocks inside the host's container, or else the page's best one, widened; two line feeds apart."""
    blocks, root = page_blocks(page or "")
    best = root.find(host_path)
    chain = best.around() if best else []
    set_levels(root, chain)
    if not any(b.container.level == 0 for b in blocks):
        best = best_container(blocks)
        chain = best.around() if best else []
        set_levels(root, chain)
    if chain:
        widest = widest_level(blocks, chain)
        blocks = [b for b in blocks if b.container.level is not None and b.container.level <= widest]
    texts = (SPACE.sub(" ", "".join(b.parts)).strip() for b in blocks)
    return "\n\n".join(t for t in texts if t)


def vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's best container, once per page; votes of a batch are added up at once."""
    for batch in batches:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            best = best_container(page_blocks(page.as_py() or "")[0])
            if best is not None:
                votes[host, best.path()] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()), pa.array(list(votes.values()), pa.int64())], names=["host", "path", "votes"]
        )


def text_batches(batches: Iterator[pa.RecordBatch], kept: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = [main_text(page.as_py(), path.as_py()) for page, path in zip(batch.column("html"), batch.column("path"), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(text, pa.string())], names=[*batch.schema.names[:kept], "text"])


def host_of(url: str) -> F.Column:
    """Lower-case host of an address, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The container path with most votes of every host; the first by name on a tie."""
    votes = pages.select(host_of(url_col).alias("host"), F.col(f"`{html_col}`").alias("html")).mapInArrow(vote_batches, "host string, path string, votes bigint")
    best = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    return votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).withColumn("place", best).filter("place = 1").select("host", "path", "votes")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and text (empty for a null or empty page).

    The winning paths are saved first, so both sides of their join are plain
    shuffles and a host with many pages is split over tasks.
    """
    paths = host_paths(pages, url_col, html_col).select("host", "path").checkpoint()
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), host_of(url_col).alias("host"), F.col(f"`{html_col}`").alias("html"))
    schema = f"id {pages.schema[id_col].dataType.simpleString()}, url string, text string"
    found = rows.join(paths, "host", "left").select("id", "url", "html", "path").mapInArrow(partial(text_batches, kept=2), schema)
    return found.toDF(id_col, url_col if url_col != id_col else "url", "text")
