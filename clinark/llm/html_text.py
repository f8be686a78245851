"""Main text of web pages by composite text density.

Every element of a page gets the characters it holds per tag, lowered by the
share of them that stand in links.  The element whose children have the largest
sum of densities is the heart of the article.  The outermost article or main
element around it is written whole, however short its other paragraphs are.
On a page without such an element it is the outermost one around the heart that
is clearly denser than the body.  The lowest density on the way from the heart up
to the body serves as a threshold for what stands outside: it is article text too
if it is at least as dense and holds a fair part of the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from .tokens import utf8_texts

# Elements without a place in the article, and words in a class, id or role that mark such elements.
BOILERPLATE_TAGS = set("head nav footer aside button select template noscript iframe svg dialog menu".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer masthead menu nav navbar navigation newsletter notice popup promo related replies search share "
    "sidebar social sponsor sponsored subscribe toolbar "
    "anzeige anzeigen kommentar kommentare werbung commentaire commentaires publicite comentario comentarios publicidad".split())
PREFIXES = ("has-", "with-", "no-", "without-")  # such a class tells what is around, not what the element is
COMMENT_WORDS = set("comment comments disqus replies kommentar kommentare commentaire commentaires comentario comentarios".split())
DENSER = 1.25       # an article without a tag of its own is so many times denser than the body
FAIR_PART = 0.1     # text outside the article belongs to it from this share of the heart's unlinked text on
ARTICLE_TAGS = {"article", "main"}
HEAD_TAGS = set("base link meta noscript script style template title".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                  "strike strong sub sup time tt u var wbr img".split())
# An opening tag that ends an open element of these kinds, looked for up to the next container.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
CONTAINERS = set("article aside blockquote body div dl footer form header main nav ol section table td th ul".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"(?:\s|^)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None = None
    dropped: bool = False
    marked: bool = False        # dropped as well, unless it holds the article
    comments: bool = False      # marked, and all its names speak of comments
    plain: int = 0
    article_plain: int = 0
    parts: list[str | Element] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse(page: str) -> Element:
    """The page's elements; missing and stray end tags are put up with."""
    root = here = Element("body")
    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            if here.tag == "head" and page[at:found.start()].strip():
                here = here.parent
            here.parts.append(html.unescape(page[at:found.start()]))
        at = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag == "body" and not found[2] or here.tag == "head" and not found[2] and tag not in HEAD_TAGS:
            open_one = here  # the end tag of the head can be left out
            while open_one.parent and open_one.tag != "head":
                open_one = open_one.parent
            here = open_one.parent or here
        if tag in ("html", "body"):
            continue
        if found[2]:
            open_one = here
            while open_one.parent and open_one.tag != tag:
                open_one = open_one.parent
            if open_one.parent:
                here = open_one.parent
            continue
        if tag in VOID_TAGS:
            here.parts.append("" if tag in INLINE_TAGS else " ")
            continue
        if tag in ENDS:
            open_one = here
            while open_one.parent and open_one.tag not in ENDS[tag] and open_one.tag not in CONTAINERS:
                open_one = open_one.parent
            if open_one.tag in ENDS[tag]:
                here = open_one.parent
        names = [w for m in NAMES.findall(found[4]) for x in m for w in x.lower().split()] if found[4] else []
        words = [set(re.split(r"[^a-z]+", w)) for w in names if not w.startswith(PREFIXES)]
        child = Element(tag, here, tag in BOILERPLATE_TAGS or tag == "header" and here is root)
        child.marked = tag == "form" or any(not BOILERPLATE_WORDS.isdisjoint(w) for w in words)
        child.comments = child.marked and bool(words) and all(not COMMENT_WORDS.isdisjoint(w) for w in words)
        here.parts.append(child)
        if not found[4].endswith("/"):
            here = child
    if at < len(page):
        if here.tag == "head" and page[at:].strip():
            here = here.parent
        here.parts.append(html.unescape(page[at:]))
    drop_marked(root)
    return root


def drop_marked(root: Element) -> None:
    """Drop marked elements, but none that holds most of the unlinked text of article elements.

    Where all of those stand in marked elements, neither one that holds most of the page's unlinked text.
    """
    found = elements(root)
    if not any(x.marked for x in found):
        return
    for own in reversed(found):
        for part in own.parts:
            if isinstance(part, str):
                own.plain += len(part.strip())
            elif part.comments and not part.article_plain:
                part.dropped = True
            elif not part.dropped:
                own.plain += part.plain
                own.article_plain += part.article_plain
        if own.tag == "a":
            own.plain = 0
        if own.tag in ARTICLE_TAGS and not own.comments:
            own.article_plain = own.plain
    within, beside, clear = set(), {root}, False
    for own in found[1:]:
        if own.tag in ARTICLE_TAGS or own.parent in within:
            within.add(own)
        if own.parent in beside and not own.marked:
            beside.add(own)
            clear |= own.article_plain > 0
    for own in found:
        of_articles = own.plain if own in within else own.article_plain
        most = 2 * of_articles > root.article_plain or not clear and 2 * own.plain > root.plain
        own.dropped |= own.marked and not most


def elements(root: Element) -> list[Element]:
    """All elements that are kept, parents first."""
    found = [root]
    for element in found:
        found += [p for p in element.parts if isinstance(p, Element) and not p.dropped]
    return found


def measure(root: Element) -> list[Element]:
    """Fill in every element's density and its children's sum of densities."""
    found = elements(root)
    for own in reversed(found):
        for part in own.parts:
            if isinstance(part, str):
                own.chars += len(part.strip())
            elif not part.dropped:
                own.chars += part.chars
                own.tags += part.tags + 1
                own.link_chars += part.link_chars
                own.link_tags += part.link_tags + (part.tag == "a")
        if own.tag == "a":
            own.link_chars = own.chars
    share = root.link_chars / max(root.chars, 1)
    for own in found:
        if own.chars:
            tags, plain = max(own.tags, 1), max(own.chars - own.link_chars, 1)
            base = log(own.chars / plain * own.link_chars + share * own.chars + e)
            linked = own.chars / max(own.link_chars, 1) * tags / max(own.link_tags, 1)
            own.density = own.chars / tags * max(log(max(linked, 1)) / max(base, 1), 0)
        if own.parent:
            own.parent.density_sum += own.density
    return found


def article_text(page: str) -> str:
    """The text of the page's article; empty if it has none."""
    root = parse(page)
    heart = max(measure(root), key=lambda x: x.density_sum)
    path, at = [heart], heart
    while at.parent:
        at = at.parent
        path.append(at)
    threshold = min(x.density for x in path)
    article = next((x for x in reversed(path) if x.tag in ARTICLE_TAGS), None) or next(
        (x for x in reversed(path) if x.density > DENSER * root.density), heart)
    least = FAIR_PART * (heart.chars - heart.link_chars)
    out: list[str] = []

    def write(own: Element, whole: bool) -> None:
        """Text of an element; outside the article, of parts that belong to it, headings and the way to it alone."""
        stack: list[tuple[Element | str, bool]] = [(own, whole)]
        while stack:
            part, whole = stack.pop()
            if isinstance(part, str):
                out.append(part)
                continue
            if part.dropped:
                continue
            gap = "" if part.tag in INLINE_TAGS else " "
            out.append(gap)
            stack.append((gap, True))
            for child in reversed(part.parts):
                if isinstance(child, str) or whole or child in path:
                    stack.append((child, whole or child is heart or child is article))
                elif re.fullmatch("h[1-6]", child.tag) or child.density >= threshold and child.chars - child.link_chars >= least:
                    stack.append((child, True))

    write(root, heart is root)
    return " ".join("".join(out).split())


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    One row per input row.  Null and empty pages, and pages without text, give
    an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.decode()) for page in utf8_texts(batch.column(2))]
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
