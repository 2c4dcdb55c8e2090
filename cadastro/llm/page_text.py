"""Main text of web pages by block rules in two passes.

A page is read as a sequence of text blocks.  The first pass decides blocks
that are clearly text or clearly not, from their length, the density of common
function words, the share of linked words and the kind of element around them.
The second pass gives each undecided block the label of its nearest decided
neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_WORDS = 15
LEAST_STOP_DENSITY = 0.12
MOST_LINKED = 0.5

#: Frequent function words of several languages.
STOP_WORDS = frozenset(
    """
    a and are as at be by for from in is it of on or that the this to was were which with
    au avec ce dans de des du elle en est et il la le les ne par pas pour qui que sur un une
    auf das dem den der die ein eine einer es für im ist mit nicht sich sie und von zu zum
    al como con del el era las lo los más no para pero por se su sus una y
    ao da do dos em não os uma che di gli non per sono
    """.split()
)
#: Elements that begin a new block.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
#: Elements whose content is never part of a page's main text.
FOREIGN = frozenset(
    """
    aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template
    textarea title video
    """.split()
)
#: Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words that mark an element as something beside the main text, where its class, id or
#: role has a name made only of them and of words for a part of a page.
FOREIGN_NAMES = frozenset(
    """
    ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies copyright disclaimer disqus footer masthead menu modal nav navbar navigation newsletter
    notice notification pager pagination popup promo promotion related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget
    """.split()
)
PAGE_PARTS = frozenset("area bar block box container content inner link links list module outer panel section top bottom wrap wrapper".split())
#: Foreign elements that hold no readable text at all.
UNREADABLE = frozenset("audio canvas head iframe noscript object script style svg template title video".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A run of text without a block element's edge in it.

    ``foreign`` numbers the elements around it that are set apart from the main text.
    """

    element: str
    in_article: bool
    foreign: tuple[int, ...] = ()
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


@dataclass
class _Open:
    name: str
    foreign: tuple[int, ...]
    in_article: bool


def _is_foreign_name(name: str, in_article: bool) -> bool:
    words = {part.lower() for part in _NAME_PARTS.findall(name)} - PAGE_PARTS
    return bool(words) and words <= (FOREIGN_NAMES if in_article else FOREIGN_NAMES | {"header"})


class PageBlocks(HTMLParser):
    """Cuts a page into blocks, in page order; elements left open are closed by their parent's end."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", (), False)]
        self.foreign_elements = 0
        self.forms: set[int] = set()
        self.blocks: list[Block] = []
        self.links = 0
        self._begin()

    def _begin(self) -> None:
        place = self.open[-1]
        self.blocks.append(Block(place.name, place.in_article, place.foreign))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data("\n")
        if tag in EMPTY:
            if tag == "hr":
                self._begin()
            return
        if tag == "body":
            del self.open[1:]
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and self.open[-1].name == tag:
            self.open.pop()
        above = self.open[-1]
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        apart = tag in FOREIGN or (tag == "header" and not above.in_article)
        if named and not apart and tag not in ("html", "body", "main"):
            apart = any(_is_foreign_name(name, above.in_article) for name in named.split())
        foreign = above.foreign
        if apart:
            self.foreign_elements += 1
            if tag == "form":
                self.forms.add(self.foreign_elements)
            foreign = (*foreign, -self.foreign_elements if tag in UNREADABLE else self.foreign_elements)
        if tag == "a":
            self.links += 1
        elif tag in BLOCKS or tag in FOREIGN or foreign != above.foreign:
            self.open.append(_Open(tag, foreign, above.in_article or tag in ("article", "main")))
            self._begin()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == tag:
                del self.open[depth:]
                self._begin()
                return

    def handle_data(self, data: str) -> None:
        block = self.blocks[-1]
        if min(block.foreign, default=0) >= 0:  # readable
            block.parts.append(data)
            if self.links:
                block.linked.append(data)


def first_label(block: Block, text: str) -> bool | None:
    """Whether a block is main text, or ``None`` where its words don't decide it."""
    if block.foreign:
        return False
    words = text.split()
    linked = len(" ".join(block.linked).split())
    if linked > MOST_LINKED * len(words):
        return None if block.in_article else False
    stops = sum(word.lower().strip(".,;:!?") in STOP_WORDS for word in words)
    if len(words) >= LONG_WORDS and stops >= LEAST_STOP_DENSITY * len(words):
        return True
    return None


def spread_labels(labels: list[bool | None], blocks: list[Block]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided block.

    Menus, footers and other foreign elements are no neighbours, so that they
    don't decide text outside them.  Inside an article only the article's own
    text counts.  Between two
    equally near neighbours the later decides, as titles stand before their
    text.  Without any neighbour a block is kept.
    """

    def nearest(order: range) -> list[int | None]:
        found: list[int | None] = [None] * len(labels)
        anywhere = inside = None
        for i in order:
            found[i] = inside if blocks[i].in_article else anywhere
            if labels[i] is not None and not blocks[i].foreign:
                anywhere = i
                if blocks[i].in_article:
                    inside = i
        return found

    before, after = nearest(range(len(labels))), nearest(range(len(labels) - 1, -1, -1))
    result = []
    for i, (label, a, b) in enumerate(zip(labels, before, after)):
        if label is None:
            near = b if a is None or (b is not None and b - i <= i - a) else a
            label = near is None or bool(labels[near])
        result.append(label)
    return result


def _wrapper(forms: set[int], blocks: list[tuple[Block, str]]) -> int | None:
    """The outermost form around over half of the page's text: some pages are one large form."""
    held: Counter[int] = Counter()
    for block, text in blocks:
        held.update(dict.fromkeys(forms.intersection(block.foreign), len(text)))
    most = [n for n, size in held.items() if 2 * size > sum(len(text) for _, text in blocks)]
    return min(most, default=None)


def main_text(html: str) -> str:
    """Main text of a page: its blocks joined by an empty line; empty where there is none."""
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := b.text())]
    labels = [first_label(b, text) for b, text in blocks]
    while not any(labels) and (wrapper := _wrapper(parser.forms, blocks)):
        for block, _ in blocks:
            block.foreign = tuple(n for n in block.foreign if n != wrapper)
        labels = [first_label(b, text) for b, text in blocks]
    labels = spread_labels(labels, [b for b, _ in blocks])
    return "\n\n".join(text for (_, text), keep in zip(blocks, labels) if keep and text)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``id_column``, ``url_column``, ``text`` and ``n_chars`` for every row of ``pages``.

    The whole page is read.  NULL and empty pages, and pages without main
    text, give an empty text.  Repeated rows give repeated results; an empty
    table gives an empty result.  Other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.decode("utf-8", "replace")) if x else "" for x in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], ["id", "url", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("binary").alias("html"))
    types = [pages.schema[c].dataType.simpleString() for c in (id_column, url_column)]
    return rows.mapInArrow(extract, f"id {types[0]}, url {types[1]}, text string").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars")
    )
