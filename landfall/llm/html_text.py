"""Main text of web pages by rules over their text blocks, in two passes.

The first pass decides the clear blocks: those in menus, footers, adverts and
the like, and those of mostly link text, are left out; long blocks, or ones
with the stop words of running prose, are kept.  The second pass gives each
short, undecided block the label of its nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown, or shown as no part of a text.
HIDDEN = frozenset("script style template noscript head title textarea select button svg math iframe object canvas audio video".split())
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside form dialog menu".split())
ARTICLE = frozenset(["article", "main"])
#: Elements that run on within a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class names, ids and roles that mark what is no part of an article.
MARKED = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                   "footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies respond "
                   "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget contentinfo complementary search".split())
#: Before a marked word these make it a statement about the page, as in "has-sidebar".
STATES = frozenset("has no with without is not hide show".split())
#: Start tags that end an open element of the same row or list, and the elements that such an end never reaches beyond.
SIBLINGS = {"li": (["li"], ["ul", "ol", "menu"]), "dt": (["dt", "dd"], ["dl"]), "dd": (["dt", "dd"], ["dl"]),
            "tr": (["tr"], ["table"]), "td": (["td", "th"], ["table"]), "th": (["td", "th"], ["table"])}
#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("the of and to in is that for it was on with as are at by this from or an be "
                       "der die das und ist von mit den zu ein eine nicht im auf sich dem des für "
                       "le la les de et est un une du des que en pour dans qui sur pas au "
                       "el los las y que una por con para no se del su lo como".split())
LONG_BLOCK, SHORT_BLOCK = 200, 70
MOST_LINKS, LEAST_STOP_WORDS = 0.5, 0.15


@dataclass
class Block:
    """The text of one block of a page, with what its place says about it."""

    text: str
    link_chars: dict[int, int]  # by link
    article: int | None  # the number of the article it lies in
    around: bool

    def is_main(self, any_article: bool, links: set[int]) -> bool | None:
        """Whether the block is main text; None where it is too short to tell.  Only ``links`` count as such."""
        link_chars = sum(n for link, n in self.link_chars.items() if link in links)
        if self.around or link_chars > MOST_LINKS * len(self.text) or (any_article and self.article is None):
            return False
        words = self.text.lower().split()
        prose = sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words)
        if len(self.text) >= LONG_BLOCK or len(self.text) >= SHORT_BLOCK and (prose or self.article is not None):
            return prose or self.article is not None
        return None


def _is_marked(names: str) -> bool:
    """Whether class names, an id or a role say that an element is no part of an article."""
    words = (re.findall("[a-z]+", name) for name in names.lower().split())
    return any(own[0] not in STATES and not MARKED.isdisjoint(own) for own in words if own)


class _Blocks(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int | None]] = []  # name, hidden, around, article
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements by name; "" has all blocks
        self.parts: list[str] = []
        self.link_chars: Counter[int] = Counter()
        self.articles = self.links = 0
        self.ended_links: set[int] = set()  # the text after a link without an end is no link text

    def last(self, *names: str) -> int:
        """The place of the innermost open element with one of the names, or -1."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def close_from(self, place: int) -> None:
        for name, *_ in reversed(self.open[place:]):
            self.places[name].pop()
            if name not in INLINE:
                self.places[""].pop()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            # A paragraph holds no blocks, so it ends where the next one begins.
            if self.last("p") == self.last("") >= 0:
                self.close_from(self.last("p"))
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag in SIBLINGS:
            ended, within = SIBLINGS[tag]
            if self.last(*ended) > self.last(*within):
                self.close_from(self.last(*ended))
        if tag in VOID:
            return
        _, hidden, around, article = self.open[-1] if self.open else ("", False, False, None)
        if tag in ARTICLE and article is None:
            self.articles += 1
            article = self.articles
        shown = not any(key == "hidden" for key, _ in attrs)
        around = around or tag in AROUND or tag == "header" and article is None \
            or tag not in ARTICLE and tag not in ("html", "body") \
            and any(_is_marked(value or "") for key, value in attrs if key in ("class", "id", "role"))
        self.links += tag == "a"
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.places[""].append(len(self.open))
        self.open.append((tag, hidden or tag in HIDDEN or not shown, around, article))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if (place := self.last(tag)) >= 0:
            if tag == "a":
                self.ended_links.add(self.links)
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            if self.places["a"]:
                self.link_chars[self.links] += len(data.strip())

    def end_block(self) -> None:
        """Close the block of the text read so far."""
        if text := " ".join("".join(self.parts).split()):
            _, _, around, article = self.open[-1] if self.open else ("", False, False, None)
            self.blocks.append(Block(text, self.link_chars, article, around))
        self.parts, self.link_chars = [], Counter()


def main_text(html: str | None) -> str:
    """The main text of a page, one line for each block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    any_article = any(b.article is not None and not b.around for b in blocks)
    labels = [b.is_main(any_article, parser.ended_links) for b in blocks]
    before, after = _neighbours(blocks, labels), _neighbours(blocks[::-1], labels[::-1])[::-1]
    kept = []
    for block, label, (up, above), (down, below) in zip(blocks, labels, before, after):
        if label is None:
            near = min(up, down)  # of two as near, either may keep the block
            label = block.article is not None if near == float("inf") else (up == near and above) or (down == near and below)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _neighbours(blocks: list[Block], labels: list[bool | None]) -> list[tuple[float, bool]]:
    """For each block the distance to the last decided block before it, in the same article, and its label.

    Blocks that only their place rules out, such as adverts, tell nothing about those beside them.
    """
    found, steps, label, article = [], float("inf"), False, None
    for block, own in zip(blocks, labels):
        if block.around:
            found.append((float("inf"), False))
            continue
        if block.article != article:
            steps, article = float("inf"), block.article
        steps += 1
        found.append((steps, label))
        if own is not None:
            steps, label = 0, own
    return found


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The pages with a column ``main_text``, in place of any column of that name, and without their HTML.

    A null or empty page has an empty text, and malformed markup is read as far as
    it goes.  Other columns stay as they are, repeated rows and null ids too.
    """
    rest = [c for c in pages.columns if c not in (html_col, "main_text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(len(rest))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*rest, "main_text"])

    chosen = pages.select(*rest, html_col)
    schema = pages.select(*rest, F.lit("").alias("main_text")).schema
    return chosen.mapInArrow(run, schema)


def pages_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
