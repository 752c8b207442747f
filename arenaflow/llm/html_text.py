"""Main text of web pages by text-to-tag ratios over streamed parser events.

The standard library's parser feeds one block of text after another (what stands between two
block-level tags) together with the tags seen in it. Every block has a ratio of characters to tags;
a Gaussian smooths the ratios over neighbouring blocks, and those above a share of the ratios'
spread form the clusters of content. Blocks inside menus, headers, footers, sidebars, adverts,
forms, notices and reader comments are left out, unless such a part holds most of the page's
content: then it is a wrapper around the article. The page's ``article`` or ``main`` element is
returned whole, short blocks included. On a page without one, the clusters are, with the text between
them but without the links that a menu before or after them adds to their ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.texts import slices

#: Elements whose text stands on its own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that can hold blocks and whose end tag is not optional.
CONTAINERS = frozenset("article aside blockquote details dialog div fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements whose whole content is not part of an article.
LEFT_OUT = frozenset("aside button dialog footer head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that mark a part of the page as none of its article, if they are at least half of the words
#: of a class name, id or role. A form counts as such a part too.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies disqus"
    " footer header menu nav navbar navigation newsletter notice pagination popup promo promoted related replies reply respond"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _marked(value: str) -> bool:
    for name in value.split():
        words = _WORDS.findall(_CAMEL.sub(" ", name).lower())
        if words and 2 * sum(w in MARKS for w in words) >= len(words):
            return True
    return False


class _Blocks(HTMLParser):
    """Collects ``(text, tags, region, part, linked, around)`` for each block outside the elements that are left out.

    ``part`` is the innermost form or marked element around the block, 0 if there is none.
    ``linked`` tells whether all its text is in links and no heading. ``around`` names the innermost
    container and the one around that.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int, bool, tuple[int, int]]] = []
        self.text: list[str] = []
        self.tags = 0
        self.link, self.plain = False, False  # inside a link, and whether the block has other text
        self.open: list[tuple[str, bool, int, int, int]] = []  # tag, left out, region, part, number
        self.containers = 0
        self.regions = [(None, 0)]  # of each region the one around it, and its part
        self.parts = [None]  # of each part the one around it

    def close_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            region, part = self.open[-1][2:4] if self.open else (0, 0)
            around = tuple(self.open[-i][4] if len(self.open) >= i else 0 for i in (1, 2))
            self.blocks.append((text, self.tags, region, part, not self.plain, around))
        self.text, self.tags, self.plain = [], 0, False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.close_block()
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.link = any(name == "href" for name, _ in attrs)
        self.tags += 1
        if tag in VOID or not (tag in CONTAINERS or tag in LEFT_OUT):
            return
        _, out, region, part, _ = self.open[-1] if self.open else ("", False, 0, 0, 0)
        out = out or tag in LEFT_OUT and not (tag == "header" and region)
        if not out and (
            tag == "form"
            or any(value and _marked(value) for name, value in attrs if name in ("class", "id", "role"))
        ):
            self.parts.append(part)
            part = len(self.parts) - 1
        if tag in ("article", "main") and not out:
            self.regions.append((region, part))
            region = len(self.regions) - 1
        self.containers += 1
        self.open.append((tag, out, region, part, self.containers))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.open and self.open[-1][0] == tag and tag not in VOID:
            self.open.pop()

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.plain = self.plain or tag in HEADINGS
            self.close_block()
        elif tag == "a":
            self.link = False
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
            self.plain = self.plain or not self.link and not data.isspace()


def content_weights(characters: np.ndarray, tags: np.ndarray, sigma: float = 1.0, share: float = 0.5) -> np.ndarray:
    """Characters of the blocks whose smoothed text-to-tag ratio lies above the threshold, else 0.

    The threshold is ``share`` of the standard deviation of the smoothed ratios, and never so high
    that no block passes.
    """
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    kernel = np.exp(-(reach**2) / (2 * sigma**2))
    smooth = np.convolve(np.pad(characters / np.maximum(tags, 1), int(3 * sigma), "edge"), kernel / kernel.sum(), "valid")
    return np.where(smooth >= min(share * smooth.std(), smooth.max()), characters, 0)


def _clusters(inside: np.ndarray, linked: np.ndarray, around: list[tuple[int, int]]) -> np.ndarray:
    """Blocks of the clusters but for links at their ends; all blocks of the clusters if they hold links only.

    Short blocks between two clusters belong to the text if both clusters lie in the same container.
    If only the next container is the same, links between them are left out.
    """
    runs = np.split(np.arange(len(inside)), np.flatnonzero(np.diff(inside)) + 1)
    ends = [(run, np.flatnonzero(~linked[run])) for run in runs if inside[run[0]]]
    kept = [run[plain[0] : plain[-1] + 1] for run, plain in ends if len(plain)]
    for run, after in zip(kept[:-1], kept[1:]):
        between = np.arange(run[-1] + 1, after[0])
        one, other = around[run[-1]], around[after[0]]
        if one[0] == other[0]:
            kept.append(between)
        elif one[1] == other[1]:
            kept.append(between[~linked[between]])
    return np.sort(np.concatenate(kept)) if kept else np.flatnonzero(inside)


def _kept_parts(parser: _Blocks, weights: np.ndarray) -> set[int]:
    """The page itself and those marked parts that hold most of its content, each inside another kept one.

    If an ``article`` or ``main`` element outside of them holds any of the content, it is the article,
    and longer reader comments below it are none.
    """
    _, _, regions, parts, *_ = zip(*parser.blocks)
    held = np.bincount(parts, weights, len(parser.parts))
    for part in range(len(held) - 1, 0, -1):  # inner parts come after the ones around them
        held[parser.parts[part]] += held[part]
    kept = {0}
    for part in range(1, len(held)):
        if parser.parts[part] in kept and 2 * held[part] > held[0]:
            article = sum(w for w, r, p in zip(weights, regions, parts) if r and p in kept)
            if not article:
                kept.add(part)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: white space inside a block as one space, blocks joined by an empty line.

    A page cut off inside a tag loses that tag only. A single ``article`` or ``main`` element is the
    article, whatever surrounds it. Of several, those that hold a third as much as the largest are. If there
    is none, or several hold less than a third of the content together (as previews of other
    pages do), the article is made of the clusters of content. Returns an empty text if there is none.
    """
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html))
    parser.close()
    parser.close_block()
    if not parser.blocks:
        return ""
    texts, tags, *_ = zip(*parser.blocks)
    kept = _kept_parts(parser, content_weights(np.array([len(t) for t in texts], float), np.array(tags)))
    blocks = [b for b in parser.blocks if b[3] in kept]
    if not blocks:
        return ""
    texts, tags, regions, _, linked, around = zip(*blocks)
    weights = content_weights(np.array([len(t) for t in texts], float), np.array(tags))
    held = np.bincount(regions, weights, len(parser.regions))
    for region in range(len(held) - 1, 0, -1):  # inner regions come after the ones around them
        held[parser.regions[region][0]] += held[region]
    filled = set(regions)
    for region in range(len(held) - 1, 0, -1):
        if region in filled:
            filled.add(parser.regions[region][0])
    outer = [r for r, (within, _) in enumerate(parser.regions) if within == 0 and r in filled]
    if not outer or len(outer) > 1 and 3 * held[outer].sum() < held[0]:
        return "\n\n".join(texts[i] for i in _clusters(weights > 0, np.array(linked), around))
    inside = {r for r in outer if 3 * held[r] >= held[outer].max()}
    for region, (within, _) in enumerate(parser.regions):
        if within in inside:
            inside.add(region)
    return "\n\n".join(t for t, r in zip(texts, regions) if r in inside)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        texts = [main_text(html) for html in part.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    ``text`` is the page's main text, empty if ``html`` is null, empty or has none; ``n_chars``
    counts its characters. Repeated rows give repeated results.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    )
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
