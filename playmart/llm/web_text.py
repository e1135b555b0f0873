"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is read as a row of blocks. Each is described by its words and link density,
by those of the blocks before and after it, and by the kind of element that holds it.
The tree learns from the labelled pages in ``sample_pages``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.sample_pages import PAGES

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
SILENT = frozenset("script style title noscript template svg math iframe object select datalist option button textarea label".split())
# Silent elements that end with the block around them if their own end tag is missing.
LOOSE = frozenset(["option", "label"])
HOLDERS = frozenset("article aside body div footer form header main menu nav section ul ol table dialog details figure".split())
MAIN = frozenset("article main".split())
SIDE = frozenset("aside footer form header menu nav dialog".split())
# Names in class, id and role attributes that sites give to parts around the article.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "alert alerts footer form header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related "
    "reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_NAMES = frozenset("article content entry main post story body text".split())
FEATURES = 9


class _Blocks(HTMLParser):
    """Collects (text, words, linked words, in main, in side, heading, labelled) for every block with text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self._parts: list[str] = []
        self._linked = 0
        self._links = 0
        self._silent: list[str] = []
        self._heading = self._labelled = False
        self._open: list[tuple[str, bool, bool]] = []

    def _end_block(self) -> None:
        words = "".join(self._parts).split()
        if words:
            _, main, side = self._open[-1] if self._open else ("", False, False)
            self.blocks.append((" ".join(words), len(words), self._linked, main, side, self._heading, self._labelled))
        self._parts, self._linked, self._heading, self._labelled = [], 0, False, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent and tag in BLOCKS:
            self._silent.append(tag)
        if tag in SILENT:
            if tag == "option" and self._silent[-1:] == ["option"]:
                self._silent.pop()
            self._silent.append(tag)
        elif tag == "a":
            self._links += 1
        elif tag == "br":
            self._parts.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            self._links = 0
            self._heading = tag[0] == "h" and tag[1:].isdigit()
            self._labelled = any(name == "data-main" for name, _ in attrs)
            if tag in HOLDERS:
                _, main, side = self._open[-1] if self._open else ("", False, False)
                # What a site writes on the body tells of the whole page, such as that it has a sidebar.
                names = set() if tag == "body" else {w for k, v in attrs if v and k in ("class", "id", "role") for w in v.lower().replace("_", "-").replace("-", " ").split()}
                if tag == "main":
                    main, side = True, False
                elif tag in MAIN and not names & SIDE_NAMES:
                    # An article inside a list of comments is a comment.
                    main, side = True, side
                elif names & SIDE_NAMES or (tag in SIDE and not (tag == "header" and main)):
                    side = True
                elif names & MAIN_NAMES:
                    main = True
                self._open.append((tag, main, side))

    def _end_silent(self, tag: str) -> None:
        """End ``tag`` in the silent part of the page, with all that is still open inside it."""
        if tag in self._silent:
            while self._silent.pop() != tag:
                pass
        elif tag in BLOCKS and not any(t in SILENT - LOOSE for t in self._silent):
            self._silent.clear()

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            self._end_silent(tag)
        if tag == "a":
            self._links = max(0, self._links - 1)
        elif tag in BLOCKS:
            self._end_block()
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i][0] == tag:
                    del self._open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._parts.append(data)
            if self._links:
                self._linked += len(data.split())


def page_blocks(html: str) -> list[tuple]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def block_features(blocks: list[tuple]) -> np.ndarray:
    """Words and link density of each block and its neighbours, and its place in the page.

    A block counts as outside (-1) if the page marks its main part and the block is not in it.
    """
    own = np.array([(b[1], b[2] / b[1]) for b in blocks], dtype=float).reshape(-1, 2)
    around = np.vstack([[0, 0], own, [0, 0]])
    place = np.array([b[3:6] for b in blocks], dtype=float).reshape(-1, 3)
    if place[:, 0].any():
        place[:, 0] = 2 * place[:, 0] - 1
    return np.hstack([own, around[:-2], around[2:], place])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A binary decision tree by Gini impurity: (feature, threshold, low side, high side) or a verdict."""
    if depth == 0 or y.all() or not y.any():
        return bool(2 * y.sum() > len(y))
    best = None
    for i in range(x.shape[1] - 1, -1, -1):
        for cut in np.unique(x[:, i])[:-1]:
            low = x[:, i] <= cut
            cost = sum(side.sum() * p * (1 - p) for side in (low, ~low) for p in [y[side].mean()])
            if best is None or cost < best[0] - 1e-9:
                best = cost, i, cut, low
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, i, cut, low = best
    return i, float(cut), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def decide(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    return np.where(x[:, feature] <= cut, decide(low, x), decide(high, x))


@functools.cache
def block_tree() -> tuple | bool:
    """The tree learnt from the labelled sample pages."""
    pages = [page_blocks(p) for p in PAGES]
    return grow_tree(np.vstack([block_features(p) for p in pages]), np.array([b[6] for p in pages for b in p]))


def main_text(html: str, tree: tuple | bool) -> str:
    """The page's main blocks in page order, one per line; white space inside a block becomes one space."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    return "\n".join(b[0] for b, main in zip(blocks, decide(tree, block_features(blocks))) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of ``pages`` (page_id, url, html); other columns are ignored.

    The whole html is read. A null or empty page, and one without main text, gives
    an empty text. Markup that is cut short or never closed is read as far as it goes.
    """
    tree = block_tree()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", tree) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
