"""The main text of web pages, chosen by a linear-chain conditional random field.

A page is cut into its leaf blocks of text.  Each block is described by the tags around
it, the words in their ``class``, ``id`` and ``role`` attributes, and its text.  The
random field, trained on labelled pages, scores a block by these features and by its
neighbour's label; the Viterbi path over the page says which blocks are main text.
"""

from __future__ import annotations

import html as html_text
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.sample_pages import sample_pages
from loanrisk.sources.tables import read_table

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key closes an open element of the values.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
          "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
CLOSES |= {tag: {"p"} for tag in "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                                 "hr main menu nav ol p pre section table ul".split()}
# Of a page up to its last ">", so that no tag is looked for where none can end.  Each try to read quoted values stops
# at the next tag, so the time grows with the length of the page however broken it is.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(/?)([a-z][^\s/>]*+)([^<>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^<>\"']*+)*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+")
_SENTENCE_END = (".", "!", "?", "…", ":", ";", '"', "”", "»")


@dataclass
class Block:
    """A leaf block: its text, how much of it is link text, and the features of the elements around it."""

    text: str
    link_share: float
    around: frozenset[str]

    def features(self) -> list[str]:
        words = self.text.count(" ") + 1
        return [f"words {min(words.bit_length(), 6)}", f"links {round(3 * self.link_share)}",
                f"sentence {self.text.endswith(_SENTENCE_END)}", *(["copyright"] if "©" in self.text else [])]


def _element_features(tag: str, attributes: str) -> frozenset[str]:
    features = {f"tag {tag}"}
    if "=" in attributes or "hidden" in attributes:
        for names in _NAMES.findall(attributes):
            features.update(f"name {part.lower()}" for part in _PARTS.findall("".join(names)))
        if _HIDDEN.search(attributes):
            features.add("hidden")
    return frozenset(features)


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of text of a page in order; scripts, styles, comments and empty blocks are none."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = []
    around: frozenset[str] = frozenset()
    pieces: list[str] = []
    link_characters = characters = links = at = 0
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal link_characters, characters
        if characters:
            text = " ".join(html_text.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, link_characters / characters, around))
        pieces.clear()
        link_characters = characters = 0

    def close(depth: int) -> None:
        nonlocal around
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]
        around = stack[-1][1] if stack else frozenset()

    for markup in _MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if markup.start() > at:
            piece = page[at:markup.start()]
            pieces.append(piece)
            size = len(piece.strip())
            characters += size
            link_characters += size if links else 0
        is_open = markup["open_comment"] is not None or markup["open_raw"] is not None
        at = len(page) if is_open else markup.end()
        tag = (markup[5] or markup[8] or "").lower()
        if not tag:
            continue
        ends = markup[4] or markup[7]
        if tag == "a":
            links = 0 if ends else 1
        if tag in INLINE:
            continue
        end_block()
        if ends:
            if opened[tag] > 0:
                close(next(depth for depth in range(len(stack) - 1, -1, -1) if stack[depth][0] == tag))
        elif tag not in VOID:
            closes = CLOSES.get(tag, ())
            while stack and stack[-1][0] in closes:
                close(len(stack) - 1)
            around |= _element_features(tag, markup[6] or markup[9] or "")
            stack.append((tag, around))
            opened[tag] += 1
    rest = page[at:].partition("<!--")[0]
    pieces.append(rest)
    characters += len(rest.strip())
    end_block()
    return blocks


@dataclass
class RandomField:
    """Weights of features for main text over other text, and of equal or different neighbouring labels."""

    weights: dict[str, float]
    transitions: np.ndarray
    known: dict[frozenset[str], float] = field(default_factory=dict)

    def _score(self, block: Block) -> float:
        base = self.known.get(block.around)
        if base is None:
            base = sum(self.weights.get(f, 0.0) for f in block.around) + self.weights.get("any", 0.0)
            if len(self.known) < 100_000:
                self.known[block.around] = base
        return base + sum(self.weights.get(f, 0.0) for f in block.features())

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (oo, om), (mo, mm) = self.transitions.tolist()
        other, main, back = 0.0, 0.0, []
        for k, block in enumerate(blocks):
            if k:
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += self._score(block)
        labels = [main > other] if blocks else []
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]

    def extract(self, page: str | None) -> str:
        """Main blocks in page order, joined by one space."""
        blocks = leaf_blocks(page)
        return " ".join(b.text for b, main in zip(blocks, self.decode(blocks)) if main)


def train(pages: Iterable[tuple[str, list[str]]], rounds: int = 300, penalty: float = 0.02) -> RandomField:
    """Fit the random field to pages with the texts of their main blocks, by likelihood ascent.

    All pages are padded to one length, so that the forward and backward sums run over all at once.
    """
    parsed = [(leaf_blocks(page), set(main)) for page, main in pages]
    features = [[["any", *b.around, *b.features()] for b in blocks] for blocks, _ in parsed]
    names = {name: k for k, name in enumerate(sorted({f for page in features for block in page for f in block}))}
    n, length = len(parsed), max(len(blocks) for blocks, _ in parsed)
    x, y, real = np.zeros((n, length, len(names))), np.zeros((n, length), int), np.zeros((n, length))
    for p, (blocks, main) in enumerate(parsed):
        real[p, :len(blocks)] = 1
        y[p, :len(blocks)] = [b.text in main for b in blocks]
        for t, own in enumerate(features[p]):
            x[p, t, [names[f] for f in own]] = 1
    both = real[:, 1:] * real[:, :-1]
    seen = np.array([[(both * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w, transitions, step = np.zeros(len(names)), np.zeros((2, 2)), [np.zeros(len(names)), np.zeros((2, 2))]
    scale = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        node = np.stack([np.zeros((n, length)), (x @ w) * real], axis=2)
        forward, backward = node.copy(), np.zeros_like(node)
        edge = transitions[None] * 1.0
        for t in range(1, length):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + edge * both[:, t - 1, None, None], axis=1)
            s = length - t
            backward[:, s - 1] = np.logaddexp.reduce(edge * both[:, s - 1, None, None] + (node + backward)[:, s, None, :], axis=2)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        pair = np.exp(forward[:, :-1, :, None] + edge[:, None] * both[:, :, None, None] + (node + backward)[:, 1:, None, :]
                      - total[:, None, None, None])
        slopes = [np.tensordot((y - main) * real, x, 2) - penalty * n * w / 10, seen - (pair * both[:, :, None, None]).sum(axis=(0, 1))
                  - penalty * n * transitions]
        for k, slope in enumerate(slopes):
            step[k] = 0.9 * step[k] + 0.1 * slope
            scale[k] = 0.99 * scale[k] + 0.01 * slope ** 2
        w = w + 0.05 * step[0] / np.sqrt(scale[0])
        transitions = transitions + 0.05 * step[1] / np.sqrt(scale[1])
    return RandomField(dict(zip(names, w.tolist())), transitions)


@lru_cache(maxsize=1)
def default_field() -> RandomField:
    """The random field trained on the labelled sample pages."""
    return train(sample_pages())


def extract_main_text(pages: DataFrame, model: RandomField | None = None, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` (empty if the page has none) and ``n_chars`` in code points.

    White space within a block becomes one space and blocks are joined by one.  Null html
    is an empty page; unclosed elements end with the page.  Rows are independent of each
    other, and an empty table gives an empty result.
    """
    weights = model or default_field()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [weights.extract(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    columns = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return columns.mapInPandas(extract, "page_id long, url string, text string, n_chars long").withColumnsRenamed(
        {"page_id": id_col, "url": url_col})


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables, "pages"))
