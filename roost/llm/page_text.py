"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page becomes the sequence of its text blocks. Each is described by the tags and names of
the elements around it and by the shape of its text; the field, trained on labelled pages,
weighs these and how labels follow each other, and Viterbi decoding picks the article's
blocks together.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roost.llm.page_layouts import MARK, labelled_pages

#: Elements that don't part a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head noscript script style template title".split())
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())

#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512

_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """An open element with the tags and names of all elements around it, itself included."""

    tag: str
    block: str = ""
    tags: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()

    def inner(self, tag: str, names: str) -> Element:
        block, tags = (self.block, self.tags) if tag in INLINE else (tag, self.tags | {tag})
        found = {name.lower() for name in _NAMES.findall(names)}
        # nested elements share the sets that they don't add to
        same = tags == self.tags
        return Element(tag, block, self.tags if same else tags, self.names if found <= self.names else self.names | found)


@dataclass
class Block:
    """Text between two block boundaries and the innermost element around it."""

    around: Element
    text: str
    linked: int = 0


_PAGE = Element("")


class _Blocks(HTMLParser):
    """Collects the blocks of one page; unclosed elements end with the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self._open: list[Element] = []
        self._within: Counter[str] = Counter()
        self._parts: list[str] = []
        self._around: Element | None = None
        self._linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text and self._around:
            self.found.append(Block(self._around, text, self._linked))
        self._parts, self._around, self._linked = [], None, 0

    def _leave(self, depth: int) -> None:
        """Close all elements from this depth on."""
        self._within.subtract(element.tag for element in self._open[depth:])
        del self._open[depth:]

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        if not self._within[tag]:
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                self._leave(i)
                return
            if self._open[i].tag in within:
                return

    def _leave_head(self) -> None:
        """End a head whose end tag was left out, unless something hidden within it is open."""
        if self._within["head"] and sum(self._within[tag] for tag in HIDDEN) == 1:
            self._close("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._leave_head()
        if tag not in INLINE:
            self._end_block()
            self._close("p", frozenset({"table", "td"}))
            if tag == "li":
                self._close("li", frozenset({"ul", "ol"}))
        if tag not in EMPTY:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self._leave(DEEPEST - 1)
            self._open.append((self._open or [_PAGE])[-1].inner(tag, names))
            self._within[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if any(self._within[tag] for tag in HIDDEN):
            return
        if not self._around and data.strip():
            self._around = (self._open or [_PAGE])[-1]
        self._parts.append(data)
        if self._within["a"]:
            self._linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.found


def describe(block: Block) -> list[str]:
    """The block's features."""
    return [
        "any",
        *(f"in {tag}" for tag in sorted(block.around.tags)),
        *(f"named {name}" for name in sorted(block.around.names)),
        f"own {block.around.block}",
        f"size {min(8, len(block.text).bit_length())}",
        f"linked {min(3, 4 * block.linked // max(1, len(block.text)))}",
        f"sentence {block.text[-1] in '.!?'}",
        f"sign {'©' in block.text}",
    ]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@dataclass
class ArticleField:
    """Weights of features for the label "article", and of each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, page: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(name, 0.0) for name in names) for names in page]

    def decode(self, page: list[list[str]]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        best, back = [0.0, 0.0], []
        for i, score in enumerate(self.scores(page)):
            if i:
                came = [max((0, 1), key=lambda a, b=b: best[a] + self.steps[a][b]) for b in (0, 1)]
                best = [best[came[b]] + self.steps[came[b]][b] for b in (0, 1)]
                back.append(came)
            best[1] += score
        labels = [int(best[1] > best[0])]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return [bool(label) for label in reversed(labels)][: len(page)]

    def _learn(self, page: list[list[str]], labels: list[int], rate: float) -> None:
        """One gradient step on the page's log-likelihood (forward-backward)."""
        scores, steps, n = self.scores(page), self.steps, len(page)
        ahead, behind = [[0.0, scores[0]]], [[0.0, 0.0]]
        for score in scores[1:]:
            a = ahead[-1]
            ahead.append([_log_sum(a[0] + steps[0][b], a[1] + steps[1][b]) + b * score for b in (0, 1)])
        for score in reversed(scores[1:]):
            c = behind[-1]
            behind.append([_log_sum(steps[a][0] + c[0], steps[a][1] + score + c[1]) for a in (0, 1)])
        behind.reverse()
        total = _log_sum(*ahead[-1])
        for i in range(n):
            wrong = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
            for name in page[i]:
                self.weights[name] += rate * wrong
        change = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):
            change[labels[i - 1]][labels[i]] += 1
            for a in (0, 1):
                for b in (0, 1):
                    change[a][b] -= math.exp(ahead[i - 1][a] + steps[a][b] + b * scores[i] + behind[i][b] - total)
        self.steps = [[steps[a][b] + rate * change[a][b] / n for b in (0, 1)] for a in (0, 1)]

    @classmethod
    def train(cls, pages: list[str], epochs: int = 8, rate: float = 0.1, seed: int = 1) -> ArticleField:
        """Fit to pages whose article text starts with MARK, in each of its blocks."""
        examples = []
        for html in pages:
            blocks = page_blocks(html)
            labels = [int(MARK in block.text) for block in blocks]
            for block in blocks:
                block.text = block.text.replace(MARK, "") or " "
            if blocks:
                examples.append(([describe(block) for block in blocks], labels))
        model, rng = cls(defaultdict(float)), random.Random(seed)
        for epoch in range(epochs):
            rng.shuffle(examples)
            for page, labels in examples:
                model._learn(page, labels, rate / (1 + epoch))
        model.weights = dict(model.weights)
        return model

    def main_text(self, html: str) -> str:
        blocks = page_blocks(html)
        chosen = self.decode([describe(block) for block in blocks]) if blocks else []
        return " ".join(block.text for block, keep in zip(blocks, chosen, strict=True) if keep)


def extract_text(pages: DataFrame, model: ArticleField | None = None, html: str = "html") -> DataFrame:
    """Replace the html column by ``text``, the page's main text.

    A null or empty page, or one without an article, gives an empty text. Other columns stay;
    one named text is replaced.
    """
    kept = pages.select(*[pages[c] for c in pages.columns if c not in ("text", html)], pages[html])
    schema = T.StructType([*kept.drop(html).schema, T.StructField("text", T.StringType())])
    shared = pages.sparkSession.sparkContext.broadcast(model or ArticleField.train(labelled_pages(600)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(page.as_py() or "") for page in batch[html]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)
