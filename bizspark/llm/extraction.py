"""Main text of web pages by a conditional random field over leaf blocks.

A page is a sequence of leaf blocks: runs of text between block-level tags.
A block's features are the tags and class names of its ancestors and the look
of its text; a linear-chain conditional random field labels the blocks as main
text or not, decoded by Viterbi.  The model is fitted to the labelled pages of
:mod:`bizspark.llm.page_layouts`, once for each run, in a second or two.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizspark.llm.common import rows
from bizspark.llm.page_layouts import LABEL, labelled_pages

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
SILENT = frozenset("head title script style noscript template textarea select option button svg math iframe "
                   "object audio video canvas".split())
#: Elements that can stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
#: Elements that end an open one of their own kind.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
_NAME_PART = re.compile("[a-z]+")
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    text: str
    linked: int
    ancestors: frozenset[str]
    label: int | None


class _Open(NamedTuple):
    tag: str
    ancestors: frozenset[str]
    silent: bool
    label: int | None


class _Leaves(HTMLParser):
    """Collects the leaf blocks of a page."""

    def __init__(self, labelled: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.open = [_Open("", frozenset(), False, None)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        if self.parts:
            text = _SPACE.sub(" ", "".join(self.parts)).strip()
            if text:
                inside = self.open[-1]
                self.blocks.append(Block(text, self.linked, inside.ancestors, inside.label))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.end_block()
            self.leave("head")
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in SELF_ENDING:
            self.leave(tag, within=("table", "ul", "ol", "dl", "div", "article", "section", "blockquote"))
        above = self.open[-1]
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower()
        # What a whole page is called says nothing about its parts.
        own = {f"<{tag}>"} if tag in ("html", "body") else {
            f"<{tag}>", *(n.removesuffix("s") for n in _NAME_PART.findall(names))}
        ancestors = above.ancestors if own <= above.ancestors else above.ancestors | own
        label = int(given[LABEL]) if self.labelled and LABEL in given else above.label
        self.open.append(_Open(tag, ancestors, above.silent or tag in SILENT, label))

    def leave(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag not in INLINE:
            self.end_block()
            self.leave(tag)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections that the parser does not know, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and not data.isspace():
            self.leave("head")
        if not self.open[-1].silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str | None, labelled: bool = False) -> list[Block]:
    """The leaf blocks of a page; ``labelled`` pages tell which are main text."""
    parser = _Leaves(labelled)
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    if all("<form>" in b.ancestors for b in parser.blocks):
        # Some servers wrap every page in a form, which is no form in the page.
        return [b._replace(ancestors=b.ancestors - {"<form>", "form"}) for b in parser.blocks]
    return parser.blocks


def features(block: Block) -> list[str]:
    n = len(block.text)
    return [*block.ancestors, "any", f"length {min(n.bit_length(), 9)}", f"linked {4 * min(block.linked, n) // n}",
            f"ends {block.text[-1] in '.!?:;'}"]


class BlockField:
    """Linear-chain conditional random field with the labels 0 and 1."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray) -> None:
        #: By feature: how much it speaks for label 1; by pair of labels: their sequence.
        self.weights, self.steps = weights, steps

    @classmethod
    def fit(cls, pages: list[list[Block]], rounds: int = 300, rate: float = 0.5, decay: float = 1e-4) -> BlockField:
        """Maximise the likelihood of the blocks' labels by gradient ascent."""
        names = {f: i for i, f in enumerate(sorted({f for p in pages for b in p for f in features(b)}))}
        longest = max(map(len, pages))
        x = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
        y, real = np.zeros((len(pages), longest), dtype=int), np.zeros((len(pages), longest), dtype=bool)
        for i, page in enumerate(pages):
            for t, block in enumerate(page):
                x[i, t, [names[f] for f in features(block)]] = 1
                y[i, t], real[i, t] = block.label or 0, True
        w, steps = np.zeros(len(names)), np.zeros((2, 2))
        w_seen, steps_seen = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
        pairs = real[:, 1:]
        true_steps = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
        for _ in range(rounds):
            own = np.stack([np.zeros(y.shape), x @ w], axis=2)
            ahead, back = np.zeros_like(own), np.zeros_like(own)
            ahead[:, 0] = own[:, 0]
            for t in range(1, longest):
                ahead[:, t] = own[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
            for t in range(longest - 2, -1, -1):
                after = own[:, t + 1] + back[:, t + 1]
                back[:, t] = np.where(real[:, t + 1, None], np.logaddexp(
                    after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1]), 0)
            whole = np.logaddexp(*(ahead[:, 0] + back[:, 0]).T)[:, None]
            of_one = np.exp(ahead[:, :, 1] + back[:, :, 1] - whole) * real
            w_up = np.einsum("pt,ptf->f", (y - of_one) * real, x) - decay * len(pages) * w
            expected = np.array([[(np.exp(ahead[:, :-1, a] + steps[a, b] + own[:, 1:, b] + back[:, 1:, b] - whole)
                                   * pairs).sum() for b in (0, 1)] for a in (0, 1)])
            steps_up = true_steps - expected
            w_seen += w_up ** 2
            steps_seen += steps_up ** 2
            w += rate * w_up / np.sqrt(w_seen)
            steps += rate * steps_up / np.sqrt(steps_seen)
        return cls({f: float(w[i]) for f, i in names.items()}, steps)

    def decode(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        weight, zero, one, came = self.weights.get, 0.0, 0.0, []
        for t, block in enumerate(blocks):
            own = sum(weight(f, 0.0) for f in features(block))
            if t:
                came.append((zero + s00 < one + s10, zero + s01 < one + s11))
                zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11)
            one += own
        labels = [int(one > zero)] if blocks else []
        for step in reversed(came):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    White space inside a block becomes one space, blocks are joined by line
    breaks.  A page without main text, empty or null gives an empty text.
    Repeated rows stay repeated; other columns are not carried."""
    model = BlockField.fit([leaf_blocks(p, labelled=True) for p in labelled_pages()])
    shared = pages.sparkSession.sparkContext.broadcast((model.weights, model.steps))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = BlockField(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, texts = batch.slice(start, 256), []
                for html, in rows([part], "html"):
                    blocks = leaf_blocks(html)
                    texts.append("\n".join(b.text for b, main in zip(blocks, field.decode(blocks)) if main))
                yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"),
                                       "text": pa.array(texts, pa.string())})

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).alias("html")).mapInArrow(run, "page_id long, url string, text string")
