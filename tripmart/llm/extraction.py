"""Main text of web pages, by a conditional random field over text blocks.

A page is cut into blocks: the text between two block-level tags. Each block is
described by its ancestors' tags and class names and by its own text. A
linear-chain conditional random field, trained on labelled pages, weighs these
features and how labels follow one another; Viterbi decoding then marks each
block of a page as main text or not.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import tables
from tripmart.llm.batches import portions
from tripmart.llm.labelled_pages import labelled_pages

#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Tags that hold no text: the void ones, and head, which may lack its end tag.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|noscript|template|iframe|svg|object|textarea|select|button"
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</(?P=hidden)\s*>|\Z)"""
                   r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>"""
                   r"""|(?P<text>[^<]+|<)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
OTHER, MAIN = 0, 1


class Context:
    """An open element: the features that it and its ancestors give to the blocks inside."""

    __slots__ = ("tag", "parent", "features", "children")

    def __init__(self, tag: str, parent: Context | None, features: frozenset):
        self.tag, self.parent, self.features, self.children = tag, parent, features, {}

    def child(self, tag: str, attributes: str) -> Context:
        found = self.children.get((tag, attributes))
        if found is None:
            names = " ".join("".join(values) for values in NAMES.findall(attributes))
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            own = {f"in:{tag}", *(f"named:{word}" for word in words)}
            found = self.children[tag, attributes] = Context(tag, self, self.features | own)
        return found


def text_features(text: str, linked: int) -> list[str]:
    size = len(text)
    return [f"length:{min(size.bit_length(), 10)}", f"linked:{3 * linked // max(size, 1)}",
            "ends:stop" if text[-1] in ".!?…。\"'»”" else "ends:open", "words:few" if text.count(" ") < 4 else "words:many"]


def blocks_of(page: str) -> list[tuple[str, frozenset, list[str]]]:
    """Text, ancestor features and text features of each block, in page order."""
    here, found, pieces, linked, links = Context("", None, frozenset()), [], [], 0, 0

    def close() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            found.append((text, here.features, text_features(text, linked)))
        pieces, linked = [], 0

    for token in TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if links else 0
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token["close"] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        if not token["close"]:
            if tag not in VOID and not token["rest"].endswith("/"):
                here = (here.parent if tag == here.tag in ("p", "li") else here).child(tag, token["rest"])
            continue
        opened = here
        while opened.parent and opened.tag != tag:
            opened = opened.parent
        here = opened.parent or here
    close()
    return found


class ChainField:
    """Linear-chain conditional random field with two labels."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.steps = np.zeros((2, 2))

    def emissions(self, blocks: list[tuple[str, frozenset, list[str]]]) -> np.ndarray:
        """How much each block speaks for main text."""
        get = self.weights.get
        return np.array([sum(get(f, 0.0) for f in around) + sum(get(f, 0.0) for f in own) for _, around, own in blocks]
                        ) + get("always", 0.0)

    def decode(self, emissions: np.ndarray) -> list[int]:
        """The most probable labels (Viterbi)."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for place, emission in enumerate(emissions.tolist()):
            if place:
                back.append((other + oo < main + mo, other + om < main + mm))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += emission
        labels = [int(main > other)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def train(self, pages: list[tuple[list, list[int]]], epochs: int = 12, rate: float = 0.2, decay: float = 1e-4) -> ChainField:
        """Stochastic gradient ascent on the labels' log likelihood."""
        random = np.random.default_rng(3)
        for epoch in range(epochs):
            for page in random.permutation(len(pages)):
                blocks, labels = pages[page]
                step = rate / (1 + epoch)
                chances, pairs = self.marginals(self.emissions(blocks))
                for (_, around, own), label, chance in zip(blocks, labels, chances):
                    for feature in (*around, *own, "always"):
                        old = self.weights.get(feature, 0.0)
                        self.weights[feature] = old + step * (label - chance - decay * old)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                self.steps += step * (seen - pairs - decay * self.steps)
        return self

    def marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of main text for each block, and expected numbers of label pairs (forward-backward)."""
        scores = np.stack([np.zeros_like(emissions), emissions], axis=1)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for i in range(1, len(scores)):
            ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + self.steps))
            behind[-i - 1] = np.logaddexp(*(self.steps + scores[-i] + behind[-i]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = np.exp(ahead[:-1, :, None] + self.steps + (scores + behind)[1:, None, :] - total).sum(axis=0)
        return np.exp(ahead + behind - total)[:, MAIN], pairs


def train_field(pages: int = 800) -> ChainField:
    """A field trained on so many labelled pages."""
    examples = []
    for page, wanted in labelled_pages(pages):
        blocks = blocks_of(page)
        examples.append((blocks, [int(text in wanted) for text, _, _ in blocks]))
    return ChainField().train(examples)


def main_text(field: ChainField, page: str | None) -> str:
    """Main-text blocks joined by line breaks; empty if there are none."""
    blocks = blocks_of(page) if page else []
    if not blocks:
        return ""
    return "\n".join(text for (text, _, _), label in zip(blocks, field.decode(field.emissions(blocks))) if label == MAIN)


def extract(pages: DataFrame, field: ChainField) -> DataFrame:
    """``pages`` with ``text`` added, the main text of the whole ``html``; NULL html gives empty text."""
    @F.arrow_udf("string")
    def text_of(documents: pa.Array) -> pa.Array:
        return pa.array((main_text(field, page) for part in portions(documents) for page in part.to_pylist()), pa.string())

    return pages.withColumn("text", text_of("html"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = tables.read(spark, source_dir, "pages").select("page_id", "url", "html")
    return (extract(pages, train_field()).drop("html")
            .withColumn("n_chars", F.length("text").cast("long")))
