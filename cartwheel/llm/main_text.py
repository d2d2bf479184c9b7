"""Main text of web pages: a linear-chain conditional random field labels the leaf blocks of each page."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import once_per_worker, schema_of
from cartwheel.llm.words import small_batches

#: Elements whose content is never shown as text.
_HIDDEN = "script style title template textarea xmp iframe noembed noframes noscript svg math canvas object".split()
#: Elements that start and end a block of text. All others are part of the text around them.
_BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 head header hgroup hr html ins label legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
_PARTS = frozenset("article aside dialog footer form header main menu nav search section".split())
_EMPTY = frozenset(["hr"])
#: What a start tag closes, and the elements beyond which it closes nothing.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"  # comments
    rf"|<(?P<hidden>{'|'.join(_HIDDEN)})(?=[\s/>])(?:.*?</(?P=hidden)(?=[\s/>])[^>]*+(?:>|\Z)|.*\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class Block:
    """A leaf block: its text, and what is known about its place and form."""

    text: str
    features: frozenset[str]


@dataclass(frozen=True)
class Extractor:
    """Weight of each feature, and of each label (other, main) to start with or to follow another."""

    weights: dict[str, float]
    first: tuple[float, float]
    turns: tuple[tuple[float, float], tuple[float, float]]


@lru_cache(1 << 14)
def _names(attributes: str) -> frozenset[str]:
    """Words in the names of an element, and their parts of four letters, which unknown compounds share with known ones."""
    found = set()
    for name in _NAMED.findall(attributes):
        for word in map(str.lower, _TOKEN.findall("".join(name))):
            found.add("." + word)
            found.update("~" + word[i : i + 4] for i in range(len(word) - 3))
    return frozenset(found)


def _form(text: str, linked: int) -> Iterator[str]:
    size = len(text)
    yield f"length {size.bit_length()}"
    yield f"links {4 * linked // size}"
    yield f"sentence {text[-1] in '.!?:;。！？…'}"
    yield f"stops {min(3, len(re.findall(r'[.!?]', text)))}"
    if "©" in text:
        yield "copyright"


def leaf_blocks(page: str) -> Iterator[Block]:
    """The blocks of text in page order, with white space turned into single spaces and character references decoded."""
    above: list[tuple[str, frozenset[str], frozenset[str]]] = [("", frozenset(), frozenset())]
    parts: list[str] = []
    linked, in_link, inline = 0, False, frozenset()

    def ended() -> Iterator[Block]:
        nonlocal linked, inline
        if parts and (text := " ".join("".join(parts).split())):
            tag, around, nearest = above[-1]
            yield Block(text, around | nearest | inline | {"at " + tag, *_form(text, min(linked, len(text)))})
        parts.clear()
        linked, inline = 0, frozenset()

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(html.unescape(page[at : found.start()]))
            linked += len(parts[-1]) if in_link else 0
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag not in _BLOCKS:
            if tag == "a":
                in_link = not found["end"]
            elif tag == "br":
                parts.append("\n")
            if found["attributes"]:
                inline |= _names(found["attributes"])
            continue
        yield from ended()
        if found["end"]:
            depth = next((i for i in range(len(above) - 1, 0, -1) if above[i][0] == tag), 0)
            if depth:
                del above[depth:]
            continue
        if above[-1][0] == "p":
            above.pop()
        closed, scope = _CLOSES.get(tag, ((), ()))
        for i in range(len(above) - 1, 0, -1) if closed else ():
            if above[i][0] in closed:
                del above[i:]
                break
            if above[i][0] in scope:
                break
        if tag not in _EMPTY:
            names = _names(found["attributes"])
            # What the nearest part of the page says counts on its own, too: an advert in an article is an advert.
            nearest = frozenset("part " + x for x in (tag, *names)) if names or tag in _PARTS else above[-1][2]
            above.append((tag, above[-1][1] | {"in " + tag} | names, nearest))
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    yield from ended()


def main_blocks(page: str, extractor: Extractor) -> list[str]:
    """Texts of the blocks that the best sequence of labels takes as main, by Viterbi's algorithm."""
    blocks = list(leaf_blocks(page))
    if not blocks:
        return []
    (oo, om), (mo, mm) = extractor.turns
    weight = extractor.weights.get
    other, main = extractor.first
    came: list[tuple[bool, bool]] = []  # for each block, whether the best way to its label other, and to main, comes from main
    for i, block in enumerate(blocks):
        if i:
            came.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm)
        main += sum(weight(x, 0.0) for x in block.features)
    is_main, found = main > other, []
    for i in range(len(blocks) - 1, -1, -1):
        if is_main:
            found.append(blocks[i].text)
        is_main = came[i - 1][is_main] if i else False
    return found[::-1]


def fit_extractor(pages: Iterable[tuple[str, str]], steps: int = 200, rate: float = 0.3, penalty: float = 0.3) -> Extractor:
    """Learn from pages with known main texts, whose blocks are separated by empty lines.

    Maximises the likelihood of the labels of all blocks given the page, by gradient steps on all pages at once. This
    runs where it is called, so give it a bounded number of pages: some thousands are plenty.
    """
    number: dict[str, int] = defaultdict(lambda: len(number))
    features, block_of, labels, lengths = [], [], [], []
    for page, text in pages:
        known, at = text.split("\n\n"), 0
        blocks = list(leaf_blocks(page))
        for block in blocks:
            is_main = at < len(known) and block.text == " ".join(known[at].split())
            at += is_main
            features += (number[x] for x in sorted(block.features))
            block_of += [len(labels)] * len(block.features)
            labels.append(is_main)
        if blocks:
            lengths.append(len(blocks))
    if not labels:
        raise ValueError("the labelled pages hold no text")
    features, block_of, truth, lengths = np.array(features), np.array(block_of), np.array(labels, float), np.array(lengths)
    page_of, place = np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])
    inside = np.arange(lengths.max()) < lengths[:, None]
    known_pairs = np.zeros((2, 2))
    follows = np.flatnonzero(place > 0)
    np.add.at(known_pairs, (truth[follows - 1].astype(int), truth[follows].astype(int)), 1)
    known_first = np.bincount(truth[place == 0].astype(int), minlength=2)
    values = np.zeros(len(number) + 6)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = np.zeros((*inside.shape, 2))
        scores[page_of, place, 1] = np.bincount(block_of, values[features], len(truth))
        first, turns = values[-6:-4], values[-4:].reshape(2, 2)
        chance, pairs = _marginals(scores, inside, first, turns)
        error = truth - chance[page_of, place, 1]
        slope = np.concatenate([np.bincount(features, error[block_of], len(number)), known_first - chance[:, 0].sum(axis=0), (known_pairs - pairs).ravel()]) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    as_pair = lambda x: (float(x[0]), float(x[1]))
    return Extractor({name: float(values[i]) for name, i in number.items() if abs(values[i]) > 1e-3}, as_pair(values[-6:-4]), (as_pair(values[-4:-2]), as_pair(values[-2:])))


def _marginals(scores: np.ndarray, inside: np.ndarray, first: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label of each block, and the expected number of each pair of neighbouring labels, by forward and backward sums."""
    steps = inside.shape[1]
    goes_on = inside.T
    forward, backward = np.zeros((steps, 2, len(scores))), np.zeros((steps, 2, len(scores)))
    scores = np.ascontiguousarray(scores.transpose(1, 2, 0))
    forward[0] = first[:, None] + scores[0]
    for t in range(1, steps):
        before = forward[t - 1]
        forward[t] = np.where(goes_on[t], np.logaddexp(before[0] + turns[0][:, None], before[1] + turns[1][:, None]) + scores[t], before)
    total = np.logaddexp(*forward[-1])
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        after = scores[t] + backward[t]
        for label in (0, 1):
            on = turns[label][:, None] + after
            pairs[label] += np.exp(forward[t - 1, label] + on - total)[:, goes_on[t]].sum(axis=1)
            backward[t - 1, label] = np.where(goes_on[t], np.logaddexp(*on), 0)
    return (np.exp(forward + backward - total) * goes_on[:, None]).transpose(2, 0, 1), pairs


def extract_main_text(pages: DataFrame, extractor: Extractor, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Find the main text of each page: the article, without the parts that surround or interrupt it.

    A page is cut into leaf blocks, stretches of text that no element of its own line divides. Each is described by the elements it lies in, their
    names, and its length, links and punctuation; the extractor labels all blocks of a page together.

    Returns the id as it is and `main_text`: the blocks in page order with an empty line between them. White space
    inside a block is one space, character references are decoded, and markup, scripts and styles are gone. A null or
    empty page, or one without main text, gives an empty text. Every row is worked on by itself, so ids may be null or repeat.
    """
    rows = pages.select(F.col(id_col), F.col(html_col).cast("string").alias("_html"))
    shared = pages.sparkSession.sparkContext.broadcast(extractor)
    return rows.mapInArrow(_extract(shared), schema_of(rows.schema.fields[:1], "main_text string"))


def _extract(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = once_per_worker("main text extractor", shared, lambda x: x)
        for batch in small_batches(batches):
            texts = ["\n\n".join(main_blocks(x.as_py() or "", extractor)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[batch.schema.names[0], "main_text"])

    return extract
