"""Toxic passages by maximal scoring segments, and a calibrated score for each document."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import schema_of, stored
from cartwheel.llm.words import ALPHANUMERIC, Words, mix, small_batches, windows, word_blocks

_SEGMENTS = "array<struct<first_word:int,last_word:int,start:int,end:int,weight:double>>"
_ARROW_SEGMENTS = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())]))


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes of the words that are more frequent in toxic texts
    weights: np.ndarray  # of these words
    other: float  # weight of any other word
    rate: float  # decay of the chance that a clean text has a segment of some weight
    density: float  # segments of clean texts per word
    slope: float
    intercept: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 200_000, prior_words: float = 50.0, word_cost: float = 0.25,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn word weights from labelled documents and calibrate them on others.

    At most `max_labelled` labelled ids, chosen by a hash, take part, which bounds what is
    broadcast and collected. Of near copies one takes part, or else a much copied text's words
    would pass for signs of its label. Three quarters of them give each word its log-odds between toxic and
    clean texts, under a Dirichlet prior of `prior_words` documents spread as the word is over the
    whole corpus. A word weighs what two standard errors leave of its log-odds, less `word_cost`,
    so a passage ends where such words become rare. The last quarter tells how heavy the passages
    of clean texts get by chance, and which evidence goes with label 1.

    Rows without an id, text or label are not learned from; an id labelled twice is toxic if
    either label is. Without examples of both labels every score is the share of label 1.
    """
    chosen = stored(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
                    .orderBy(F.xxhash64("id"), "id").limit(max_labelled), "toxicity-labels")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = stored(_without_copies(texts.join(F.broadcast(chosen), "id")), "toxicity-examples")
    held = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4)) == 0
    group = texts.join(F.broadcast(chosen.where(~held)), "id", "left").select("text", F.coalesce("label", F.lit(-1)).alias("label"))
    counts = group.mapInArrow(_count_words, "word long, clean long, toxic long, every long").groupBy("word").agg(*(F.sum(x).alias(x) for x in ("clean", "toxic", "every")))
    counts = stored(counts.where("word is null or clean > 0 or toxic > 0"), "toxicity-words")
    clean, toxic, every = (counts.where("word is null").first() or (None, 0, 0, 0))[1:]
    clean_words = counts.where("word is not null").agg(F.sum("clean")).first()[0] or 0
    # A word that no toxic example has cannot weigh more than others, so the examples bound what is collected.
    weigh = _weigh(np.array([clean, toxic, every - clean - toxic]), prior_words, word_cost)
    known = counts.where("word is not null and toxic > 0").mapInArrow(weigh, "word long, weight double, clean long").toArrow().sort_by("word")
    words, weights, seen = (known.column(x).to_numpy() for x in ("word", "weight", "clean"))
    rate = _decay_rate(np.append(weights, -word_cost), np.append(seen, clean_words - seen.sum()))

    sample = texts.join(F.broadcast(chosen.where(held)), "id").where("text is not null")
    model = ToxicityModel(words, weights, -word_cost, rate, 1.0, 0.0, 0.0)
    found = stored(_with_segments(sample.select("id", "text", "label"), model), "toxicity-calibration")
    clean = found.where("label = 0").agg(F.sum(F.size("segments")), F.sum("n_words")).first()
    model.density = ((clean[0] or 0) + 1) / ((clean[1] or 0) + 1)
    pairs = found.select(_evidence(model), "label").toPandas().to_numpy(dtype=np.float64)
    model.slope, model.intercept = _logistic(pairs[:, 0], pairs[:, 1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1 and list its toxic passages.

    One linear scan finds all maximal segments of positive weight. The number of such segments
    that a clean text of the same length has by chance falls exponentially with the weight; what
    a segment exceeds that by is its evidence, and the sum over the text gives the score.

    Returns a row for each document: the id, `score`, and `passages` (first and last word, start
    and end character, weight) whose evidence is positive. Null and empty texts have no passages
    and the lowest score. Nothing is shuffled.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    z = F.lit(model.slope) * _evidence(model) + F.lit(model.intercept)
    return _with_segments(rows, model).select(F.col(id_col), (1 / (1 + F.exp(-z))).alias("score"), F.filter("segments", lambda s: _excess(s, model) > 0).alias("passages"))


def _without_copies(texts: DataFrame) -> DataFrame:
    """Ids and labels of texts whose every smallest five-word hash, under several orders, is that of no smaller id."""
    orders = [f"s{i}" for i in range(4)]
    found = texts.mapInArrow(_smallest_windows, schema_of([texts.schema["id"], texts.schema["label"]], ", ".join(f"{x} long" for x in orders)))
    first = [F.min("id").over(Window.partitionBy(x)).alias(f"first_{x}") for x in orders]
    return found.select("id", "label", *first).where(" and ".join(f"id = first_{x}" for x in orders)).select("id", "label").distinct()


def _smallest_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        smallest = np.zeros((4, len(batch)), np.uint64)
        for words in word_blocks(batch.column(batch.schema.get_field_index("text")), ALPHANUMERIC, fold=True):
            for row in range(words.rows):
                own = words.hashes[words.bounds[row] : words.bounds[row + 1]]
                if len(own):
                    shingles = windows(own, min(5, len(own)))
                    for i in range(4):
                        smallest[i, words.first_row + row] = mix(shingles + np.uint64(i)).min()
        yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(x)) for x in ("id", "label")] + [pa.array(x.view(np.int64)) for x in smallest], names=["id", "label", "s0", "s1", "s2", "s3"])


def _excess(segment: Column, model: ToxicityModel) -> Column:
    return segment["weight"] * model.rate - F.log(F.col("n_words") * F.lit(model.density) + 1)


def _evidence(model: ToxicityModel) -> Column:
    return F.log1p(F.aggregate("segments", F.lit(0.0), lambda total, s: total + F.greatest(F.lit(0.0), _excess(s, model))))


def _weights(counts: np.ndarray, documents: np.ndarray, prior_words: float, word_cost: float) -> np.ndarray:
    clean, toxic, every = counts
    prior = prior_words * (every + 1) / (documents.sum() + 1)
    odds = []
    for k, n in ((toxic, documents[1]), (clean, documents[0])):
        odds.append(np.log((k + prior) / np.maximum(n + prior_words - k - prior, 0.5)))
    error = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    return np.clip(odds[0] - odds[1] - 2 * error, 0, None) - word_cost


def _decay_rate(weights: np.ndarray, clean: np.ndarray) -> float:
    """The positive number r at which exp(r * weight) is 1 on average over the words of clean texts."""
    share = (clean + 1e-3) / (clean + 1e-3).sum()
    low, high = 1e-3, 20.0
    for _ in range(60):
        r = (low + high) / 2
        low, high = (r, high) if (share * np.exp(np.minimum(r * weights, 600))).sum() < 1 else (low, r)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    share = (y.sum() + 0.5) / (len(y) + 1)
    a, b = 0.0, math.log(share / (1 - share))
    if len(set(y)) < 2 or x.std() == 0:
        return a, b
    for _ in range(50):  # Newton's steps with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([((y - p) * x).sum() - 1e-2 * a, (y - p).sum()])
        curve = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.linalg.solve(curve, gradient)
        a, b = a + float(np.clip(step[0], -2, 2)), b + float(np.clip(step[1], -2, 2))
    return max(a, 0.0), b


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word: clean, toxic and all; without a word, the documents themselves."""
    names = ["word", "clean", "toxic", "every"]
    for batch in small_batches(batches):
        labels = batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), *(pa.array([int(n)]) for n in ((labels == 0).sum(), (labels == 1).sum(), len(labels)))], names=names)
        for words in word_blocks(batch.column(0), ALPHANUMERIC, fold=True):
            distinct, word = np.unique(words.hashes, return_inverse=True)
            if len(distinct):
                pairs = np.unique(words.row_of_word() * len(distinct) + word)
                word, label = pairs % len(distinct), labels[words.first_row + pairs // len(distinct)]
                counts = [np.bincount(word[x], minlength=len(distinct)) for x in (label == 0, label == 1, slice(None))]
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)], names=names)


def _weigh(documents: np.ndarray, prior_words: float, word_cost: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weights of the words that weigh more than an unknown one."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _weights(np.array([batch.column(i).to_numpy() for i in (1, 2, 3)], np.float64), documents, prior_words, word_cost)
            found = pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights), batch.column(1)], names=["word", "weight", "clean"])
            yield found.filter(pa.array(weights > -word_cost))

    return weigh


def _scores(words: Words, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    known, weights, other = model
    hashes = words.hashes.view(np.int64)
    if not len(known):
        return np.full(len(hashes), other)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, weights[at], other)


def _with_segments(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Put n_words and segments in the place of the text, the second column."""
    schema = schema_of([f for i, f in enumerate(rows.schema) if i != 1], f"n_words long, segments {_SEGMENTS}")
    weights = rows.sparkSession.sparkContext.broadcast((model.words, model.weights, model.other))
    return rows.mapInArrow(_find_segments(weights), schema)


def _find_segments(weights: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words = np.zeros(len(batch), np.int64)
            segments: list[list[dict]] = [[] for _ in range(len(batch))]
            for words in word_blocks(batch.column(1), ALPHANUMERIC, fold=True):
                score = _scores(words, weights.value)
                n_words[words.first_row : words.first_row + words.rows] = np.diff(words.bounds)
                for row in np.unique(np.searchsorted(words.bounds, np.flatnonzero(score > 0), "right") - 1):
                    first, last = words.bounds[row : row + 2]
                    text = batch.column(1)[words.first_row + int(row)].as_buffer()
                    base = int(words.starts[first])
                    ahead = text.to_pybytes()
                    base -= _lead(ahead)
                    place = lambda at, ahead=ahead, base=base: len(ahead[: int(at) - base].decode())
                    segments[words.first_row + int(row)] = [
                        {"first_word": a, "last_word": b - 1, "start": place(words.starts[first + a]), "end": place(words.ends[first + b - 1]), "weight": w}
                        for a, b, w in maximal_segments(score[first:last])]
            others = [batch.column(i) for i in range(batch.num_columns) if i != 1]
            names = [x for i, x in enumerate(batch.schema.names) if i != 1]
            yield pa.RecordBatch.from_arrays([*others, pa.array(n_words), pa.array(segments, _ARROW_SEGMENTS)], names=[*names, "n_words", "segments"])

    return find


def _lead(text: bytes) -> int:
    """Bytes before the first word."""
    return int(np.argmax(ALPHANUMERIC[np.frombuffer(text, np.uint8)]))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of positive score, as first item, the item after the last, and score, in linear time.

    Of the segments found so far each keeps the sums before and at its end, and a link to the nearest one
    to its left that started lower. A new positive item either stands alone or joins all from the
    one that it links to, if it ends higher than that one.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum at the end, link
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, after = i, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((first, i + 1, before, after, j))
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, high - low) for a, b, low, high, _ in found]
