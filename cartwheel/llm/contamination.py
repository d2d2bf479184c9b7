"""Benchmark decontamination: which documents contain passages of test items."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import once_per_worker, schema_of
from cartwheel.llm.words import ALPHANUMERIC, small_batches

#: Text of test items that goes into one automaton. It takes some 350 times as much memory in each Python worker.
AUTOMATON_TEXT_BYTES = 500_000

# Byte for byte, so that a place in the normalised text is the same place in the original.
_NORMAL = bytes(b + 0x20 if 0x41 <= b <= 0x5A else b if ALPHANUMERIC[b] else 0x20 for b in range(256))

_FOUND = "n_words long, n_hit long, items array<string>, runs array<struct<first_word:long,last_word:long,start:long,end:long>>"
_RUNS = pa.list_(pa.struct([(x, pa.int64()) for x in ("first_word", "last_word", "start", "end")]))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the passages of each document that occur in test questions or answers.

    Words are runs of ASCII letters, digits and non-ASCII characters, without regard to the case of A-Z.
    Every run of `window` words of an item, or all words of a shorter item, is a pattern of one
    Aho-Corasick automaton, and each document is read once against it. Items with more text than
    one automaton may hold are dealt over several, which read the documents one after the other;
    rows are never shuffled.

    Returns a row for each document: its id, `n_words`, `n_hit` (words inside any match), `items`
    (ids of the matching items, as strings in no order) and `runs` (the matched stretches: first and last word,
    and start and end as character offsets in the original text). A null or empty text has no
    words. Items without words match nothing; an item without an id counts in `n_hit` and `runs`
    but is not listed. Repeated rows are treated one by one.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("words")).where("words is not null")
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-size // AUTOMATON_TEXT_BYTES))
    out = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = schema_of(out.schema.fields, _FOUND)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        patterns: dict[str, tuple[int, set[str]]] = {}
        for row in rows:
            for length, pattern in _patterns(row["words"], window):
                patterns.setdefault(pattern, (length, set()))[1].update([row["item"]] if row["item"] is not None else [])
        out = out.mapInArrow(_scan(spark.sparkContext.broadcast(patterns)), schema)
    return out.drop("text")


def _patterns(text: str, window: int) -> Iterator[tuple[int, str]]:
    words = text.encode().translate(_NORMAL).split()
    for i in range(max(min(1, len(words)), len(words) - window + 1)):
        part = words[i : i + window]
        yield len(part), _joined(part)


def _joined(words: list[bytes]) -> str:
    """Words between single spaces; Latin-1 keeps one character for each byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _built(patterns: dict[str, tuple[int, set[str]]]) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for pattern, found in patterns.items():
        automaton.add_word(pattern, found)
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _scan(patterns: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = once_per_worker("contamination", patterns, _built)
        for batch in small_batches(batches):
            before = batch.column(3).to_pylist() if batch.num_columns > 2 else None
            items = batch.column(4).to_pylist() if before else [[] for _ in range(len(batch))]
            runs = batch.column(5).to_pylist() if before else [[] for _ in range(len(batch))]
            n_words, n_hit = np.zeros(len(batch), np.int64), np.array(before or [0] * len(batch), np.int64)
            for i, text in enumerate(batch.column(1)):
                normal = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(_NORMAL)
                words = normal.split()
                n_words[i] = len(words)
                if automaton and words and (found := list(automaton.iter(line := _joined(words)))):
                    n_hit[i], runs[i] = _hits(text.as_py(), normal, line, found, runs[i])
                    items[i] = sorted(set(items[i]).union(*(ids for _, (_, ids) in found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), pa.array(runs, _RUNS)],
                names=[batch.schema.names[0], "text", "n_words", "n_hit", "items", "runs"])

    return scan


def _hits(text: str, normal: bytes, line: str, found: list, known: list[dict]) -> tuple[int, list[dict]]:
    """Number of words in matches or known runs, and these as runs with their places in the text."""
    inside = np.frombuffer(normal, np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)
    change = np.zeros(len(starts) + 1, np.int64)
    for last_char, (length, _) in found:
        after = int(np.searchsorted(gaps, last_char))
        change[after - length] += 1
        change[after] -= 1
    for run in known:
        change[run["first_word"]] += 1
        change[run["last_word"] + 1] -= 1
    covered = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    raw = text.encode()
    place = lambda at: len(raw[:at].decode())
    return int(covered.sum()), [{"first_word": int(a), "last_word": int(b) - 1, "start": place(int(starts[a])), "end": place(int(ends[b - 1]))} for a, b in zip(edges[::2], edges[1::2], strict=True)]
