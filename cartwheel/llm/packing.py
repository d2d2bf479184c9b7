"""Packing of tokenised documents into training sequences of equal length."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyspark
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import once_per_worker, schema_of

#: Windows that are balanced together, the room left in each on average, and the largest piece of a document's last part.
GROUP_WINDOWS, ROOM, PIECE = 16, 3, 128

_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_KNOWN_WORDS = 400_000


class ByteLevelEncoder:
    """Token ids of texts by a byte-level BPE file of the `tokenizers` library.

    Such a file splits a text before each space that follows another character, so words with
    the space before them are encoded once and looked up after that. Texts in which white space
    stands before a space, or which hold a special token's string, are encoded whole.
    """

    def __init__(self, file_json: str):
        config = json.loads(file_json)
        self.library = tokenizers.Tokenizer.from_str(file_json)
        self.special = [x["content"] for x in config["added_tokens"]]
        ranks = {bytes(_BYTE_OF[c] for c in token): i for token, i in config["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str | tuple[str], int] = {}
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > _KNOWN_WORDS:
            self.forget()
        words: list[list] = []
        new: set = set()
        for text in texts:
            if not text or _BLANK_BEFORE_SPACE.search(text) or any(x in text for x in self.special):
                words.append([])
                continue
            found: list = text.split(" ")
            found[:1] = [(found[0],)] if found[0] else []  # the only one without a space before it
            words.append(found)
            new.update(set(found).difference(self.known))
        if new:
            self._learn(list(new))
        return [self._looked_up(w) if w else self._whole(text) for text, w in zip(texts, words, strict=True)]

    def _learn(self, words: list) -> None:
        """Encode the words after a space as one text, and those that start a text by themselves."""
        joined = [x for x in words if isinstance(x, str) and x]
        single = [x for x in words if not (isinstance(x, str) and x)]
        ids = [self.encoding.encode_to_numpy("".join([" " + x for x in joined]), disallowed_special=())]
        lasts = np.searchsorted(np.cumsum(self.lengths[ids[0]]), np.cumsum([len(x.encode()) + 1 for x in joined])) + 1
        ids += [self.encoding.encode_to_numpy(x[0] if x else " ", disallowed_special=()) for x in single]
        lasts = np.append(lasts, np.cumsum([len(x) for x in ids])[1:])
        self.known.update(zip(joined + single, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.first = np.concatenate([self.first, self.first[-1] + lasts.astype(np.int64)])
        self.ids = np.concatenate([self.ids, *ids]).astype(np.uint32)

    def _looked_up(self, words: list) -> np.ndarray:
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        first, counts = self.first[at], self.first[at + 1] - self.first[at]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(first - before, counts) + np.arange(int(counts.sum()))]

    def _whole(self, text: str) -> np.ndarray:
        if any(x in text for x in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.uint32)


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


_BYTE_OF = _byte_alphabet()
# The split pattern of the library's ByteLevel pre-tokenizer.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def balanced(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items over windows of nearly equal sums by Karmarkar-Karp differencing; returns the items of each window.

    Each item starts as a partition of its own with all other windows empty. The two partitions
    with the widest spread merge again and again, the fullest window of one with the emptiest of the other.
    """
    heap = [(-n, i, [(0, [])] * (windows - 1) + [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        b = heap[0][2]
        merged = sorted([(x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b), strict=True)], key=_sum)
        least = merged[0][0]
        if least:  # only differences count from here on
            merged = [(x - least, p) for x, p in merged]
        heapq.heapreplace(heap, (-merged[-1][0], i, merged))
    return [items for _, items in heap[0][2]] if heap else []


def _sum(window: tuple[int, list[int]]) -> int:
    return window[0]


def windows_within(lengths: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows of at most so many tokens: as few as can hold them, one more whenever one is over capacity."""
    count = -(-sum(lengths) // capacity)
    while True:
        made = balanced(lengths, count)
        if all(sum(lengths[i] for i in w) <= capacity for w in made):
            return [w for w in made if w]
        count += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, and an end token after them, into sequences of at most `capacity` tokens.

    Each task packs the documents it reads, so nothing is shuffled. Stretches of `capacity` tokens
    of long documents are sequences by themselves. What is left of the documents is cut into
    pieces, gathered until it fills a group of windows, and dealt over these by Karmarkar-Karp
    differencing; a group takes one more window whenever one would exceed the capacity.

    Returns a row for each piece: the document's id, `start` (the document's tokens before it), `length`,
    `token_ids` (binary, unsigned little-endian 32-bit), `doc_tokens`, `sequence_id` (unique, with
    gaps) and `offset` in the sequence. A null or empty text is its end token alone. Repeated rows
    are packed each. An empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file_json = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = schema_of(rows.schema.fields[:1], "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")
    return rows.mapInArrow(_pack(file_json, capacity, end_id), schema)


def _pack(file_json: pyspark.Broadcast, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    piece = max(1, capacity * PIECE // 1024)
    full = GROUP_WINDOWS * max(1, capacity - ROOM)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker("packing", file_json, ByteLevelEncoder)
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []  # pieces (id, ids of the document, start, length) without a window
        tokens = 0
        out: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            for window in windows_within([x[3] for x in pieces], capacity):
                offset = 0
                for i in window:
                    out.append((*pieces[i], sequence, offset))
                    offset += pieces[i][3]
                sequence += 1

        name, kind = "", None
        for batch in batches:
            name, kind = batch.schema.names[0], batch.schema.types[0]
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [x or "" for x in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    start = 0
                    while len(ids) - start >= capacity:
                        out.append((doc, ids, start, capacity, sequence, 0))
                        sequence, start = sequence + 1, start + capacity
                    while start < len(ids):
                        # The last pieces of a group are small: they even out what the others leave.
                        length = min(piece, len(ids) - start, full - tokens, max(1, (full - tokens) // 8) if full - tokens < 6 * piece else piece)
                        waiting.append((doc, ids, start, length))
                        start, tokens = start + length, tokens + length
                        if tokens == full:
                            close(waiting)
                            waiting, tokens = [], 0
                if out:
                    yield _pieces(out, name, kind)
                    out = []
        if waiting:
            close(waiting)
            yield _pieces(out, name, kind)

    return pack


def _pieces(rows: list[tuple], name: str, kind: pa.DataType) -> pa.RecordBatch:
    longs = lambda values: pa.array(values, pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], kind), longs([r[2] for r in rows]), longs([r[3] for r in rows]), pa.array([r[1][r[2] : r[2] + r[3]].astype("<u4").tobytes() for r in rows], pa.binary()),
         longs([len(r[1]) for r in rows]), longs([r[4] for r in rows]), longs([r[5] for r in rows])],
        names=[name, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
