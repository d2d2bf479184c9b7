"""Token counts of texts without producing the tokens."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyspark
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import once_per_worker, schema_of
from cartwheel.llm.words import small_batches

_KNOWN_WORDS = 500_000
_CONTROLS = re.compile("[\x1c-\x1f]")


class _Chunks(dict):
    """Counts of stretches of text without white space, made when first asked for."""

    def __init__(self, counter: MergeCounter):
        self.counter = counter

    def __missing__(self, chunk: str) -> int:
        self[chunk] = count = self.counter.count_chunk(chunk)
        return count


class MergeCounter:
    """Counts the tokens of a word-level BPE file of the `tokenizers` library.

    The file's text rules are NFC, white space to spaces, lower case, and a pattern whose matches
    are the words; each word's last byte carries an end mark. A file with other rules is refused.
    """

    def __init__(self, file_json: str):
        config = json.loads(file_json)
        rules = [x["type"] for x in config["normalizer"]["normalizers"]]
        split, alphabet = config["pre_tokenizer"]["pretokenizers"]
        if rules != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or not split["invert"] or alphabet["type"] != "ByteLevel" or alphabet["use_regex"]:
            raise ValueError("the tokenizer file has text rules that counting by merges does not know")
        self.word = regex.compile(split["pattern"]["Regex"])
        special = [x["content"] for x in config["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        vocab, end = config["model"]["vocab"], config["model"]["end_of_word_suffix"]
        self.inner, self.last = ([vocab[c + x] for c in _byte_characters()] for x in ("", end))
        # A merge is known by its two symbols, and gives its rank and the symbol that it makes.
        self.merges = {(vocab[a] << 32) | vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(config["model"]["merges"])}
        self.known: dict[str, int] = {}
        self.chunks = _Chunks(self)

    def count(self, text: str) -> int:
        total = 0
        if self.special and "<" in text and (found := self.special.findall(text)):
            total, parts = len(found), self.special.split(text)
        else:
            parts = [text]
        if len(self.chunks) > _KNOWN_WORDS:
            self.known, self.chunks = {}, _Chunks(self)
        # No word goes over white space. Python splits at four control characters that the file's rules do not take for it.
        return total + sum(self.count_chunk(x) if _CONTROLS.search(x) else sum(map(self.chunks.__getitem__, x.split())) for x in parts)

    def count_chunk(self, chunk: str) -> int:
        total = 0
        # Lower case goes character by character: no rule for a final sigma.
        for word in self.word.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()):
            if word not in self.known:
                self.known[word] = self.count_word(word.encode())
            total += self.known[word]
        return total

    def count_word(self, word: bytes) -> int:
        """Symbols at the start less the merges: the pair of lowest rank, the leftmost first, merges until none is left.

        A heap holds the pairs, and links between neighbours show where a merged symbol's new pairs
        are. A pair on the heap is stale once a symbol of it has merged with another.
        """
        merges = self.merges
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        n = count = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            pair = (symbols[i] << 32) | symbols[i + 1]
            if pair in merges:
                heap.append((merges[pair][0], i, pair))
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or symbols[i] < 0 or (symbols[i] << 32) | symbols[j] != pair:
                continue
            symbols[i], symbols[j] = merges[pair][1], -1
            after[i] = k = after[j]
            count -= 1
            if k < n:
                before[k] = i
                pair = (symbols[i] << 32) | symbols[k]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], i, pair))
            h = before[i]
            if h >= 0:
                pair = (symbols[h] << 32) | symbols[i]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], h, pair))
        return count


def _byte_characters() -> list[str]:
    """The character for each byte in a byte-level vocabulary: printable ones stand for themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the UTF-8 bytes and tokens of every text, and tell which exceed `limit` tokens.

    The count is that of the `tokenizers` library without tokens it adds at the ends: byte pairs
    merge by rank on a heap, and a text has as many tokens as symbols at the start less merges.
    Special tokens' strings inside a text count as one token each, as the library reads them.

    Returns the id, `n_bytes`, `n_tokens` and `over_limit` for each row; null and empty texts have
    no tokens. Nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file_json = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = schema_of(rows.schema.fields[:1], "n_bytes long, n_tokens long")
    return rows.mapInArrow(_count(file_json), schema).withColumn("over_limit", F.col("n_tokens") > limit)


def _count(file_json: pyspark.Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_worker("token counts", file_json, MergeCounter)
        for batch in small_batches(batches):
            sizes, tokens = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i, text in enumerate(batch.column(1)):
                if text.is_valid:
                    sizes[i], tokens[i] = text.as_buffer().size, counter.count(text.as_py())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens)], names=[batch.schema.names[0], "n_bytes", "n_tokens"])

    return count
