"""Removal of passages that repeat earlier documents word for word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrays import group_starts, packed, part_bits, runs, unpacked
from cartwheel.llm.tables import broadcast_if_small, mark_copies, schema_of, stored
from cartwheel.llm.words import VISIBLE, Words, mix, small_batches, text_bytes, windows, word_blocks

#: Suffixes that a task sorts at a time, text whose suffixes make one subtree, and text whose repeats are joined up together.
SORTED_AT_ONCE, SUBTREE_TEXT_BYTES, BUCKET_TEXT_BYTES = 1 << 20, 4 << 20, 16 << 20
#: Numbers that a task hands over at a time, so that neither Python nor the JVM holds all that it has sorted once more.
SENT_AT_ONCE = 1 << 18

_PARTS = "part int, suffixes binary"
_REPEATS = "bucket int, repeats binary"


def repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the stretches of each document that also stand in a document with a smaller id.

    Suffixes that share their first `window` words share a passage, so each suffix is known by the hash
    of these words alone, its path, and no tree is built. As many leading bits of the paths as memory
    asks for deal them into parts, each sorted in one task. Before that, each task sorts the suffixes it
    reads and sends on only those of the smallest id for each path, so a passage that many documents share
    is no burden to the task that gets it. Repeats at neighbouring words join to maximal ones.

    Returns `id`, `variant` and the first and last words of the repeats as the arrays `firsts` and
    `lasts`, for documents that have any. `variant` is 0 unless ids repeat; it then tells texts with the same id apart.
    Rows without an id or text take no part. Paths are equal by chance once in some 10^19 pairs.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    repeated = not rows.where("id is not null").groupBy("id").count().where("count > 1").isEmpty()
    rows = rows.withColumn("variant", variant_of("text") if repeated else F.lit(0)).where("id is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits, bucket_bits = part_bits(size, SUBTREE_TEXT_BYTES), part_bits(size, BUCKET_TEXT_BYTES)
    found = (rows.mapInArrow(_suffixes(window, bits, bucket_bits), _PARTS).groupBy("part").applyInArrow(_subtree(bucket_bits), _REPEATS)
             .groupBy("bucket").applyInArrow(_joined_up(window), "id long, variant int, firsts array<int>, lasts array<int>"))
    return stored(found, "repeats")


def variant_of(text_col: str):
    return F.shiftrightunsigned(F.xxhash64(text_col), 33).cast("int")


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", returned_col: str | None = None) -> DataFrame:
    """Cut from each text what repeats a document with a smaller id in `window` words or more.

    Words are runs of anything but ASCII white space. Returns the id (or `returned_col` in its place), `n_words`, `n_removed` and `kept`, the
    text without those words (white space around them stays). Repeats are judged on the texts as
    they come in. Null texts stay null and have no words; rows without an id stay whole; rows
    with the same id do not count as earlier than one another.
    """
    returned = returned_col or id_col
    rows = mark_copies(docs.select(F.col(returned).alias("_returned"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id")))
    # A copy loses all its words, and what it repeats or is repeated in stands in the first such text too.
    found = repeated_passages(rows.where("not copied"), window, "id", "text")
    ids_repeat = not found.where("variant <> 0").isEmpty()
    rows = rows.withColumn("variant", variant_of("text") if ids_repeat else F.lit(0))
    keyed = rows.join(broadcast_if_small(found, 64), ["id", "variant"], "left").select("_returned", "text", "firsts", "lasts", "copied")
    return keyed.mapInArrow(_cut(window), schema_of(keyed.schema.fields[:1], "n_words long, n_removed long, kept string")).withColumnRenamed("_returned", returned)


def _suffixes(window: int, bits: int, bucket_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        *columns, later = _by_node(held)
        repeats = [x[later] for x in columns[1:]]
        if later.any():
            for i in range(3):
                columns[i] = columns[i][~later]
        yield from _dealt("part", "suffixes", (columns[0] >> np.uint64(64 - bits)).astype(np.int32), *columns)
        columns.clear()
        buckets, *repeats = _by_bucket(*repeats, bucket_bits)
        yield from _dealt("part", "suffixes", -1 - buckets, *repeats)

    def suffixes_of(words: Words, all_ids: np.ndarray, variants: np.ndarray) -> tuple[np.ndarray, ...]:
        paths = windows(words.hashes, window)
        row = words.row_of_word()[: len(paths)]
        at = np.arange(len(paths))
        inside = at + window <= words.bounds[row + 1]
        row, at = row[inside], at[inside]
        doc = words.first_row + row
        return paths[inside], all_ids[doc], (variants[doc] << 32) | (at - words.bounds[row])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in small_batches(batches):
            all_ids, variants = batch.column(0).to_numpy(), batch.column(2).to_numpy().astype(np.int64)
            for words in word_blocks(batch.column(1), VISIBLE):
                held.append(suffixes_of(words, all_ids, variants))
                count += len(held[-1][0])
                if count >= SORTED_AT_ONCE:
                    yield from send(held)
                    held, count = [], 0
        if count:
            yield from send(held)

    return suffixes


def _by_node(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Suffixes (path, id, place) in the order of their paths, and which of them have one of a smaller id at the same node. Empties `held`."""
    columns = [np.concatenate([x[i] for x in held]) for i in range(3)]
    held.clear()
    order = np.argsort(columns[0], kind="stable")
    for i in range(3):
        columns[i] = columns[i][order]
    paths, ids, places = columns[0], columns[1].view(np.int64), columns[2].view(np.int64)
    starts = group_starts(paths)
    smallest = np.minimum.reduceat(ids, starts) if len(ids) else ids
    return paths, ids, places, ids > np.repeat(smallest, np.diff(np.append(starts, len(ids))))


def _by_bucket(ids: np.ndarray, places: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """Places in the order of the buckets to which their documents belong: bucket, id, place."""
    buckets = (mix(ids.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
    order = np.lexsort((places, ids, buckets))
    return buckets[order], ids[order], places[order]


def _dealt(key: str, value: str, keys: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal keys, with its stretch of all columns as one value: many small rows would cost more than what they hold."""
    cuts = runs(keys)
    ends = np.array([c.stop for c in cuts], np.int64) * len(columns)
    for some in runs(ends // SENT_AT_ONCE):
        values = [packed(np.concatenate([x[c].view(np.uint64) for x in columns])) for c in cuts[some]]
        yield pa.RecordBatch.from_arrays([pa.array(keys[[c.start for c in cuts[some]]], pa.int32()), pa.array(values, pa.binary())], names=[key, value])


def _columns(table: pa.Table, name: str, count: int) -> list[np.ndarray]:
    """The columns in each row that `_dealt` has made."""
    return [unpacked(x.as_buffer()).reshape(count, -1) for x in table.column(name)]


def _subtree(bucket_bits: int) -> Callable[[pa.Table], pa.Table]:
    def subtree(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        if part < 0:  # repeats that a task has found among its own texts
            return pa.table({"bucket": pa.array([-1 - part] * len(table), pa.int32()), "repeats": table.column("suffixes")})
        _, ids, places, later = _by_node(_columns(table, "suffixes", 3))
        return pa.Table.from_batches(_dealt("bucket", "repeats", *_by_bucket(ids[later], places[later], bucket_bits)), pa.schema({"bucket": pa.int32(), "repeats": pa.binary()}))

    return subtree


def _joined_up(window: int) -> Callable[[pa.Table], pa.Table]:
    def joined_up(table: pa.Table) -> pa.Table:
        ids, places = np.concatenate(_columns(table, "repeats", 2), axis=1).view(np.int64)
        order = np.lexsort((places, ids))
        ids, places = ids[order], places[order]
        new_doc = np.concatenate([[True], (ids[1:] != ids[:-1]) | (places[1:] >> 32 != places[:-1] >> 32)])
        starts = np.flatnonzero(new_doc | np.concatenate([[True], places[1:] > places[:-1] + window]))
        ends = np.append(starts[1:], len(ids)) - 1
        docs = np.flatnonzero(new_doc[starts])
        offsets = pa.array(np.append(docs, len(starts)).astype(np.int32))
        words = lambda x: pa.ListArray.from_arrays(offsets, pa.array((x & 0xFFFFFFFF).astype(np.int32)))
        return pa.table({"id": ids[starts[docs]], "variant": (places[starts[docs]] >> 32).astype(np.int32), "firsts": words(places[starts]), "lasts": words(places[ends] + window - 1)})

    return joined_up


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, n_removed = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            kept = batch.column(1)
            changed: dict[int, bytes] = {}
            copied = batch.column(4).to_numpy(zero_copy_only=False)
            has_repeats = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            _, offsets = text_bytes(kept)
            for words in word_blocks(kept, VISIBLE):
                rows = slice(words.first_row, words.first_row + words.rows)
                n_words[rows] = np.diff(words.bounds)
                for at in words.first_row + np.flatnonzero(has_repeats[rows] | copied[rows] & (n_words[rows] >= window)):
                    firsts, lasts = (np.array([0]), n_words[at : at + 1] - 1) if copied[at] else (batch.column(i)[int(at)].values.to_numpy() for i in (2, 3))
                    n_removed[at] = (lasts - firsts + 1).sum()
                    base = words.bounds[at - words.first_row]
                    edges = [offsets[at], *np.column_stack([words.starts[base + firsts], words.ends[base + lasts]]).ravel(), offsets[at + 1]]
                    changed[int(at)] = b"".join(words.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
            if changed:
                kept = pa.array([changed[i] if i in changed else x.as_buffer().to_pybytes() if x.is_valid else None for i, x in enumerate(kept)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n_removed), kept], names=[batch.schema.names[0], "n_words", "n_removed", "kept"])

    return cut
