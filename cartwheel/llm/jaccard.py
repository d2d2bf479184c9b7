"""Exact Jaccard join of documents on word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.arrays import group_starts, packed, part_bits, runs, unpacked
from cartwheel.llm.graphs import components
from cartwheel.llm.tables import broadcast_if_small, mark_copies, schema_of, stored
from cartwheel.llm.words import VISIBLE, mix, small_batches, windows, word_blocks

#: Keys that a task sorts at a time; text whose keys go to one task; shingles that are compared in one task.
SORTED_AT_ONCE, PART_TEXT_BYTES, TILE_SHINGLES = 1 << 20, 16 << 20, 4 << 20

#: Size bands reach from one power of this to the next.
BAND = 1.25
#: Below so many shingles each one is a cell of its own.
FEW = 64
BITMAP_BITS = 512
#: Sets of a tile that meet in one group; a larger tile is compared in pairs of slices.
TILE_SETS = 8192


def similar_documents(docs: DataFrame, percent: int = 85, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least `percent` / 100.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Sets never meet all
    others. Within a band of sizes, hashes deal every set into cells, more of them than two similar
    sets can differ in, so such sets have equal cells. Sets with an equal cell form a tile, in
    which hashed bitmaps bound each overlap from above. What passes is grouped, and the groups'
    sorted sets are intersected exactly. No pair is lost, and equal texts take part once.

    Returns a row for each document: the id, `n_shingles` and `component_id`, the smallest id
    that links reach. A text with fewer words than a shingle is one shingle by itself. Null and
    empty texts have none and are linked with nothing. Rows without an id keep a null component.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(rows.mapInArrow(_summaries(shingle, percent), "id long, n int, s0 long, s1 long, thin boolean, bits binary"), "shingle-sets")
    # One document stands for all with the same set.
    first = stored(sets.where("n > 0 and id is not null").groupBy("s0", "s1").agg(F.min("id").alias("rep"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.max("thin").alias("thin")), "distinct-sets")
    ids = sets.select("id", "s0", "s1").join(first.select("s0", "s1", "rep"), ["s0", "s1"]).select("id", "rep")

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = mark_copies(rows).where("not copied").select("id", "text")  # all keys of a copy would be shared
    sharing = _sharing(texts, shingle, percent, size, whole_cells=True)
    if not first.where("thin").isEmpty():  # a set that fell into too few cells: single shingles serve for all
        sharing = sharing.unionByName(_sharing(texts, shingle, percent, size, whole_cells=False))
    groups = sharing.join(ids, "id").select("tile", F.col("rep").alias("id")).distinct()
    groups = stored(_sliced(stored(groups, "tiles")), "sliced-tiles")
    bits = part_bits(groups.count() * 128, 32 << 20)
    possible = (groups.join(first.select(F.col("rep").alias("id"), "n", "bits"), "id").withColumn("part", F.shiftrightunsigned("tile", 64 - bits))
                .groupBy("part").applyInArrow(_possible_links(percent), "a long, b long"))
    families = components(possible)

    tiles = _tiles(families.join(first.select(F.col("rep").alias("node"), "n"), "node"))
    texts = rows.join(broadcast_if_small(tiles, 32), "id").select("tile", "family", "id", "text").mapInArrow(_sorted_sets(shingle), "tile long, family long, id long, shingles binary")
    links = texts.groupBy("tile").applyInArrow(_exact_links(percent), "a long, b long")
    found = components(links)
    named = first.select("s0", "s1", "rep").join(found, F.col("rep") == F.col("node"), "left").select("s0", "s1", F.coalesce("component", "rep").alias("component"))
    return sets.join(named, ["s0", "s1"], "left").select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce(F.when(F.col("n") > 0, F.col("component")), F.col("id"))).alias("component_id"))


def _sliced(groups: DataFrame) -> DataFrame:
    """Tiles with no more than TILE_SETS members: of a larger one, every two slices make a tile of their own, so all members still meet."""
    large = stored(groups.groupBy("tile").agg(F.ceil(F.count("*") / (TILE_SETS // 2)).cast("int").alias("slices")).where(F.col("slices") > 2), "large-tiles")
    if large.isEmpty():
        return groups
    slice_ = F.pmod(F.xxhash64("id", F.lit(2)), F.col("slices"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: F.xxhash64("tile", F.least(i, slice_), F.greatest(i, slice_)))
    return groups.join(broadcast_if_small(large, 16), "tile", "left").select(F.explode(F.when(F.col("slices").isNull(), F.array("tile")).otherwise(pairs)).alias("tile"), "id")


def _tiles(families: DataFrame) -> DataFrame:
    """Where to compare the members of each family (component): a tile for many small ones, or for a large one a tile for each two of its slices."""
    sizes = families.groupBy("component").agg(F.sum("n").alias("total")).withColumn("slices", F.ceil(F.col("total") / (TILE_SHINGLES // 2)).cast("int"))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    shared = F.pmod(F.xxhash64("component"), F.lit(max(1, total // (TILE_SHINGLES // 4))))
    slice_ = F.pmod(F.xxhash64("node", F.lit(1)), F.col("slices"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: F.xxhash64("component", F.least(i, slice_), F.greatest(i, slice_)))
    tile = F.explode(F.when(F.col("slices") <= 1, F.array(shared)).otherwise(pairs)).alias("tile")
    return stored(families.join(sizes, "component").select(tile, F.col("component").alias("family"), F.col("node").alias("id")), "set-tiles")


def _document_sets(batch_texts: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text that has words."""
    for words in word_blocks(batch_texts, VISIBLE, fold=True):
        grams = windows(words.hashes, shingle)
        for row in range(words.rows):
            a, b = int(words.bounds[row]), int(words.bounds[row + 1])
            if b > a:
                own = grams[a : b - shingle + 1] if b - a >= shingle else windows(words.hashes[a:b], b - a)
                yield words.first_row + row, np.unique(own)


def _summaries(shingle: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, sums, thin = np.zeros(len(batch), np.int32), np.zeros((2, len(batch)), np.uint64), np.zeros(len(batch), bool)
            bits = np.zeros((len(batch), BITMAP_BITS // 8), np.uint8)
            for row, own in _document_sets(batch.column(1), shingle):
                n[row] = len(own)
                sums[:, row] = own.sum(), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()
                bits[row] = np.packbits(np.bincount((own >> np.uint64(8)).astype(np.int64) % BITMAP_BITS, minlength=BITMAP_BITS) & 1)
                thin[row] = any(len(np.unique(own % np.uint64(cells))) < needed for _, cells, needed in _bands(len(own), percent) if cells)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *(pa.array(x.view(np.int64)) for x in sums), pa.array(thin), pa.array([x.tobytes() for x in bits], pa.binary())], names=["id", "n", "s0", "s1", "thin", "bits"])

    return summaries


def _bands(n: int, percent: int) -> list[tuple[int, int, int]]:
    """Bands in which a set of n shingles looks for similar ones: number, cells (0: one for each shingle), and cells that must be compared.

    A set belongs to the band of its size, and to those before as long as sets in them can be similar to it.
    """
    band = int(np.log(n) / np.log(BAND) + 1e-9)
    found = []
    while band >= 0:
        high = int(np.ceil(BAND ** (band + 1) * (1 + 1e-9)))  # with some slack for rounding
        if found and n * percent > 100 * high:
            break
        differing = (100 - percent) * high // percent
        # Few of so many cells stay empty that those with shingles are more than can differ.
        found.append((band, 0 if high <= FEW else (differing + 1) * (9 if high <= 192 else 6) // 4, differing + 1))
        band -= 1
    return found


def _keys(own: np.ndarray, percent: int, whole_cells: bool) -> np.ndarray:
    """Hashes of the cells by which a set finds similar ones.

    Of two similar sets at most `needed` - 1 cells differ, so if both take that many in one order of all
    cells, they have one in common. Full cells go first: they are the least likely to be equal by chance.
    """
    keys = []
    for band, cells, needed in _bands(len(own), percent):
        if cells and whole_cells:
            cell = (own % np.uint64(cells)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            starts = group_starts(cell[order])
            counts = np.diff(np.append(starts, len(own)))
            key = mix(np.add.reduceat(mix(own[order] + np.uint64(band)), starts) + cell[order][starts].astype(np.uint64))
            keys.append(key[np.lexsort((key, -counts))[:needed]])
        elif not cells or not whole_cells:
            keys.append(np.sort(mix(own + np.uint64(band + 1000)))[:needed])
    return np.concatenate(keys)


def _sharing(rows: DataFrame, shingle: int, percent: int, size: int, whole_cells: bool) -> DataFrame:
    """Documents that share a key with others: tile, id. A tile stands for all keys that the same documents share."""
    bits = part_bits(size, PART_TEXT_BYTES)
    return (rows.where("id is not null and text is not null").mapInArrow(_dealt_keys(shingle, percent, whole_cells, bits), "part int, keys binary, ids binary")
            .groupBy("part").applyInArrow(_key_groups, "tile long, id long").distinct())


def _dealt_keys(shingle: int, percent: int, whole_cells: bool, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(held: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        keys, owners = np.concatenate(held), np.repeat(np.array(ids, np.int64), [len(x) for x in held])
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        parts = (keys >> np.uint64(64 - bits)).astype(np.int32)
        cuts = runs(parts)
        return pa.RecordBatch.from_arrays([pa.array([parts[c.start] for c in cuts], pa.int32()), *(pa.array([packed(x[c]) for c in cuts], pa.binary()) for x in (keys, owners))], names=["part", "keys", "ids"])

    def dealt_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, count, seen = [], [], 0, set()
        for batch in small_batches(batches):
            all_ids = batch.column(0).to_numpy()
            for row, own in _document_sets(batch.column(1), shingle):
                same = (len(own), int(own.sum()))
                if same in seen:  # an equal set has sent its keys
                    continue
                seen.add(same)
                held.append(_keys(own, percent, whole_cells))
                ids.append(all_ids[row])
                count += len(held[-1])
                if count >= SORTED_AT_ONCE:
                    yield send(held, ids)
                    held, ids, count, seen = [], [], 0, set()
        if count:
            yield send(held, ids)

    return dealt_keys


def _key_groups(table: pa.Table) -> pa.Table:
    keys, ids = (np.concatenate([unpacked(x.as_buffer()) for x in table.column(c)]) for c in ("keys", "ids"))
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])])
    keys, ids = keys[new], ids[new]
    starts = group_starts(keys)
    counts = np.diff(np.append(starts, len(keys)))
    tile = np.repeat(mix(np.add.reduceat(mix(ids), starts)) if len(ids) else ids, counts)
    shared = np.repeat(counts > 1, counts)
    return pa.table({"tile": tile[shared].view(np.int64), "id": ids[shared].view(np.int64)})


def _linked(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect items as all links would: near(i, others) gives those of the others that item i links to.

    An item meets only items that it isn't connected with yet. Once the first has met all, those connected with it need not meet one another.
    """
    part, links = np.arange(count), []
    for i in range(count):
        if i == 0 or part[i] != part[0]:
            others = np.flatnonzero(part != part[i])
            if not len(others):
                break
            for j in near(i, others):
                if part[j] != part[i]:
                    links.append((i, int(j)))
                    part[part == max(part[i], part[j])] = min(part[i], part[j])
    return links


def _within(bits: np.ndarray, sizes: np.ndarray, percent: int, i: int, others: np.ndarray) -> np.ndarray:
    """Those of the others whose size, and whose overlap with set i as far as bitmaps can tell, allow the similarity.

    A bit is the parity of the shingles at it, so sets differ in at least as many shingles as bitmaps in bits.
    """
    small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
    others, total = others[ok := 100 * small >= percent * large], (small + large)[ok]
    differing = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
    return others[(100 + percent) * differing <= (100 - percent) * total]


def _links_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _possible_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    def possible(table: pa.Table) -> pa.Table:
        tile, ids, sizes = (table.column(c).to_numpy() for c in ("tile", "id", "n"))
        bits = np.frombuffer(b"".join(x.as_buffer() for x in table.column("bits")), np.uint64).reshape(-1, BITMAP_BITS // 64)
        order = np.lexsort((ids, tile))
        links: set[tuple[int, int]] = set()
        for run in runs(tile[order]):
            own = order[run]
            if len(own) > 1:
                own_bits, own_sizes, own_ids = bits[own], sizes[own].astype(np.int64), ids[own]
                links.update((int(own_ids[i]), int(own_ids[j])) for i, j in _linked(len(own), lambda i, others: _within(own_bits, own_sizes, percent, i, others)))
        return _links_table(sorted(links))

    return possible


def _sorted_sets(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sorted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = list(_document_sets(batch.column(3), shingle))
            kept = batch.take(pa.array([row for row, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns[:3], pa.array([packed(own) for _, own in found], pa.binary())], names=["tile", "family", "id", "shingles"])

    return sorted_sets


def _exact_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    def exact(table: pa.Table) -> pa.Table:
        family, ids = table.column("family").to_numpy(), table.column("id").to_numpy()
        order = np.lexsort((ids, family))
        column = table.column("shingles").combine_chunks()
        links = []
        for run in runs(family[order]):
            own_ids = ids[order[run]]
            sets = [unpacked(column[int(i)].as_buffer()) for i in order[run]]
            sizes = np.array([len(x) for x in sets])
            bits = np.stack([np.packbits(np.bincount((x >> np.uint64(8)).astype(np.int64) % BITMAP_BITS, minlength=BITMAP_BITS) & 1).view(np.uint64) for x in sets])

            def near(i: int, others: np.ndarray, sets=sets, sizes=sizes, bits=bits) -> np.ndarray:
                found = []
                for j in _within(bits, sizes, percent, i, others):
                    small, large = sorted((sets[i], sets[j]), key=len)
                    both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                    if 100 * both >= percent * (len(small) + len(large) - both):
                        found.append(j)
                return np.array(found, np.int64)

            links += [(int(own_ids[i]), int(own_ids[j])) for i, j in _linked(len(sets), near)]
        return _links_table(links)

    return exact
