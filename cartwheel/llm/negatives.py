"""Hard negatives for contrastive training: exact integer scores of all rows for each anchor, by lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

#: Anchors and candidates that meet in one group of a task.
ANCHORS, CANDIDATES = 1024, 4096
#: Dimensions whose bits make one byte.
GROUP = 8
_PAIR = "anchor_id long, positive_id long, vec_id long, score long"


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Find for each anchor its nearest rows of the same label, and near ones of other labels for each of those.

    Components are rounded down to whole multiples of 1 / `scale`, and a score is the inner product of these
    whole numbers. An anchor's positives are the `positives` other rows of its label that score highest. The
    negatives of a positive are the `negatives` highest rows of other labels whose score lies within `band`,
    given in percent of the positive's score. Of equal scores the smaller id comes first.

    Scores come from tables rather than multiplications. For each eight dimensions an anchor has a table of the sums
    of all subsets of its components. A candidate is kept as bit planes: one byte holds one bit of eight components
    and picks a sum. The sums of a plane add up, and the planes are shifted and added.

    All rows meet all anchors, in groups of at most about CANDIDATES by ANCHORS whatever labels or vectors are frequent.

    Returns `anchor_id`, `positive_id`, `rank` from 1, `negative_id`, `positive_score`, `negative_score`. Ids are integers.
    Rows with a null id or label, or a vector that is null or holds null or non-finite numbers, take no part. Of rows that
    share an id one counts, that of the smallest label. A vector shorter than others is followed by zeros. Scores are 64-bit
    numbers, which vectors of 1,000 dimensions fill from components of about 400,000 on. A positive that scores below zero has no negatives.
    """
    low, high = band
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(vector_col).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("dims"), F.coalesce(largest, F.lit(0.0)).alias("largest")).first()
    groups = max(1, -(-size["dims"] // GROUP))
    bits = min(64, int(np.ceil(size["largest"] * scale)).bit_length() + 1)
    packed = rows.mapInArrow(_bit_planes(groups, bits, scale), "id long, label string, anchor boolean, planes binary")
    packed = stored(packed.groupBy("id").agg(F.min(F.struct("label", "planes", "anchor")).alias("row")).select("id", "row.*"), "bit-planes")
    slices = max(1, -(-size["anchors"] // ANCHORS)), max(1, -(-size["rows"] // CANDIDATES))
    anchors = packed.where("anchor").select("id", "label", "planes")

    # Positives share their anchor's label, so only those are scored.
    themselves = anchors.withColumn("bounds", F.array(F.struct(F.col("id").alias("positive_id"), F.lit(0).cast("long").alias("score"))))
    same = _met(themselves, packed, slices, ["label"], _best(groups, bits, positives))
    chosen = _first(same, ["anchor_id"], positives).groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), "score"))).alias("bounds"))
    bounded = stored(anchors.join(chosen, F.col("id") == F.col("anchor_id")).select("id", "label", "planes", "bounds"), "positives")
    others = _first(_met(bounded, packed, slices, [], _best(groups, bits, negatives, low, high)), ["anchor_id", "positive_id"], negatives)
    scores = bounded.select(F.col("id").alias("anchor_id"), F.inline("bounds")).withColumnRenamed("score", "positive_score")
    return others.join(scores, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _first(pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best of each key, from the best of each group."""
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)


def _met(anchors: DataFrame, rows: DataFrame, slices: tuple[int, int], keys: list[str], best: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Let every slice of anchors meet every slice of rows in a group of its own."""
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", own(slices[0])).withColumn("r", every(slices[1]))
    right = rows.select(*(F.col(x).alias(x) for x in ("id", "label", "planes"))).withColumn("r", own(slices[1])).withColumn("a", every(slices[0]))
    return left.groupBy("a", "r", *keys).cogroup(right.groupBy("a", "r", *keys)).applyInArrow(best, _PAIR)


def _bit_planes(groups: int, bits: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector as whole numbers in two's complement, one byte for each bit, from the sign down, and group of dimensions."""

    def bit_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(3)
            numbers = np.zeros((len(batch), groups * GROUP))
            numbers[np.arange(groups * GROUP) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
            whole = np.floor(numbers * scale).astype(np.int64)
            planes = np.stack([np.packbits((whole >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits - 1, -1, -1)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([x.tobytes() for x in planes], pa.binary())], names=["id", "label", "anchor", "planes"])

    return bit_planes


def _planes(table: pa.Table, groups: int, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("planes").to_pylist()), np.uint8).reshape(-1, bits, groups)


def subset_sums(planes: np.ndarray, kind: type) -> np.ndarray:
    """For each group of dimensions and each subset of it, the sum of the components of every vector: (group, subset, vector)."""
    n, bits, groups = planes.shape
    components = np.zeros((n, groups * GROUP), kind)
    for plane in range(bits):
        one = np.unpackbits(planes[:, plane], axis=1, bitorder="little").astype(kind)
        components = 2 * components + (one if plane else -one)
    components = components.T.reshape(groups, GROUP, n)
    sums = np.zeros((groups, 1 << GROUP, n), kind)
    for i in range(GROUP):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + components[:, i : i + 1]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of the vectors behind the sums with those behind the planes."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for plane in range(planes.shape[1]):
        total *= 2
        for group, table in enumerate(sums):
            picked = table[planes[:, plane, group]]
            total = total + picked if plane else total - picked
    return total.T.copy()


def _best(groups: int, bits: int, k: int, low: int | None = None, high: int | None = None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor and bound, the k best rows: of its label, or of other ones within the bound."""
    kind = np.int32 if groups * GROUP << 2 * (bits - 1) < 1 << 31 else np.int64

    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")  # of equal scores the smaller id is first
            ids, row_ids = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
            labels, row_labels = np.array(anchors.column("label").to_pylist()), np.array(rows.column("label").to_pylist())
            bounds = anchors.column("bounds").to_pylist()
            planes, row_planes = _planes(anchors, groups, bits), _planes(rows, groups, bits)
            for at in range(0, len(ids), ANCHORS // 4):
                part = slice(at, at + ANCHORS // 4)
                found += _ranked(ids[part], bounds[part], row_ids, scores(subset_sums(planes[part], kind), row_planes).astype(np.int64), labels[part][:, None] == row_labels, k, low, high)
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns, strict=True)))

    return best


def _ranked(ids: np.ndarray, bounds: list[list[dict]], row_ids: np.ndarray, score: np.ndarray, same: np.ndarray, k: int, low: int | None, high: int | None) -> Iterator[tuple[np.ndarray, ...]]:
    out = np.iinfo(np.int64).min
    allowed = ~same if low is not None else same & (ids[:, None] != row_ids)
    for i in range(max(map(len, bounds))):
        those = np.flatnonzero([len(x) > i for x in bounds])
        positive = np.array([bounds[a][i]["positive_id"] for a in those])
        fits = allowed[those]
        if low is not None:
            limit = np.array([bounds[a][i]["score"] for a in those])[:, None]
            fits &= (low * limit <= 100 * score[those]) & (100 * score[those] <= high * limit)
        left = np.where(fits, score[those], out)
        for _ in range(min(k, len(row_ids))):
            top = left.argmax(axis=1)
            value = left[np.arange(len(those)), top]
            real = value > out
            yield ids[those][real], positive[real], row_ids[top][real], value[real]
            left[np.arange(len(those)), top] = out
