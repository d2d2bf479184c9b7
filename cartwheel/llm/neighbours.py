"""Approximate nearest neighbours by inner product along space-filling curves."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import schema_of
from cartwheel.llm.words import mix

#: Dimensions that vectors are projected to, bits of each, and vectors in a block of a curve.
DIMS, BITS, BLOCK_ROWS = 4, 10, 50_000
#: A query meets so many rows at least, which is all of a small table.
LEAST_ROWS = 1000
_ID_BITS = 62 - DIMS * BITS


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, curves: int = 8, share: float = 0.25, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find for each query row about the `k` other rows of largest inner product.

    Each of several curves projects all vectors at random, shifts them, and orders them by their place
    on a Hilbert curve. The order is cut into blocks, and a query meets the blocks around its own, `share`
    of the order in all (but no fewer than LEAST_ROWS). The best of all curves merge. Vectors of different lengths get one more
    dimension in which those of largest inner product are the nearest. Vectors without any
    structure need a large share for a given recall, so the work is that part of comparing all
    queries with all rows; vectors in clusters do with less.

    Returns `query_id`, `rank` from 1, the neighbour's id as `vec_id`, and `score`, the inner product in double
    precision; of equal ones the smaller id comes first. Ids are integers. Rows without an id, and
    vectors that are null, zero, of another length than most, or hold null or non-finite numbers take no part.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")).where(F.col("id").isNotNull() & finite)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    common = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"), F.count_if("query").alias("queries")).orderBy(F.desc("n"), "dims").first()
    dims, count, longest, queries = common or (1, 0, 1.0, 0)
    rows = rows.where(F.size("vector") == dims)
    blocks = max(16, -(-count // BLOCK_ROWS))
    keys = rows.mapInArrow(_curve_keys(dims, longest, curves), "curve int, key long")
    cuts = keys.groupBy("curve").agg(F.percentile_approx("key", [i / blocks for i in range(1, blocks)], 20 * blocks).alias("cuts")).collect() if count else []
    width = min(blocks, 2 * round(max(share, LEAST_ROWS / max(1, count)) * blocks / 2) + 1)
    slices = max(1, -(-queries * width // (blocks * BLOCK_ROWS)))  # a block with more queries than rows meets them in several groups
    dealt = rows.mapInArrow(_to_blocks(dims, longest, {r["curve"]: np.array(r["cuts"]) for r in cuts}, blocks, width, slices),
                            schema_of([rows.schema["id"], rows.schema["vector"]], "query boolean, block int"))
    best = dealt.groupBy("block").applyInArrow(_best_of_block(dims, k), "query_id long, vec_id long, score double")
    # A pair that several curves have found may differ in the last bit.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _numbers(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, dims)


def _keys(vectors: np.ndarray, ids: np.ndarray, longest: float, curve: int, as_query: bool) -> np.ndarray:
    """Places on a curve; the last bits come from the ids, so that many equal vectors can be cut, too."""
    n, dims = vectors.shape
    scaled = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if as_query else longest)
    rest = np.sqrt(np.clip(1 - (scaled**2).sum(axis=1, keepdims=True), 0, None))
    random = np.random.default_rng(curve)
    directions = np.linalg.qr(random.normal(size=(dims + 1, max(DIMS, dims + 1))))[0][:, :DIMS] if dims >= DIMS else random.normal(size=(dims + 1, DIMS))
    even = 1 / (1 + np.exp(-1.702 * np.sqrt(dims) * np.hstack([scaled, rest]) @ directions))  # about as many vectors at each height
    cells = ((even + random.random(DIMS)) / 2 * 2**BITS).astype(np.int64)
    return (hilbert_keys(np.minimum(cells, 2**BITS - 1), BITS) << np.uint64(_ID_BITS) | mix(ids.view(np.uint64) + np.uint64(curve)) >> np.uint64(64 - _ID_BITS)).astype(np.int64)


def _curve_keys(dims: int, longest: float, curves: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = _numbers(batch.column(1), dims), batch.column(0).to_numpy()
            for curve in range(curves):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), curve, np.int32)), pa.array(_keys(vectors, ids, longest, curve, False))], names=["curve", "key"])

    return curve_keys


def _to_blocks(dims: int, longest: float, cuts: dict[int, np.ndarray], blocks: int, width: int, slices: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every row to all slices of its block on each curve, and every query to one slice of as many blocks around its own as width says."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = _numbers(batch.column(1), dims), batch.column(0).to_numpy()
            queries = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            for curve, edges in cuts.items():
                own = np.searchsorted(edges, _keys(vectors, ids, longest, curve, False))
                center = np.searchsorted(edges, _keys(vectors[queries], ids[queries], longest, curve, True))
                met = np.clip(center - width // 2, 0, blocks - width)[:, None] + np.arange(width)
                rows = np.concatenate([np.repeat(np.arange(len(ids)), slices), np.repeat(queries, met.shape[1])])
                of_query = (mix(ids[queries].view(np.uint64)) % np.uint64(slices)).astype(np.int64)
                groups = np.concatenate([(own[:, None] * slices + np.arange(slices)).ravel(), (met * slices + of_query[:, None]).ravel()])
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(np.arange(len(rows)) >= slices * len(ids)), pa.array((curve * blocks * slices + groups).astype(np.int32))],
                                                 names=["id", "vector", "query", "block"])

    return to_blocks


def _best_of_block(dims: int, k: int) -> Callable[[pa.Table], pa.Table]:
    def best_of_block(table: pa.Table) -> pa.Table:
        ids, is_query = table.column("id").to_numpy(), table.column("query").to_numpy()
        vectors = _numbers(table.column("vector").combine_chunks(), dims)
        order = np.flatnonzero(~is_query)
        order = order[np.argsort(ids[order], kind="stable")]  # of equal scores the smaller id is first
        found: list[tuple[np.ndarray, ...]] = []
        queries = np.flatnonzero(is_query)
        for at in range(0, len(queries), 256):
            part = queries[at : at + 256]
            scores = vectors[part] @ vectors[order].T
            scores[ids[part][:, None] == ids[order]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(scores, best, axis=1)
            real = score > -np.inf
            found.append((np.broadcast_to(ids[part][:, None], best.shape)[real], ids[order][best][real], score[real]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return best_of_block


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points given as columns of cell numbers under 2 ** bits.

    The bits of the numbers are exchanged and reflected from the highest to the lowest, as the curve turns
    in each cell; their Gray code, read across the dimensions, is the place.
    """
    x = cells.astype(np.uint64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        q, below = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i in range(dims):
            high = (x[i] & q) > 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) > 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << np.uint64(1)) | ((x[i] >> np.uint64(bit)) & np.uint64(1))
    return key
