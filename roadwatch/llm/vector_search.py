"""Exact search for the vectors with the highest inner product.

Vectors are held as sparse integer rows.  For a block of vectors, every
dimension has a posting list of the vectors with a weight there.  A block of
queries adds its weights times the postings to a dense array of scores; no
vector is skipped.  Lists that name many of the vectors are written out in
full, with zeros, and added together as a matrix product.  The best of each
block are picked by partition selection, and the blocks' results merged.

Blocks have a bounded size; every block of queries meets every block of
vectors in a group of its own, which Spark deals out by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import ensure_checkpoint_dir, ship_package

# A block has about this many rows and components at most.
BLOCK_ROWS = 1 << 14
BLOCK_WEIGHTS = 1 << 20
# Scores of a block are computed for so many queries at a time.
QUERIES_AT_ONCE = 256
# Lists that name at least this share of a block's vectors are written out.
CROWDED = 0.25
_FOUND = pa.schema([(name, pa.int64()) for name in ("query_row", "query_id", "id", "score")])


class SparseRows:
    """Rows of a block in order of id, with each dimension's entries."""

    def __init__(self, block: pa.Table):
        row_ids, ids = (block[name].to_numpy() for name in ("row_id", "id"))
        vectors = block["vector"].combine_chunks()
        length = np.diff(vectors.offsets.to_numpy())
        weights = vectors.flatten().to_numpy(zero_copy_only=False)
        order = np.lexsort((row_ids, ids))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.row_ids, self.ids = row_ids[order], ids[order]
        rows = np.repeat(place, length)
        dims = np.arange(len(weights)) - np.repeat(np.cumsum(length) - length, length)
        kept = np.flatnonzero(weights)
        by_dim = kept[np.lexsort((rows[kept], dims[kept]))]
        self.rows, self.weights = rows[by_dim], weights[by_dim]
        self.found, begin = np.unique(dims[by_dim], return_index=True)
        self.begin = np.append(begin, len(by_dim))

    def postings(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """The rows with a weight in each dimension, and these weights."""
        return {dim: (self.rows[a:b], self.weights[a:b])
                for dim, a, b in zip(self.found.tolist(), self.begin[:-1], self.begin[1:])}

    def written_out(self, dims: list[int], kind: type) -> np.ndarray:
        """The lists of ``dims`` in full: a row for each dimension, a column for each vector."""
        lists, full = self.postings(), np.zeros((len(dims), len(self.ids)), kind)
        for place, dim in enumerate(dims):
            rows, weights = lists[dim]
            full[place, rows] = weights
        return full


def block_scores(queries: SparseRows, vectors: SparseRows) -> Iterator[np.ndarray]:
    """Inner products: a row for each query, in order, a column for each vector.

    They come for a bounded number of queries at a time.
    """
    asking, postings = queries.postings(), vectors.postings()
    shared = [dim for dim in postings if dim in asking]
    largest = lambda weights: float(np.abs(weights.astype(float)).max())
    highest = sum(largest(asking[dim][1]) * largest(postings[dim][1]) for dim in shared)
    # Sums of whole numbers below 2^53 are exact in floating point, which multiplies faster.
    kind = np.float64 if highest < 2 ** 53 else np.int64
    crowded = [dim for dim in shared if len(postings[dim][0]) >= CROWDED * len(vectors.ids)]
    factors, lists = queries.written_out(crowded, kind).T, vectors.written_out(crowded, kind)
    scattered = [(*asking[dim], *postings[dim]) for dim in sorted(set(shared) - set(crowded))]
    for first in range(0, len(queries.ids), QUERIES_AT_ONCE):
        scores = factors[first:first + QUERIES_AT_ONCE] @ lists
        for wanting, by, rows, weights in scattered:
            a, b = np.searchsorted(wanting, (first, first + QUERIES_AT_ONCE))
            if a < b:
                scores[wanting[a:b, None] - first, rows] += by[a:b, None].astype(kind) * weights.astype(kind)
        yield scores


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores; the first places among equal ones."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[:k - len(above)])


def best_of_block(queries: SparseRows, vectors: SparseRows, k: int) -> pa.Table:
    """Each query's best vectors of a block, at least ``k`` if there are so many others."""
    found = []
    scores = (row for some in block_scores(queries, vectors) for row in some)
    for query_row, query_id, row in zip(queries.row_ids, queries.ids, scores):
        best = best_columns(row, k + 1)
        best = best[vectors.row_ids[best] != query_row]
        found.append((np.full(len(best), query_row), np.full(len(best), query_id), vectors.ids[best], row[best]))
    return pa.table([np.concatenate(column).astype("int64") for column in zip(*found)], _FOUND)


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner product, for every query.

    ``is_query`` is an SQL condition on ``vectors``.  Components become the
    integers ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1),
    ``id_col`` and ``score``; equal scores rank by id.  With fewer than ``k``
    other vectors, all are returned.

    Rows with a null id or vector, or with a null or non-finite component,
    take no part.  Vectors of different lengths are compared over the
    dimensions they share.  Repeated rows are vectors of their own.  An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    raw = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(raw, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col(f"`{id_col}`").isNotNull() & raw.isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row_id"), F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
        F.transform(raw, lambda x: F.floor(x * scale)).alias("vector")).checkpoint()
    size = [F.count(F.lit(1)), F.sum(F.size("vector"))]
    n_blocks, n_query_blocks = (
        max(1, -(-n // BLOCK_ROWS), -(-(weights or 0) // BLOCK_WEIGHTS))
        for n, weights in (some.agg(*size).first() for some in (rows, rows.where("asks"))))
    own = lambda n: F.pmod(F.xxhash64("row_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def dealt(some: DataFrame, asks: bool, block: Column, query_block: Column) -> DataFrame:
        return some.select(F.lit(asks).alias("asks"), "row_id", "id", "vector", block.alias("block"), query_block.alias("query_block"))

    def search(group: pa.Table) -> pa.Table:
        queries, block = group.filter(group["asks"]), group.filter(pc.invert(group["asks"]))
        if not queries.num_rows or not block.num_rows:
            return _FOUND.empty_table()
        return best_of_block(SparseRows(queries), SparseRows(block), k)

    # Given a number of partitions, Spark keeps these small but laborious groups apart.
    pairs = dealt(rows, False, own(n_blocks), every(n_query_blocks)).union(
        dealt(rows.where("asks"), True, every(n_blocks), own(n_query_blocks))).repartition(
        n_blocks * n_query_blocks, "block", "query_block")
    found = pairs.groupBy("block", "query_block").applyInArrow(search, "query_row long, query_id long, id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
