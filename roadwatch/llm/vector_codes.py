"""Compression of vectors to short codes with one codebook per part.

Vectors become integers and are cut into equal parts.  Every part has a codebook,
and a vector's code names the nearest entry for each part.  All arithmetic is
exact.

Rows are stored in flat chunks.  A chunk keeps each part sorted along a Hilbert
curve and cut into blocks of neighbours, with the smallest box around a block and
the sum of its rows.  In every round, distances from the boxes to the entries show
which entries can be nearest to some row of a block.  Where only one can, the
block's sum stands for its rows; elsewhere the rows are compared with these few.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.session import ensure_checkpoint_dir, ship_package

CHUNK_ROWS = 1 << 16
BLOCK_ROWS = 128
# Components reach this size at most, so that squared distances fit 64 bits.
LARGEST = 1 << 28


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points along a Hilbert curve through their space.

    Follows Skilling, "Programming the Hilbert curve" (2004), for all points at
    once.  At most 16 dimensions take part.
    """
    points = points[:, :16]
    n_dims = points.shape[1]
    if not len(points) or not n_dims:
        return np.arange(len(points))
    bits = min(10, 63 // n_dims)
    low = points.min(axis=0)
    width = max(int((points.max(axis=0) - low).max()), 1)
    axes = list(((points - low) * ((1 << bits) - 1) // width).T)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(n_dims):
            is_set = (axes[i] >> bit) & 1 == 1
            swapped = np.where(is_set, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = axes[0] ^ np.where(is_set, below, swapped)
            if i:
                axes[i] = axes[i] ^ swapped
    for i in range(1, n_dims):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | (((axis ^ turned) >> bit) & 1)
    return np.argsort(place, kind="stable")


class Chunk:
    """Rows whose parts are kept in Hilbert order, in blocks with a box and a sum."""

    def __init__(self, order: np.ndarray, values: np.ndarray):
        self.order, self.values = order, values  # part x row, part x row x component
        self.begins = np.arange(0, values.shape[1], BLOCK_ROWS)
        self.low, self.high = (f.reduceat(values, self.begins, axis=1) for f in (np.minimum, np.maximum))
        self.sums = np.add.reduceat(values, self.begins, axis=1)

    @classmethod
    def of(cls, vectors: np.ndarray, n_parts: int) -> Chunk:
        parts = vectors.reshape(len(vectors), n_parts, -1).transpose(1, 0, 2)
        order = np.stack([hilbert_order(part) for part in parts])
        return cls(order, np.take_along_axis(parts, order[:, :, None], axis=1))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, order=self.order.astype(np.int32), values=self.values.astype(np.int32))
        return out.getvalue()

    @classmethod
    def from_bytes(cls, stored: bytes) -> Chunk:
        found = np.load(io.BytesIO(stored))
        return cls(found["order"], found["values"].astype(np.int64))

    def nearest(self, part: int, entries: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray | int]]:
        """For every block its number, its rows and their nearest entries.

        A block all of whose rows have the same one gives that as a number.
        """
        low, high = self.low[part][:, None], self.high[part][:, None]
        least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=2)
        most = (np.maximum(abs(entries - low), abs(entries - high)) ** 2).sum(axis=2)
        possible = least <= most.min(axis=1, keepdims=True)
        for block, begin in enumerate(self.begins):
            rows = slice(begin, min(begin + BLOCK_ROWS, self.values.shape[1]))
            few = np.flatnonzero(possible[block])
            if len(few) == 1:
                yield block, rows, int(few[0])
            else:
                away = self.values[part, rows, None] - entries[few]
                yield block, rows, few[np.einsum("ijk,ijk->ij", away, away).argmin(axis=1)]

    def add_to(self, codebooks: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> None:
        """Add every row to the sum and the count of its parts' nearest entries."""
        for part, entries in enumerate(codebooks):
            for block, rows, found in self.nearest(part, entries):
                if isinstance(found, int):
                    sums[part, found] += self.sums[part, block]
                    counts[part, found] += rows.stop - rows.start
                else:
                    np.add.at(sums[part], found, self.values[part, rows])
                    np.add.at(counts[part], found, 1)

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entries, and the sum of its squared distances from them."""
        n_rows = self.values.shape[1]
        codes, errors = np.empty((n_rows, len(codebooks)), np.uint8), np.zeros(n_rows, np.int64)
        for part, entries in enumerate(codebooks):
            for _, rows, found in self.nearest(part, entries):
                place = self.order[part, rows]
                codes[place, part] = found
                errors[place] += ((self.values[part, rows] - entries[found]) ** 2).sum(axis=1)
        return codes, errors


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = (),
                     n_parts: int = 16, n_entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part x entry x component).

    Components become the integers ``floor(scale * x)``.  The codebooks start
    with the vectors of the ``n_entries`` (at most 256) smallest ids.  In every round each
    entry moves to the mean of the parts nearest to it, rounded down; one that no
    part is nearest to stays.  Among equally near entries the first counts.

    The table has ``id_col``, the columns named in ``keep``, ``code`` (BINARY, one
    byte for each part) and ``error``, the squared distance from the coded vector.

    Rows whose vector is null or has a null or non-finite component are left out.
    Null ids come last, and repeated rows are vectors of their own.  Shorter
    vectors are filled up with zeros, and so are all if their length cannot be cut
    evenly.  With fewer vectors than entries the codebooks are shorter; without
    any, both results are empty.  A component over a million fails the job.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    raw = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(raw, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    columns = [id_col, *(c for c in keep if c != id_col)]
    rows = vectors.where(raw.isNotNull() & finite).select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.transform(raw, lambda x: F.floor(x * scale)).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    n_dims = max(1, -(-longest // n_parts)) * n_parts

    def dense(lists: pa.Array) -> np.ndarray:
        """The vectors as rows of one array, filled up with zeros."""
        lengths = np.diff(lists.offsets.to_numpy())
        filled = np.zeros((len(lists), n_dims), np.int64)
        filled[np.arange(n_dims) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        if np.abs(filled).max(initial=0) >= LARGEST:
            raise ValueError("a vector's component is too large")
        return filled

    first = rows.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").select("vector").limit(n_entries).toArrow()["vector"]
    codebooks = dense(first.combine_chunks()).reshape(len(first), n_parts, n_dims // n_parts).transpose(1, 0, 2)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= CHUNK_ROWS:
                yield chunk_of(waiting)
                waiting = []
        if sum(b.num_rows for b in waiting):
            yield chunk_of(waiting)

    def chunk_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        kept, lists = (table[name].combine_chunks() for name in ("row", "vector"))
        chunk = Chunk.of(dense(lists), n_parts).to_bytes()
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(kept)], kept), pa.array([chunk], pa.binary())], ["rows", "chunk"])

    stored = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)), T.StructField("chunk", T.BinaryType())])
    chunks = rows.mapInArrow(build, stored).checkpoint()

    for _ in range(rounds if codebooks.size else 0):
        codebooks = _moved(chunks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, errors = Chunk.from_bytes(batch["chunk"][i].as_py()).codes(codebooks)
                coded = pa.array([code.tobytes() for code in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["rows"].slice(i, 1).flatten(), coded, pa.array(errors)], ["row", "code", "error"])

    coded = T.StructType([rows.schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return chunks.mapInArrow(encode, coded).select("row.*", "code", "error"), codebooks


def _moved(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for stored in batch["chunk"]:
                Chunk.from_bytes(stored.as_py()).add_to(codebooks, sums, counts)
        place = np.arange(sums.size)
        columns = [place, sums.ravel(), np.repeat(counts.ravel(), codebooks.shape[2])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "total", "n"])

    # One row for each component of the codebooks.
    totals = chunks.select("chunk").mapInArrow(total, "place long, total long, n long").groupBy("place")
    found = totals.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toArrow()
    place, sums, counts = (found[name].to_numpy() for name in ("place", "total", "n"))
    moved = codebooks.flatten()
    moved[place] = sums // counts
    return moved.reshape(codebooks.shape)
