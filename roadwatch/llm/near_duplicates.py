"""Near-duplicate documents by SimHash fingerprints within a bit distance.

A document's fingerprint has 64 bits; two documents are linked when theirs
differ in at most ``max_distance`` bits.  Fingerprints are cut into 2-bit
segments, and each is mapped to the vector of its segments' bit counts.  The
Manhattan distance of two vectors never exceeds the bit distance, so close
fingerprints have close vectors.  The vectors are joined on a grid: the
segments form groups, close vectors agree on all but ``max_distance`` of them,
and there is one grid for every choice of the groups that agree.  Vectors that
meet in a cell are compared by Manhattan distance, then exactly.  The more
fingerprints there are, the more groups: cells become finer, so that the number
of fingerprints that meet by chance grows about as the input does.

Copies share a fingerprint and take part once.  A large group of near copies
fills cells with fingerprints that are all close to each other; those are
first merged along one-bit links, and only fingerprints that are still apart
are compared, so pairs within such a group are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text import nested
from roadwatch.operators.components import connected_components
from roadwatch.session import ensure_checkpoint_dir, ship_package

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory of a very long text.
HASH_BATCH = 1 << 16
# Cells with more fingerprints than this have them merged along one-bit links first.
CROWDED = 16
# What it costs to compare two fingerprints that meet, in cells to look into.
MEETING_COST = 32
ODD_BITS = 0x5555555555555555


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased; a shingle is ``shingle_words`` neighbouring words
    joined by spaces (all words, where there are fewer).  A bit is set if it
    is set in over half of the shingles' XXH64 hashes.  A text without words
    has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles: Iterator[bytes] = iter([b" ".join(found)])
    if len(found) >= shingle_words:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(shingle_words))))
    total, counts = 0, np.zeros(BITS, np.int64)
    while batch := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, HASH_BATCH)]:
        octets = np.array(batch, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(batch)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (BIGINT) of every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(f"`{id_col}`").alias(id_col), fingerprint(F.col(f"`{text_col}`").cast("string")).alias("fingerprint"))


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits).cast("long")


def _bit_counts(fingerprint: str) -> Column:
    """The bit counts of the 32 two-bit segments, packed two bits each."""
    low = F.col(fingerprint).bitwiseAND(_signed(ODD_BITS))
    high = F.shiftrightunsigned(F.col(fingerprint), 1).bitwiseAND(_signed(ODD_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def chance_meetings(n_points: int, n_groups: int, max_distance: int) -> float:
    """How many others a random fingerprint meets by chance, over all grids.

    Random segments have equal bit counts with a probability of 3/8.
    """
    segments = BITS // 2 * (n_groups - max_distance) / n_groups
    return n_points * comb(n_groups, max_distance) * (3 / 8) ** segments


def best_n_groups(n_points: int, max_distance: int) -> int:
    """The number of groups at which a fingerprint's cells and meetings cost least."""
    cost = lambda n: comb(n, max_distance) + MEETING_COST * chance_meetings(n_points, n, max_distance)
    return min(range(max_distance + 3, BITS // 2 + 1), key=cost)


def _grids(max_distance: int, n_groups: int) -> list[int]:
    """For each grid, a mask of the packed bit counts that form its cells."""
    groups = [sum(3 << (2 * s) for s in range(BITS // 2) if s * n_groups // (BITS // 2) == g) for g in range(n_groups)]
    return [sum(chosen) for chosen in combinations(groups, n_groups - max_distance)]


def shared_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """The fingerprints in every cell that has several, with the cell's number ``n`` of them."""
    masks = F.array(*[_signed(m) for m in _grids(max_distance, best_n_groups(points.count(), max_distance))])
    cells = (
        points.select("fingerprint", _bit_counts("fingerprint").alias("counts"))
        .select("fingerprint", "counts", F.posexplode(masks).alias("grid", "mask"))
        .select("grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "fingerprint", "counts")
    )
    shared = cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return cells.join(shared, ["grid", "cell"])


def _manhattan(a: str, b: str) -> Column:
    total = F.lit(0).cast("long")
    for shift in range(0, BITS, 2):
        x, y = (F.shiftrightunsigned(F.col(c), shift).bitwiseAND(F.lit(3).cast("long")) for c in (a, b))
        total = total + F.abs(x - y)
    return total


def _one_bit_links(points: DataFrame) -> DataFrame:
    """Links of fingerprints that differ in exactly one bit.

    With a bit set in both, the two are equal, and no third one is.
    """
    masks = F.array(*[_signed(1 << b) for b in range(BITS)])
    keyed = points.select("fingerprint", F.posexplode(masks).alias("bit", "mask"))
    same = keyed.groupBy("bit", F.col("fingerprint").bitwiseOR(F.col("mask")).alias("rest"))
    return same.agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b").select("a", "b")


def close_fingerprints(points: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within the distance.

    ``points`` has distinct values in ``fingerprint``.  Every returned link
    is within ``max_distance`` bits.  Where fingerprints are crowded, links
    inside a group that one-bit steps already connect are left out; the
    connected components are those of all links.
    """
    ensure_checkpoint_dir(points.sparkSession)
    members = shared_cells(points, max_distance).checkpoint()

    crowded = members.where(F.col("n") > CROWDED)
    steps = _one_bit_links(crowded.select("fingerprint").distinct()).checkpoint()
    merged = connected_components(steps).withColumnRenamed("node", "fingerprint")
    members = members.where(F.col("n") <= CROWDED).withColumn("part", F.col("fingerprint")).unionByName(
        crowded.join(merged, "fingerprint", "left").withColumn("part", F.coalesce("component", "fingerprint")).drop("component"))
    sizes = members.groupBy("grid", "cell", "part").agg(F.count(F.lit(1)).alias("size"))
    # Of two unmerged fingerprints in a cell, at least one is outside its largest part.
    largest = (
        sizes.groupBy("grid", "cell")
        .agg(F.max(F.struct("size", "part"))["part"].alias("largest"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1").select("grid", "cell", "largest")
    )
    outside = members.join(largest, ["grid", "cell"]).where("part <> largest").select(
        "grid", "cell", F.col("fingerprint").alias("a"), F.col("counts").alias("a_counts"), F.col("part").alias("a_part"))
    inside = members.select(
        "grid", "cell", F.col("fingerprint").alias("b"), F.col("counts").alias("b_counts"), F.col("part").alias("b_part"))
    near = (
        (F.col("a_part") != F.col("b_part"))
        & (_manhattan("a_counts", "b_counts") <= max_distance)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )
    pairs = outside.join(inside, ["grid", "cell"]).where(near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().union(steps)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents that a chain of close fingerprints connects.

    Returns ``id_col``, ``fingerprint`` (BIGINT) and ``component_id``, the
    smallest id in the document's group (its own, if it is alone).

    A null or empty text has fingerprint 0 and is grouped like any other.
    Every input row gives one row, repeated rows and null ids too; a null id
    never names a group unless all its ids are null.  An empty table gives an
    empty result, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    points = rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    linked = connected_components(close_fingerprints(points.select("fingerprint"), max_distance))
    grouped = points.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = grouped.join(names, "component").select("fingerprint", "component_id")
    return rows.join(by_fingerprint, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_first_of_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id.

    Keeps all columns.  Of rows that repeat the kept document's id one stays,
    and so does one of a group whose ids are all null.
    """
    grouped = near_duplicates(docs, id_col, text_col, shingle_words, max_distance).checkpoint()
    first = (
        grouped.where(F.col(id_col).eqNullSafe(F.col("component_id")))
        .groupBy(F.col("component_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    )
    rows = nested(docs, F.col(f"`{id_col}`").alias("row_id"))
    kept = F.col("row_id").eqNullSafe(F.col("id"))
    # Only documents whose id repeats are compared with each other.
    once = rows.join(first.where("n = 1"), kept, "left_semi")
    repeated = rows.join(first.where("n > 1"), kept, "left_semi").dropDuplicates(["row_id"])
    return once.union(repeated).select("row.*")
