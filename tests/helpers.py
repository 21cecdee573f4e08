"""Small helpers shared by the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schemas import REPORT_SCHEMA


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    """Multiset of rows (lists become tuples)."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(tuple(norm(v) for v in row) for row in rows)


def parse_rows(text: str) -> list[tuple[int, ...]]:
    return [tuple(int(v) for v in line.split(",")) for line in text.strip().splitlines() if line.strip()]


def reports_df(spark: SparkSession, rows: list[tuple[int, ...]], seqs: list[int] | None = None) -> DataFrame:
    """Reports (time, vid, speed, xway, lane, dir, seg, pos) with seq = position in the list."""
    seqs = seqs if seqs is not None else list(range(len(rows)))
    data = [(s, *r) for s, r in zip(seqs, rows)]
    return spark.createDataFrame(data, REPORT_SCHEMA)
