"""Results of micro-batches, stored so that a stream may stop at any moment.

Each micro-batch has a folder of its own, and in it each attempt to store its
rows another one.  When an attempt is complete, an empty file beside it names it
as the valid one.  A restarted stream keeps what has such a file and stores
anything else again; what a cut-off attempt left behind is never read.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadwatch.session import hadoop_path

_VALID = re.compile(r"batch-(\d+)/_valid-(\w+)")


def batch_path(folder: str, batch: int) -> str:
    return posixpath.join(folder, f"batch-{batch:09d}")


def _valid_attempts(spark: SparkSession, folder: str, batches: Iterable[int] | None = None) -> dict[int, str]:
    """The folder of the valid attempt of each given micro-batch (of all, without any given)."""
    names = "batch-*" if batches is None else "{" + ",".join(batch_path("", b) for b in batches) + "}"
    pattern, files = hadoop_path(spark, posixpath.join(folder, names, "_valid-*"))
    found = [_VALID.search(status.getPath().toString()).groups() for status in files.globStatus(pattern) or []]
    return {int(batch): posixpath.join(batch_path(folder, int(batch)), attempt) for batch, attempt in found}


def store_batch(rows: DataFrame, folder: str, batch: int, fmt: str = "parquet") -> str | None:
    """Store a micro-batch's rows; ``None`` if an earlier attempt has done so.

    Returns the folder of this attempt.
    """
    spark, target = rows.sparkSession, batch_path(folder, batch)
    if _valid_attempts(spark, folder, [batch]):
        return None
    attempt = uuid.uuid4().hex
    rows.write.format(fmt).save(posixpath.join(target, attempt))
    _mark_valid(spark, target, attempt)
    return posixpath.join(target, attempt)


def _mark_valid(spark: SparkSession, target: str, attempt: str) -> None:
    marker, files = hadoop_path(spark, posixpath.join(target, f"_valid-{attempt}"))
    files.create(marker, False).close()


def has_batches(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` is one that a stream stores its micro-batches in."""
    pattern, files = hadoop_path(spark, posixpath.join(folder, "batch-*"))
    return bool(files.globStatus(pattern))


def batch_folders(spark: SparkSession, folder: str, batches: Iterable[int] | None = None) -> list[str]:
    """Where the valid rows of the given micro-batches are (of all, without any given)."""
    found = _valid_attempts(spark, folder, batches)
    return [found[b] for b in (sorted(found) if batches is None else batches)]


def read_batches(spark: SparkSession, folder: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """All rows that a stream has stored in ``folder``, with the columns of ``ddl``."""
    folders = batch_folders(spark, folder)
    return spark.read.schema(ddl).format(fmt).load(folders) if folders else spark.createDataFrame([], ddl)
