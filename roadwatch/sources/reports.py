"""Typed position-report tables and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadwatch.schemas import REPORT_COLUMNS, REPORT_SCHEMA


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The typed report feed (seq, time, vid, speed, xway, lane, dir, seg, pos).

    ``seq`` is the arrival order.  Parquet keeps filters and column pruning
    in the scan.
    """
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Any Parquet table, e.g. saved zone or stop state."""
    return spark.read.parquet(path)


# File streams forget files much older than the newest one (a week by
# default); a feed may deliver late, so no file is ever too old.
MAX_FILE_AGE = "36500d"


def report_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                  schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Reports as a stream from Parquet files landing in ``folder``.

    Files must land in arrival order (each file a later range of ``seq``).  A
    micro-batch takes every waiting file, and ``seq`` orders its reports.
    ``max_files_per_trigger`` makes micro-batches smaller; files are then
    taken by modification time, which has to follow the order of ``seq``.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
