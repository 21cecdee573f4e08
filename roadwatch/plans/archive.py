"""The clean report history, built run by run from raw feed lines.

Valid lines are typed and stored by expressway, resent reports once; rejected
lines are set aside as they came.  Runs only add files: a run stores the lines
that arrived after the last stored one, so repeating it changes nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schemas import REPORT_FIELDS, REPORT_LINE_DDL
from roadwatch.session import hadoop_path
from roadwatch.sources.lines import invalid_report_lines, reports_from_lines

HISTORY_DDL = ("seq BIGINT, time BIGINT, vid INT, speed INT, lane INT, dir INT, seg INT, pos INT, copies BIGINT, "
               "last_line BIGINT, xway INT")


def _stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table at ``path``; empty before the first run."""
    found, files = hadoop_path(spark, path)
    return spark.read.schema(ddl).parquet(path) if files.exists(found) else spark.createDataFrame([], ddl)


def _not_stored(lines: DataFrame, stored: DataFrame, last: str) -> DataFrame:
    newest = stored.agg(F.max(last)).first()[0]
    return lines if newest is None else lines.where(F.col("line_id") > newest)


def report_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every distinct report of the archive.

    Columns: seq (``line_id`` of its first arrival), time, vid, speed, xway,
    lane, dir, seg, pos, and copies (how often it was sent).
    """
    stored = _stored(spark, posixpath.join(archive_dir, "history"), HISTORY_DDL)
    # A report can be sent again after the run that stored it.
    merged = stored.groupBy(*REPORT_FIELDS).agg(F.min("seq").alias("seq"), F.sum("copies").alias("copies"))
    return merged.select("seq", *REPORT_FIELDS, "copies")


def rejected_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The lines that were set aside: line_id, file_name, line_no, line."""
    return _stored(spark, posixpath.join(archive_dir, "rejected"), REPORT_LINE_DDL)


def archive_report_feed(lines: DataFrame, archive_dir: str) -> DataFrame:
    """Add raw lines to the archive and return its ``report_history``.

    ``lines`` has line_id, file_name, line_no and line; ``line_id`` rises with
    arrival, also from run to run.
    """
    spark = lines.sparkSession
    history = posixpath.join(archive_dir, "history")
    arrived = reports_from_lines(_not_stored(lines, _stored(spark, history, HISTORY_DDL), "last_line"))
    reports = arrived.groupBy(*REPORT_FIELDS).agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"), F.max("seq").alias("last_line"))
    # Few files for each expressway, several tasks for a large one.
    reports.hint("rebalance", "xway").write.mode("append").partitionBy("xway").parquet(history)
    rejected = _not_stored(invalid_report_lines(lines), rejected_lines(spark, archive_dir), "line_id")
    rejected.write.mode("append").parquet(posixpath.join(archive_dir, "rejected"))
    return report_history(spark, archive_dir)
