"""Vehicles that stop reporting while they are on the road.

All that is needed of a vehicle is its runs: stretches of time in which no two
reports lie further apart than ``max_gap``.  A run ends in silence, unless the
vehicle has left by an exit ramp.  Runs of separate sets of reports merge into
those of all of them, so late reports lengthen or join runs wherever they belong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP = 120
EXIT_LANE = 4

# When a run begins and ends, and the vehicle's last report in it.
_LAST = ["xway", "dir", "seg", "pos", "lane"]


def _merged_run() -> list[Column]:
    newest = F.struct("end", "seq")
    return [F.min("begin").alias("begin"), F.max("end").alias("end"), F.max_by("seq", newest).alias("seq"), F.max_by("last", newest).alias("last")]


def report_runs(reports: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Runs that each cover ``max_gap`` seconds at most: vid, begin, end, seq and last.

    Spark sums them up before the shuffle, so an id with very many reports costs
    little.
    """
    rows = reports.select("vid", F.col("time").alias("begin"), F.col("time").alias("end"), "seq", F.struct(*_LAST).alias("last"))
    # Two reports of one such span are less than max_gap apart.
    return rows.groupBy("vid", F.floor(F.col("begin") / max_gap).alias("span")).agg(*_merged_run()).drop("span")


def join_runs(runs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Merge each vehicle's runs that overlap or lie at most ``max_gap`` seconds apart."""
    in_time = Window.partitionBy("vid").orderBy("begin", "end")
    latest = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("begin") - latest > max_gap, F.lit(True)).cast("long")
    numbered = runs.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_time))
    return numbered.groupBy("vid", "run").agg(*_merged_run()).drop("run")


def silences(runs: DataFrame, clock: Column, max_gap: int = MAX_GAP) -> DataFrame:
    """Where each vehicle was when it fell silent, by time ``clock``.

    ``runs`` are joined ones.  Columns: vid, silent_from, xway, dir, seg, pos, and
    back_at, the time of its next report (null if none has come).
    """
    following = F.lead("begin").over(Window.partitionBy("vid").orderBy("begin"))
    found = runs.withColumn("back_at", following).where(
        (F.col("back_at").isNotNull() | (F.col("end") + max_gap < clock)) & ~F.col("last.lane").eqNullSafe(EXIT_LANE))
    return found.select("vid", F.col("end").alias("silent_from"), *[f"last.{c}" for c in _LAST if c != "lane"], "back_at")


def silent_vehicles(reports: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """All silences in stored reports; the clock is their largest time."""
    clock = reports.agg(F.max("time")).first()[0]
    return silences(join_runs(report_runs(reports, max_gap), max_gap), F.lit(clock).cast("long"), max_gap)
