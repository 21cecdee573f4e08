"""Summaries for enforcement planning: who is fined often, where and when
fines arise, and how late each feed delivers its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.blocks import DEFAULT_SPLIT_ROWS, hot_vehicles, with_blocks
from roadwatch.operators.radar import SPEED_LIMIT
from roadwatch.operators.zones import AVG_SPEED_LIMIT, ZONE, zone_averages


def raised_fines(reports: DataFrame, speed_limit: int = SPEED_LIMIT, zone: tuple[int, int] = ZONE,
                 avg_limit: int = AVG_SPEED_LIMIT) -> DataFrame:
    """Every fine of either kind with the report that raised it.

    Columns: kind (``speed`` or ``average``), vid, time, xway, dir, seg.  An
    average-speed fine has the time and place of the zone report at which it
    is due, not of the vehicle's first one.  ``seq`` must be unique.
    """
    columns = ["vid", "time", "xway", "dir", "seg"]
    speeding = reports.where(F.col("speed") > speed_limit).select(F.lit("speed").alias("kind"), *columns)
    due = zone_averages(reports, zone).where(F.col("avg_speed") > avg_limit).select("seq")
    average = reports.where(F.col("seg").between(*zone)).join(due, "seq", "left_semi")
    return speeding.union(average.select(F.lit("average").alias("kind"), *columns))


def _fine_counts() -> list:
    return [F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in (("speed", "speed_fines"), ("average", "avg_speed_fines"))]


def repeat_offenders(reports: DataFrame, min_fines: int = 3) -> DataFrame:
    """Vehicles with at least ``min_fines`` fines of both kinds together.

    Columns: vid, speed_fines, avg_speed_fines, first_time, last_time (of the
    reports that raised the fines).
    """
    by_vehicle = raised_fines(reports).groupBy("vid").agg(
        *_fine_counts(), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return by_vehicle.where(F.col("speed_fines") + F.col("avg_speed_fines") >= min_fines)


def fines_per_segment(reports: DataFrame) -> DataFrame:
    """Fines of each kind by road segment and hour of report time.

    Columns: xway, dir, seg, hour, speed_fines, avg_speed_fines.
    """
    hour = F.expr("(time - pmod(time, 3600)) div 3600").alias("hour")
    return raised_fines(reports).groupBy("xway", "dir", "seg", hour).agg(*_fine_counts())


def late_report_share(reports: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """How many reports of each feed file came late.

    A report is late if an earlier-arrived report of the same vehicle, from
    any file, has a larger time.  Columns: file_name, reports, late_reports,
    late_share.  A vehicle with more than ``split_rows`` reports is compared
    in blocks, each against the latest time of the blocks before it.
    """
    rows = reports.select("file_name", "vid", "seq", "time")
    hot = hot_vehicles(rows, "seq", split_rows)
    rows = with_blocks(rows, hot, "seq")
    before = (Window.unboundedPreceding, -1)
    latest = F.max("time").over(Window.partitionBy("vid", "_blk").orderBy("seq").rowsBetween(*before))
    rows = rows.withColumn("_latest", latest)
    if hot is not None:
        blocks = rows.where("_hot").groupBy("vid", "_blk").agg(F.max("time").alias("_block_latest"))
        earlier = F.max("_block_latest").over(Window.partitionBy("vid").orderBy("_blk").rowsBetween(*before))
        rows = rows.join(blocks.select("vid", "_blk", earlier.alias("_earlier")), ["vid", "_blk"], "left")
        rows = rows.withColumn("_latest", F.greatest("_latest", "_earlier"))
    by_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("time") < F.col("_latest")).alias("late_reports"))
    return by_file.withColumn("late_share", F.col("late_reports") / F.col("reports"))
