"""Accidents as incidents: alerts of several vehicles at one place and time
merged, and the vehicles that drive towards them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.blocks import small_table
from roadwatch.operators.stops import accidents
from roadwatch.session import ensure_checkpoint_dir

PLACE = ["xway", "dir", "seg", "pos"]
# Segments before an incident whose vehicles are warned.
SEGMENTS_BEFORE = 4
# Incidents and reports meet in spans of this many seconds.
SPAN = 300


def _alerts_by_incident(reports: DataFrame) -> DataFrame:
    """Every accident alert with its incident's ``first`` and ``last`` time, stored."""
    ensure_checkpoint_dir(reports.sparkSession)
    alerts = accidents(reports).checkpoint()
    # Alerts that start in the same second at one place belong together, so one row stands for them.
    starts = alerts.groupBy(*PLACE, "time1").agg(F.max("time2").alias("end"))
    in_time = Window.partitionBy(*PLACE).orderBy("time1")
    ends_before = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(F.col("time1") > ends_before, F.lit(True)), F.col("time1"))
    starts = starts.withColumn("opens", opens).withColumn("first", F.max("opens").over(in_time))
    last = F.max("end").over(Window.partitionBy(*PLACE, "first")).alias("last")
    return alerts.join(starts.select(*PLACE, "time1", "first", last), [*PLACE, "time1"]).checkpoint()


def _incidents(alerts: DataFrame) -> DataFrame:
    merged = alerts.groupBy(*PLACE, F.col("first").alias("time1"), F.col("last").alias("time2"))
    return merged.agg(F.countDistinct("vid").alias("vehicles"), F.count(F.lit(1)).alias("alerts"))


def accident_clusters(reports: DataFrame) -> DataFrame:
    """Incidents: alerts at one place whose times overlap, directly or in a chain.

    Times include both ends.  Columns: xway, dir, seg, pos, time1, time2
    (smallest and largest time), vehicles (distinct ids), alerts.
    """
    return _incidents(_alerts_by_incident(reports))


def accident_warnings(reports: DataFrame, segments_before: int = SEGMENTS_BEFORE) -> DataFrame:
    """Vehicles to warn of each incident, with the time of the first warning.

    A vehicle is warned if it reports, while the incident lasts, from its
    segment or one of the ``segments_before`` that traffic passes before it
    (lower ones in direction 0, higher ones in direction 1), unless it has an
    alert in the incident itself.  Columns: xway, dir, seg, pos and time1 of
    the incident, vid, warned_at.
    """
    alerts = _alerts_by_incident(reports)
    incidents = _incidents(alerts).where(F.col("dir").isin(0, 1))
    farthest = F.col("seg") + F.when(F.col("dir") == 0, -segments_before).otherwise(segments_before)
    span = lambda time: F.floor(F.col(time) / SPAN)
    reach = incidents.select(*PLACE, "time1", "time2", F.explode(F.sequence("seg", farthest)).alias("at_seg"))
    reach = reach.select("*", F.explode(F.sequence(span("time1"), span("time2"))).alias("span"))
    reach, _ = small_table(reach)
    seen = reports.select("vid", "time", F.col("xway").alias("on"), F.col("dir").alias("to"),
                          F.col("seg").alias("at_seg"), span("time").alias("span"))
    near = seen.join(reach, ["at_seg", "span"]).where("on = xway AND to = dir AND time BETWEEN time1 AND time2")
    warned = near.groupBy(*PLACE, "time1", "vid").agg(F.min("time").alias("warned_at"))
    involved = alerts.select(*PLACE, F.col("first").alias("time1"), "vid").distinct()
    return warned.join(involved, [*PLACE, "time1", "vid"], "left_anti")
