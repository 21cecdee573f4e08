"""Trips of vehicles, and vehicle ids that several vehicles share.

A trip is an unbroken run of reports of one vehicle id on one expressway in
one direction, in order of report time.  Reports are first summed up over
spans so short that no trip ends inside one, so no task holds all reports of an
id that many vehicles use.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds without a report after which a new trip starts.
MAX_GAP = 120
HOUR = 3600
FEET_PER_MILE = 5280

_ROAD = ["vid", "xway", "dir"]


def vehicle_trips(reports: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """One row per trip, with the speed over the distance driven.

    A trip ends where the next report is more than ``max_gap`` seconds later.
    Columns: vid, xway, dir, time1, time2, pos1, pos2 (positions at the first
    and last time; among reports of one second, of the first and the last to
    arrive), reports, and travel_mph (null for a trip within one second).
    ``seq`` must be unique.
    """
    # The times in a span differ by max_gap at most, so no trip ends inside one.
    length = max_gap + 1
    into_span = F.pmod("time", F.lit(length))
    # Rises with time in a span, and with arrival within a second; a decimal has room for any seq.
    order = into_span * F.lit(Decimal(10) ** 19) + F.col("seq")
    spans = reports.groupBy(*_ROAD, (F.col("time") - into_span).alias("span")).agg(
        F.min("time").alias("time1"), F.max("time").alias("time2"), F.min_by("pos", order).alias("pos1"),
        F.max_by("pos", order).alias("pos2"), F.count(F.lit(1)).alias("reports"))
    in_time = Window.partitionBy(*_ROAD).orderBy("time1")
    starts = F.coalesce(F.col("time1") - F.lag("time2").over(in_time) > max_gap, F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("long")).withColumn("trip", F.sum("starts").over(in_time))
    trips = numbered.groupBy(*_ROAD, "trip").agg(
        F.min("time1").alias("time1"), F.max("time2").alias("time2"), F.min_by("pos1", "time1").alias("pos1"),
        F.max_by("pos2", "time2").alias("pos2"), F.sum("reports").alias("reports"))
    miles = F.abs(F.col("pos2").cast("long") - F.col("pos1")) / FEET_PER_MILE
    hours = F.when(F.col("time2") > F.col("time1"), (F.col("time2") - F.col("time1")) / HOUR)
    return trips.select(*_ROAD, "time1", "time2", "pos1", "pos2", "reports", (miles / hours).alias("travel_mph"))


def shared_vehicle_ids(reports: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Ids under which several vehicles drive at once, so fines cannot be assigned.

    An id is shared if two of its trips have a moment in common.  Columns:
    vid, trips, overlapping_trips (trips that overlap another one of the id)
    and most_at_once (most trips that contain one moment).
    """
    by_start = Window.partitionBy("vid").orderBy("time1", "time2", "xway", "dir")
    last_end = F.max("time2").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = F.coalesce(last_end >= F.col("time1"), F.lit(False)) | F.coalesce(
        F.lead("time1").over(by_start) <= F.col("time2"), F.lit(False))
    trips = vehicle_trips(reports, max_gap).select("vid", "time1", "time2", overlaps.cast("long").alias("overlaps"))
    # A trip adds one from its start to its end; at equal times starts come first.
    event = lambda time, change, overlaps: F.struct(
        F.col(time).alias("time"), F.lit(change).alias("change"), overlaps.alias("overlaps"))
    events = trips.select("vid", F.inline(F.array(
        event("time1", 1, F.col("overlaps")), event("time2", -1, F.lit(0).cast("long")))))
    in_time = Window.partitionBy("vid").orderBy("time", F.desc("change")).rowsBetween(Window.unboundedPreceding, 0)
    by_id = events.withColumn("at_once", F.sum("change").over(in_time)).groupBy("vid").agg(
        F.count_if(F.col("change") == 1).alias("trips"), F.sum("overlaps").alias("overlapping_trips"),
        F.max("at_once").alias("most_at_once"))
    return by_id.where("overlapping_trips > 0")
