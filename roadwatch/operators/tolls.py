"""Tolls for road segments, set by the traffic just before a vehicle enters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.trips import MAX_GAP

# Seconds before an entry whose traffic counts.
LOOK_BACK = 300
FREE_VEHICLES = 5
FLOWING_SPEED = 40
# Traffic is followed in blocks of so many seconds, so no task has a segment's whole history.
BLOCK = 3600

_SEGMENT = ["xway", "dir", "seg"]


def _blocks(first: Column, last: Column) -> Column:
    """The blocks that some second from ``first`` to ``last`` belongs to."""
    return F.explode(F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK)))


def segment_entries(reports: DataFrame, max_gap: int = MAX_GAP, others: bool = False) -> DataFrame:
    """The reports with which vehicles enter a segment: seq, time, vid, xway, dir, seg.

    That is the first report of each trip, and every one whose segment differs
    from that of the trip's report before it.  Each hour of an id's reports is a
    task of its own and also looks at the reports just before and after the hour.

    With ``others``, all reports that have a time are given, with their speed,
    whether the vehicle ``enters``, and the times ``before`` and ``after`` of
    its nearest reports in the segment; those more than ``LOOK_BACK`` seconds
    away may be null.
    """
    time = F.col("time")
    rows = reports.select("seq", "time", "vid", *_SEGMENT, "speed", _blocks(
        time - LOOK_BACK, time + max(max_gap, LOOK_BACK)).alias("block"))
    in_trip = Window.partitionBy("vid", "xway", "dir", "block").orderBy("time", "seq")
    in_segment = Window.partitionBy("vid", "xway", "dir", "block", "seg").orderBy("time", "seq")
    goes_on = (F.lag("seg").over(in_trip) == F.col("seg")) & (time - F.lag("time").over(in_trip) <= max_gap)
    marked = rows.withColumn("enters", ~F.coalesce(goes_on, F.lit(False))).withColumns(
        {"before": F.lag("time").over(in_segment), "after": F.lead("time").over(in_segment)})
    own = marked.where(F.col("block") == F.floor(time / BLOCK)).drop("block")
    return own if others else own.where("enters").select("seq", "time", "vid", *_SEGMENT)


def segment_tolls(reports: DataFrame, free: int = FREE_VEHICLES, max_gap: int = MAX_GAP) -> DataFrame:
    """The toll of every segment entry.

    Columns: seq, time, vid, xway, dir, seg, vehicles and avg_speed (different
    vehicles and truncated mean speed in the segment during the ``LOOK_BACK``
    seconds before), and toll: ``2 * (vehicles - free) ** 2`` if there are more than
    ``free`` and they are slower than ``FLOWING_SPEED``, else 0.  ``seq`` must be
    unique.

    A report counts for the entries of the next ``LOOK_BACK`` seconds.  A vehicle
    comes with a report that has none of its own so shortly before it, and goes when
    its last one no longer counts, so running sums of who came and who went give the
    number of different vehicles at any time.
    """
    time = F.col("time")
    # Each block also has the last reports before it; who was there even earlier comes with the first of these.
    spread = segment_entries(reports, max_gap, others=True).withColumn("block", _blocks(time, time + LOOK_BACK))
    seen_from = F.greatest(time, F.col("block") * BLOCK) - LOOK_BACK
    enters = F.col("enters") & (F.col("block") == F.floor(time / BLOCK))
    traffic = spread.select(
        *_SEGMENT, "block", "time", "speed", enters.alias("enters"),
        F.when(enters, F.col("seq")).alias("seq"), F.when(enters, F.col("vid")).alias("vid"),
        F.coalesce(F.col("before") < seen_from, F.lit(True)).alias("comes"),
        F.coalesce(F.col("after") > time + LOOK_BACK, F.lit(True)).alias("goes"))

    in_time = Window.partitionBy(*_SEGMENT, "block").orderBy("time")
    counted = in_time.rangeBetween(Window.unboundedPreceding, -1)
    expired = in_time.rangeBetween(Window.unboundedPreceding, -LOOK_BACK - 1)
    speeds = lambda rows: F.coalesce(F.sum("speed").over(rows), F.lit(0))
    now = traffic.select(
        "seq", "time", "vid", *_SEGMENT, "enters",
        (F.count_if("comes").over(counted) - F.count_if("goes").over(expired)).alias("vehicles"),
        (F.count(F.lit(1)).over(counted) - F.count(F.lit(1)).over(expired)).alias("reports"),
        (speeds(counted) - speeds(expired)).alias("speeds"))
    priced = now.where("enters").withColumn(
        "avg_speed", F.when(F.col("reports") > 0, F.expr("speeds div nullif(reports, 0)")).cast("int"))
    over = F.col("vehicles") - free
    toll = F.when((over > 0) & (F.col("avg_speed") < FLOWING_SPEED), 2 * over * over).otherwise(0)
    return priced.select("seq", "time", "vid", *_SEGMENT, "vehicles", "avg_speed", toll.cast("long").alias("toll"))
