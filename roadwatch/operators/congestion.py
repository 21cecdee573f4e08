"""Traffic jams as connected areas of road and time.

Traffic is summed up in cells: one road segment during five minutes.  Jammed
cells that touch form one jam, however long the chain between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.components import connected_components
from roadwatch.operators.ordering import with_sum_before

SPAN = 300
JAM_SPEED = 40
JAM_VEHICLES = 2

_CELL = ["xway", "dir", "seg", "start"]


def traffic_sums(reports: DataFrame, span: int = SPAN) -> DataFrame:
    """Reports and speeds by cell and vehicle: xway, dir, seg, start, vid, reports, speed_sum."""
    start = (F.col("time") - F.pmod("time", F.lit(span))).alias("start")
    return reports.groupBy("xway", "dir", "seg", start, "vid").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("speed").alias("speed_sum"))


def cell_traffic(sums: DataFrame) -> DataFrame:
    """Traffic in each cell: vehicles, reports and avg_speed (truncated to an integer).

    ``sums`` has one row for each vehicle in a cell.
    """
    total = sums.groupBy(*_CELL).agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("reports").alias("reports"), F.sum("speed_sum").alias("speed_sum"))
    return total.select(*_CELL, "vehicles", "reports", F.expr("CAST(speed_sum div reports AS INT)").alias("avg_speed"))


def congestion_areas(reports: DataFrame, jam_speed: int = JAM_SPEED, jam_vehicles: int = JAM_VEHICLES) -> DataFrame:
    """Every jam with its place, extent and duration, and the vehicles caught in it.

    A cell is jammed if its mean speed is below ``jam_speed`` and it has at least
    ``jam_vehicles`` vehicles.  Cells touch if they are at most one segment and
    one span apart, on the same expressway in the same direction.  Columns: xway,
    dir, start and seg (of the earliest cell; of several, the smallest segment),
    end_time, min_seg, max_seg, cells, vehicles and reports.
    """
    sums = traffic_sums(reports)
    jammed = cell_traffic(sums).where((F.col("avg_speed") < jam_speed) & (F.col("vehicles") >= jam_vehicles)).select(*_CELL)

    # Neighbouring segments of one span form a stretch; there are few of them in a span.
    along = Window.partitionBy("xway", "dir", "start").orderBy("seg")
    breaks = F.coalesce(F.col("seg") - F.lag("seg").over(along) > 1, F.lit(True)).cast("int")
    cells = jammed.withColumn("breaks", breaks).withColumn("stretch", F.sum("breaks").over(along)).drop("breaks")
    stretches = cells.groupBy("xway", "dir", "start", "stretch").agg(F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"))
    # Numbers rise with start and segment, so the smallest one of a jam is its earliest stretch.
    numbered = with_sum_before(stretches, ["xway", "dir", "start", "stretch"], F.lit(1).cast("long"), "number").checkpoint()

    later = numbered.select("xway", "dir", (F.col("start") - SPAN).alias("start"), F.col("min_seg").alias("low"),
                            F.col("max_seg").alias("high"), F.col("number").alias("b"))
    touching = numbered.join(later, ["xway", "dir", "start"]).where("min_seg <= high + 1 AND low <= max_seg + 1")
    joined = connected_components(touching.select(F.col("number").alias("a"), "b"))
    named = numbered.join(joined, numbered["number"] == joined["node"], "left").select(
        "xway", "dir", "start", "stretch", "min_seg", "max_seg", "number", F.coalesce("component", "number").alias("jam")).checkpoint()

    extent = named.groupBy("jam").agg(
        F.min_by(F.struct("xway", "dir", "start", F.col("min_seg").alias("seg")), "number").alias("first"),
        (F.max("start") + SPAN).alias("end_time"), F.min("min_seg").alias("min_seg"), F.max("max_seg").alias("max_seg"),
        F.sum(F.col("max_seg") - F.col("min_seg") + 1).cast("long").alias("cells"))
    caught = sums.join(cells.join(named.select("xway", "dir", "start", "stretch", "jam"), ["xway", "dir", "start", "stretch"]), _CELL)
    caught = caught.groupBy("jam", "vid").agg(F.sum("reports").alias("reports")).groupBy("jam").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("reports").alias("reports"))
    return extent.join(caught, "jam").select("first.*", "end_time", "min_seg", "max_seg", "cells", "vehicles", "reports")
