"""Watches a report stream for vehicles that fall silent on the road.

Silences are reported as soon as the stream's clock, the largest report time so
far, says so; the vehicle need not come back for that.  Late reports can end,
move or remove a silence that was reported, which gives a correction.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.silence import MAX_GAP, join_runs, report_runs, silences
from roadwatch.streaming.batches import VehicleStates, start_batches, store_value, value_before
from roadwatch.streaming.store import read_batches, store_batch

SILENCE_DDL = "vid BIGINT, silent_from BIGINT, xway BIGINT, dir INT, seg INT, pos INT, back_at BIGINT"
CHANGE_DDL = SILENCE_DDL + ", batch BIGINT, holds BOOLEAN"
_FIELDS = ["xway", "dir", "seg", "pos", "back_at"]


def _long_ids(found: DataFrame) -> DataFrame:
    return found.select(F.col("vid").cast("long"), "silent_from", F.col("xway").cast("long"), "dir", "seg", "pos", "back_at")


def start_silence_watch(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                        max_gap: int = MAX_GAP) -> StreamingQuery:
    """Append what each micro-batch changes in the list of silences to ``folder``.

    Rows have the columns of ``silences``, ``batch`` and ``holds``: false for a
    silence that is withdrawn.  An earlier row for the same vehicle and time is
    replaced.  Reports may come in any order.
    """
    states = VehicleStates(posixpath.join(checkpoint, "runs"))
    clocks = posixpath.join(checkpoint, "clock")
    run = F.struct("begin", "end", "seq", "last")

    def process(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        kept = [arrived := report_runs(rows, max_gap).persist()]
        try:
            then = value_before(spark, clocks, batch)
            newest = arrived.agg(F.max("end")).first()[0]
            now = max((t for t in (then, newest) if t is not None), default=None)
            before = arrived.limit(0)
            if batch:
                # Vehicles with new reports, and those whose time is up only now.
                fleet = states.before(spark, batch)
                due = F.element_at("runs", -1)["end"] + max_gap
                touched = fleet.join(arrived.select("vid").distinct(), "vid", "left_semi")
                waiting = fleet.where((due >= F.lit(then)) & (due < F.lit(now))).join(touched.select("vid"), "vid", "left_anti")
                kept.append(before := touched.union(waiting).select("vid", F.inline("runs")).persist())
            kept.append(after := join_runs(before.unionByName(arrived), max_gap).persist())
            old, new = (_long_ids(silences(runs, F.lit(clock).cast("long"), max_gap)).select(
                "vid", "silent_from", F.struct(*_FIELDS).alias(name)) for name, runs, clock in (("old", before, then), ("new", after, now)))
            changes = old.join(new, ["vid", "silent_from"], "full").where("NOT old <=> new")
            store_batch(changes.select("vid", "silent_from", F.coalesce("new", "old").alias("at"), F.col("new").isNotNull().alias("holds")).select(
                "vid", "silent_from", "at.*", F.lit(batch).cast("long").alias("batch"), "holds"), folder, batch)
            states.save(after.groupBy("vid").agg(F.sort_array(F.collect_list(run)).alias("runs")), batch)
            store_value(spark, clocks, batch, now, "long")
        finally:
            for table in kept:
                table.unpersist()

    return start_batches(stream, process, posixpath.join(checkpoint, "stream"), available_now)


def reported_silences(spark: SparkSession, folder: str) -> DataFrame:
    """The silences that hold after all stored micro-batches: the columns of ``silences``."""
    changes = read_batches(spark, folder, CHANGE_DDL)
    last = changes.groupBy("vid", "silent_from").agg(F.max_by(F.struct("holds", *_FIELDS), "batch").alias("last"))
    return last.where("last.holds").select("vid", "silent_from", *[f"last.{c}" for c in _FIELDS])
