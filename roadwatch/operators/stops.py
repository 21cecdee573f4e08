"""Accident detection over each vehicle's stopped reports.

Only reports with speed 0 take part.  Per vehicle, in arrival order, every
stopped report ``r`` looks at itself and the three stopped reports just
before it (moving reports in between are skipped, not counted).  When there
are four and all share one position, that is an accident alert with the
smallest and largest time of the four and the expressway, segment,
direction and position of ``r``.  The window slides by one, so a run of
``k >= 4`` stops at one position gives ``k - 3`` alerts.

Batch plan: filter → (hot-vehicle split) → one exchange on (vid, block) →
sort → one sliding row window → filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.blocks import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_SPLIT_ROWS,
    hot_vehicles,
    mark_hot,
    null_of,
    with_blocks,
)
from roadwatch.operators.ordering import OrderBy, order_columns
from roadwatch.schemas import ACCIDENT_COLUMNS

WINDOW_SIZE = 4
# Stops remembered per vehicle for a later run: one window minus the new report.
SAVED_STOPS = WINDOW_SIZE - 1

_COLS = ["seq", "vid", "_kind", "_o1", "_o2", "time", "pos", "xway", "seg", "dir"]


def stopped_reports(reports: DataFrame) -> DataFrame:
    """Reports with speed exactly 0, all columns unchanged."""
    return reports.where(F.col("speed") == 0)


def _report_rows(reports: DataFrame, order_by: OrderBy) -> DataFrame:
    o1, o2 = order_columns(order_by)
    return stopped_reports(reports).select(
        F.col("seq").cast("long").alias("seq"),
        "vid",
        F.lit(1).alias("_kind"),
        o1.alias("_o1"),
        o2.alias("_o2"),
        F.col("time").cast("long").alias("time"),
        F.col("pos").cast("int").alias("pos"),
        "xway",
        F.col("seg").cast("int").alias("seg"),
        F.col("dir").cast("int").alias("dir"),
    )


def _state_rows(state: DataFrame) -> DataFrame:
    """Saved stops as kind-0 rows, oldest first, that sort before all reports."""
    exploded = state.select(
        F.col("vid").cast("int").alias("vid"),
        F.posexplode(F.arrays_zip(F.col("stop_times").alias("t"), F.col("stop_pos").alias("p"))).alias("_i", "_s"),
    )
    return exploded.select(
        null_of("long").alias("seq"),
        "vid",
        F.lit(0).alias("_kind"),
        F.col("_i").cast("long").alias("_o1"),
        F.lit(0).cast("long").alias("_o2"),
        F.col("_s.t").cast("long").alias("time"),
        F.col("_s.p").cast("int").alias("pos"),
        null_of("int").alias("xway"),
        null_of("int").alias("seg"),
        null_of("int").alias("dir"),
    )


def _halo(rows: DataFrame, hot_state: DataFrame | None, keep: int) -> DataFrame:
    """Kind-0 rows giving each block of a split vehicle the ``keep`` stops before it."""
    last_first = Window.partitionBy("vid", "_blk").orderBy(
        F.desc("_kind"), F.desc("_o1"), F.desc("_o2")
    )
    # The last `keep` stops of every block; Spark limits each group map-side.
    tails = (
        rows.where(F.col("_hot"))
        .withColumn("_r", F.row_number().over(last_first))
        .where(F.col("_r") <= keep)
        .select("vid", "_blk", "_kind", "_o1", "_o2", "time", "pos")
    )
    if hot_state is not None:
        tails = tails.unionByName(hot_state)
    in_order = Window.partitionBy("vid").orderBy("_blk", "_kind", "_o1", "_o2")
    ends = (
        tails.withColumn(
            "_tail", F.collect_list(F.struct("time", "pos")).over(in_order.rowsBetween(-(keep - 1), 0))
        )
        .withColumn("_r", F.row_number().over(last_first))
        .where(F.col("_r") == 1)
        .select("vid", "_blk", "_tail")
    )
    prev = ends.withColumn(
        "_prev", F.lag("_tail", 1).over(Window.partitionBy("vid").orderBy("_blk"))
    ).where((F.col("_blk") >= 0) & F.col("_prev").isNotNull())
    return prev.select("vid", "_blk", F.posexplode("_prev").alias("_i", "_s")).select(
        null_of("long").alias("seq"),
        "vid",
        F.lit(0).alias("_kind"),
        F.col("_i").cast("long").alias("_o1"),
        F.lit(0).cast("long").alias("_o2"),
        F.col("_s.time").alias("time"),
        F.col("_s.pos").alias("pos"),
        null_of("int").alias("xway"),
        null_of("int").alias("seg"),
        null_of("int").alias("dir"),
        "_blk",
    )


def _windows(reports: DataFrame, size: int, order_by: OrderBy, state: DataFrame | None,
             split_rows: int, max_broadcast_rows: int) -> DataFrame:
    """Per stopped report: its window of up to ``size`` stops and the report's fields."""
    if size < 1:
        raise ValueError("window size must be at least 1")
    rows = _report_rows(reports, order_by)
    hot = hot_vehicles(rows, "_o1", split_rows, max_broadcast_rows)
    rows = with_blocks(rows, hot, "_o1")
    parts = [rows.select(*_COLS, "_blk")]
    hot_state = None
    if state is not None:
        seeds = mark_hot(_state_rows(state), hot)
        parts.append(seeds.where(~F.col("_hot")).select(*_COLS, F.lit(0).cast("long").alias("_blk")))
        hot_state = seeds.where(F.col("_hot")).select(
            "vid", F.lit(-1).cast("long").alias("_blk"), "_kind", "_o1", "_o2", "time", "pos"
        )
    if hot is not None and size > 1:
        parts.append(_halo(rows, hot_state, size - 1))

    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    w = Window.partitionBy("vid", "_blk").orderBy("_kind", "_o1", "_o2").rowsBetween(-(size - 1), 0)
    framed = union.select(
        "seq", "vid", "_kind", "xway", "seg", "dir", "pos",
        F.count(F.lit(1)).over(w).cast("int").alias("n"),
        F.min("time").over(w).alias("time1"),
        F.max("time").over(w).alias("time2"),
        F.min("pos").over(w).alias("min_pos"),
        F.max("pos").over(w).alias("max_pos"),
    )
    return framed.where(F.col("_kind") == 1).drop("_kind")


def stop_windows(reports: DataFrame, size: int = WINDOW_SIZE, order_by: OrderBy = "seq",
                 state: DataFrame | None = None, split_rows: int = DEFAULT_SPLIT_ROWS,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per stopped report with its sliding window of up to ``size`` stops.

    Columns: seq, vid, n (window size, partial windows included), time1,
    time2 (smallest and largest time), min_pos, max_pos.
    """
    return _windows(reports, size, order_by, state, split_rows, max_broadcast_rows).select(
        "seq", "vid", "n", "time1", "time2", "min_pos", "max_pos"
    )


def accidents(reports: DataFrame, size: int = WINDOW_SIZE, order_by: OrderBy = "seq",
              state: DataFrame | None = None, split_rows: int = DEFAULT_SPLIT_ROWS,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Accident alerts: full windows of ``size`` stops at one position.

    Columns: time1, time2, vid, xway, seg, dir, pos (of the newest stop).
    """
    w = _windows(reports, size, order_by, state, split_rows, max_broadcast_rows)
    return w.where((F.col("n") == size) & (F.col("min_pos") == F.col("max_pos"))).select(*ACCIDENT_COLUMNS)


def resume_accidents(state: DataFrame, reports: DataFrame, size: int = WINDOW_SIZE,
                     split_rows: int = DEFAULT_SPLIT_ROWS,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Accident alerts for new reports, continuing from each vehicle's saved stops.

    ``state`` has one row per vehicle (vid, stop_times, stop_pos) with its
    last stops from an earlier run, oldest first.  They open the vehicle's
    stop sequence and emit no alert themselves.
    """
    return accidents(reports, size, "seq", state, split_rows, max_broadcast_rows)


def stop_state_snapshot(reports: DataFrame, keep: int = SAVED_STOPS,
                        state: DataFrame | None = None, order_by: OrderBy = "seq") -> DataFrame:
    """Each vehicle's last ``keep`` stopped reports, the state a later run resumes from.

    Per vehicle, a top-``keep`` by arrival that Spark limits map-side before
    the shuffle, so a hot vehicle ships at most ``keep`` rows per task.
    With ``state`` (the snapshot of an earlier run) saved stops count as
    the oldest.  ``order_by`` is the arrival order, as for the other
    operators.  Columns: vid, stop_times, stop_pos (oldest arrival first).
    """
    cols = ["vid", "_kind", "_o1", "_o2", "time", "pos"]
    s = _report_rows(reports, order_by).select(*cols)
    if state is not None:
        s = s.unionByName(_state_rows(state).select(*cols))
    newest_first = Window.partitionBy("vid").orderBy(F.desc("_kind"), F.desc("_o1"), F.desc("_o2"))
    last = s.withColumn("_r", F.row_number().over(newest_first)).where(F.col("_r") <= keep)
    g = last.groupBy("vid").agg(
        F.sort_array(F.collect_list(F.struct("_kind", "_o1", "_o2", "time", "pos"))).alias("_l")
    )
    return g.select(
        F.col("vid").cast("int").alias("vid"),
        F.transform("_l", lambda x: x["time"].cast("long")).alias("stop_times"),
        F.transform("_l", lambda x: x["pos"].cast("int")).alias("stop_pos"),
    )
