"""Average-speed control over a zone of road segments.

For every report inside the zone (segments 52 to 56 by default) the
vehicle's running summary of all its zone reports so far is computed:
smallest and largest time, sum and count of speeds, the segments seen, and
the expressway and direction of its first zone report.  Once every zone
segment has been seen, the truncated mean ``speed_sum div n_event`` is the
vehicle's average speed at that report, and a mean above the limit (60 by
default, strict) is a fine.  A vehicle is its ``vid`` alone; trips merge
and nothing resets, so one vehicle can be fined many times.

Batch plan: filter → (hot-vehicle split) → one exchange on (vid, block) →
sort → one running window → filter.  On streams, ``roadwatch.streaming.batches``
runs this plan for every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.segments import (
    covers_zone,
    segment_words,
    segments_from_words,
    word_names,
    words_from_segments,
)
from roadwatch.operators.blocks import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_SPLIT_ROWS,
    hot_vehicles,
    mark_hot,
    null_of,
    with_blocks,
)
from roadwatch.operators.ordering import OrderBy, order_columns
from roadwatch.schemas import AVG_SPEED_FINE_COLUMNS

ZONE = (52, 56)
AVG_SPEED_LIMIT = 60

_SUMMARY = ["_min_t", "_max_t", "_sum", "_n", "_xway", "_dir"]
# Order key of saved state rows: before every report's seq.
_BEFORE_ALL = -(2**63)


def zone_reports(reports: DataFrame, zone: tuple[int, int] = ZONE) -> DataFrame:
    """Reports whose segment lies in the zone, both ends included."""
    lo, hi = zone
    return reports.where(F.col("seg").between(lo, hi))


def _report_rows(reports: DataFrame, zone, order_by: OrderBy) -> DataFrame:
    """One summary row per zone report (kind 1), ready to be folded."""
    lo, hi = zone
    o1, o2 = order_columns(order_by)
    words = word_names(lo, hi)
    return zone_reports(reports, zone).select(
        F.col("seq").cast("long").alias("seq"),
        F.col("vid").cast("int").alias("vid"),
        F.lit(1).alias("_kind"),
        o1.alias("_o1"),
        o2.alias("_o2"),
        F.col("time").cast("long").alias("_min_t"),
        F.col("time").cast("long").alias("_max_t"),
        F.col("speed").cast("long").alias("_sum"),
        F.lit(1).cast("long").alias("_n"),
        F.col("xway").cast("int").alias("_xway"),
        F.col("dir").cast("int").alias("_dir"),
        *[w.alias(n) for w, n in zip(segment_words("seg", lo, hi), words)],
    )


def _state_rows(state: DataFrame, zone) -> DataFrame:
    """Saved per-vehicle summaries as kind-0 rows that sort before all reports."""
    lo, hi = zone
    words = word_names(lo, hi)
    return state.select(
        null_of("long").alias("seq"),
        F.col("vid").cast("int").alias("vid"),
        F.lit(0).alias("_kind"),
        null_of("long").alias("_o1"),
        null_of("long").alias("_o2"),
        F.col("min_time").cast("long").alias("_min_t"),
        F.col("max_time").cast("long").alias("_max_t"),
        F.col("speed_sum").cast("long").alias("_sum"),
        F.col("n_event").cast("long").alias("_n"),
        F.col("xway").cast("int").alias("_xway"),
        F.col("dir").cast("int").alias("_dir"),
        *[w.alias(n) for w, n in zip(words_from_segments("segments", lo, hi), words)],
    )


def _fold(words: list[str], partition: list[str], order: list[str], frame) -> list:
    """Window aggregates that merge summary rows over ``frame``."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(*frame)
    return [
        F.min("_min_t").over(w).alias("_min_t"),
        F.max("_max_t").over(w).alias("_max_t"),
        F.sum("_sum").over(w).alias("_sum"),
        F.sum("_n").over(w).alias("_n"),
        F.first("_xway").over(w).alias("_xway"),
        F.first("_dir").over(w).alias("_dir"),
        *[F.bit_or(n).over(w).alias(n) for n in words],
    ]


def _running_summary(reports: DataFrame, zone, order_by: OrderBy, state: DataFrame | None,
                     split_rows: int, max_broadcast_rows: int) -> DataFrame:
    """Running summary after every zone report: seq, vid and the folded fields."""
    lo, hi = zone
    words = word_names(lo, hi)
    cols = ["seq", "vid", "_kind", "_o1", "_o2", *_SUMMARY, *words]

    rows = _report_rows(reports, zone, order_by)
    hot = hot_vehicles(rows, "_o1", split_rows, max_broadcast_rows)
    rows = with_blocks(rows, hot, "_o1")

    parts = [rows.select(*cols, "_blk")]
    hot_state = None
    if state is not None:
        seeds = mark_hot(_state_rows(state, zone), hot)
        # A split vehicle's saved summary enters through the carry of its blocks.
        parts.append(seeds.where(~F.col("_hot")).select(*cols, F.lit(0).cast("long").alias("_blk")))
        hot_state = seeds.where(F.col("_hot")).select(
            "vid", F.lit(-1).cast("long").alias("_blk"), *_SUMMARY, *words
        )

    if hot is not None:
        parts.append(_carry(rows, hot_state, words, order_by))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    folded = union.select(
        "seq",
        "vid",
        "_kind",
        *_fold(words, ["vid", "_blk"], ["_kind", "_o1", "_o2"],
               (Window.unboundedPreceding, Window.currentRow)),
    )
    return folded.where(F.col("_kind") == 1).drop("_kind")


def _carry(rows: DataFrame, hot_state: DataFrame | None, words: list[str], order_by: OrderBy) -> DataFrame:
    """Kind-0 rows carrying, into each block of a split vehicle, all before it."""
    # Per-block totals of split vehicles: a partial aggregate, no skew.  In
    # arrival order the key is one BIGINT, which keeps it a hash aggregate.
    order_key = F.col("_o1") if order_by == "seq" else F.struct("_o1", "_o2")
    totals = rows.where(F.col("_hot")).groupBy("vid", "_blk").agg(
        F.min("_min_t").alias("_min_t"),
        F.max("_max_t").alias("_max_t"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.min_by("_xway", order_key).alias("_xway"),
        F.min_by("_dir", order_key).alias("_dir"),
        *[F.bit_or(n).alias(n) for n in words],
    )
    if hot_state is not None:
        totals = totals.unionByName(hot_state)
    # Carry into each block: everything of the vehicle before that block.
    carry = (
        totals.select(
            "vid",
            "_blk",
            F.count(F.lit(1)).over(
                Window.partitionBy("vid").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ).alias("_before"),
            *_fold(words, ["vid"], ["_blk"], (Window.unboundedPreceding, -1)),
        )
        .where((F.col("_blk") >= 0) & (F.col("_before") > 0))
        .select(
            null_of("long").alias("seq"),
            "vid",
            F.lit(0).alias("_kind"),
            null_of("long").alias("_o1"),
            null_of("long").alias("_o2"),
            *_SUMMARY,
            *words,
            "_blk",
        )
    )
    return carry


def running_zone_stats(reports: DataFrame, zone: tuple[int, int] = ZONE, order_by: OrderBy = "seq",
                       state: DataFrame | None = None, split_rows: int = DEFAULT_SPLIT_ROWS,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row after each zone report with the vehicle's running zone summary.

    Columns: seq, vid, min_time, max_time, speed_sum, n_event, first_xway,
    first_dir, segments (distinct zone segments seen so far, ascending).
    """
    lo, hi = zone
    words = word_names(lo, hi)
    s = _running_summary(reports, zone, order_by, state, split_rows, max_broadcast_rows)
    return s.select(
        "seq",
        "vid",
        F.col("_min_t").alias("min_time"),
        F.col("_max_t").alias("max_time"),
        F.col("_sum").alias("speed_sum"),
        F.col("_n").alias("n_event"),
        F.col("_xway").alias("first_xway"),
        F.col("_dir").alias("first_dir"),
        segments_from_words(words, lo, hi).alias("segments"),
    )


def zone_averages(reports: DataFrame, zone: tuple[int, int] = ZONE, order_by: OrderBy = "seq",
                  state: DataFrame | None = None, split_rows: int = DEFAULT_SPLIT_ROWS,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The running mean at every zone report once the whole zone has been seen.

    Columns: seq, time1, time2, vid, xway, dir (of the first zone report),
    avg_speed (speed sum over count, truncated toward zero).  No limit here.
    """
    lo, hi = zone
    words = [F.col(n) for n in word_names(lo, hi)]
    s = _running_summary(reports, zone, order_by, state, split_rows, max_broadcast_rows)
    return s.where(covers_zone(words, lo, hi)).select(
        "seq",
        F.col("_min_t").alias("time1"),
        F.col("_max_t").alias("time2"),
        "vid",
        F.col("_xway").alias("xway"),
        F.col("_dir").alias("dir"),
        F.expr("_sum div _n").cast("int").alias("avg_speed"),
    )


def avg_speed_fines(reports: DataFrame, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT,
                    order_by: OrderBy = "seq", state: DataFrame | None = None,
                    split_rows: int = DEFAULT_SPLIT_ROWS,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Average-speed fines: zone averages above ``limit`` (strict).

    Columns: time1, time2, vid, xway, dir, avg_speed.
    """
    averages = zone_averages(reports, zone, order_by, state, split_rows, max_broadcast_rows)
    return averages.where(F.col("avg_speed") > F.lit(limit)).select(*AVG_SPEED_FINE_COLUMNS)


def resume_avg_speed_fines(state: DataFrame, reports: DataFrame, zone: tuple[int, int] = ZONE,
                           limit: int = AVG_SPEED_LIMIT, split_rows: int = DEFAULT_SPLIT_ROWS,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Average-speed fines for new reports, continuing from saved summaries.

    ``state`` has one row per vehicle (vid, min_time, max_time, speed_sum,
    n_event, xway, dir, segments) left by an earlier run over earlier
    reports; its rows are folded in before the vehicle's first new report
    and emit nothing themselves.
    """
    return avg_speed_fines(reports, zone, limit, "seq", state, split_rows, max_broadcast_rows)


def zone_state_snapshot(reports: DataFrame, zone: tuple[int, int] = ZONE,
                        state: DataFrame | None = None, order_by: OrderBy = "seq") -> DataFrame:
    """Final zone summary per vehicle, the state a later run resumes from.

    A plain grouped aggregate (partial aggregation before the shuffle, so a
    hot vehicle costs nothing extra).  With ``state`` (the snapshot of an
    earlier run over earlier reports) the result covers both: saved
    summaries fold in first, and a saved vehicle keeps its saved xway and
    dir.  ``order_by`` is the arrival order, as for the other operators.
    Columns: vid, min_time, max_time, speed_sum, n_event, xway, dir
    (of the first zone report in arrival order), segments (distinct,
    ascending).
    """
    lo, hi = zone
    words = word_names(lo, hi)
    # In arrival order the key is one BIGINT, which keeps a hash aggregate.
    key = F.col("_o1") if order_by == "seq" else F.struct("_kind", "_o1", "_o2")
    rows = _report_rows(reports, zone, order_by).select(
        "vid", key.alias("_first_key"), *_SUMMARY, *words
    )
    if state is not None:
        # Saved summaries come before every new report.
        first = F.lit(_BEFORE_ALL) if order_by == "seq" else F.struct(
            F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_o1"), F.lit(None).cast("long").alias("_o2")
        )
        saved = _state_rows(state, zone).select("vid", first.alias("_first_key"), *_SUMMARY, *words)
        rows = rows.unionByName(saved)
    g = rows.groupBy("vid").agg(
        F.min("_min_t").alias("min_time"),
        F.max("_max_t").alias("max_time"),
        F.sum("_sum").alias("speed_sum"),
        F.sum("_n").alias("n_event"),
        F.min_by("_xway", "_first_key").alias("xway"),
        F.min_by("_dir", "_first_key").alias("dir"),
        *[F.bit_or(n).alias(n) for n in words],
    )
    return g.select(
        F.col("vid").cast("int").alias("vid"),
        "min_time", "max_time", "speed_sum", "n_event",
        F.col("xway").cast("int").alias("xway"),
        F.col("dir").cast("int").alias("dir"),
        segments_from_words(words, lo, hi).alias("segments"),
    )
