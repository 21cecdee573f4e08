"""The whole enforcement job: one input, three written outputs.

``run_all_outputs`` computes speed fines, average-speed fines and accident
alerts from a single read of the reports and writes them as
``speedfines.csv``, ``avgspeedfines.csv`` and ``accidents.csv``.  Only the
columns and rows that some output needs (about a tenth of a typical feed)
are kept and persisted, so the source is scanned once; each output then
reuses the persisted rows.  ``run_lines_job`` does the same from raw feed
files, also in one read of the text.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.blocks import DEFAULT_BROADCAST_ROWS, DEFAULT_SPLIT_ROWS, small_table
from roadwatch.operators.ordering import OrderBy, with_sum_before
from roadwatch.operators.radar import SPEED_LIMIT, speed_fines
from roadwatch.operators.stops import WINDOW_SIZE, accidents, stop_state_snapshot
from roadwatch.operators.zones import AVG_SPEED_LIMIT, ZONE, avg_speed_fines, zone_state_snapshot
from roadwatch.plans.export import output_path, write_csv_counted
from roadwatch.schemas import JOB_RESULT_DDL, OUTPUT_FILES
from roadwatch.session import ensure_checkpoint_dir
from roadwatch.sources.lines import ingest_report_lines, scan_lines_by_split
from roadwatch.sources.reports import read_reports, read_table

_NEEDED = ["seq", "time", "vid", "speed", "xway", "dir", "seg", "pos"]


# Arrival order of reports from raw files: rank of the file split, then row in the split.
SPLIT_ORDER = ("_split_rank", "split_row")


def relevant_reports(reports: DataFrame, speed_limit: int = SPEED_LIMIT, zone: tuple[int, int] = ZONE,
                     columns: list[str] = _NEEDED, outputs: Collection[str] = tuple(OUTPUT_FILES)) -> DataFrame:
    """The columns and rows that some of the ``outputs`` needs."""
    lo, hi = zone
    needed = {"speedfines": F.col("speed") > speed_limit, "avgspeedfines": F.col("seg").between(lo, hi),
              "accidents": F.col("speed") == 0}
    return reports.select(*columns).where(reduce(or_, (needed[name] for name in outputs)))


def enforcement_results(shared: DataFrame, order_by: OrderBy, speed_limit: int, zone: tuple[int, int],
                        avg_limit: int, window: int, split_rows: int, max_broadcast_rows: int,
                        zone_state: DataFrame | None, stop_state: DataFrame | None) -> dict[str, Callable[[], DataFrame]]:
    """What builds each of the three outputs from the relevant reports."""
    options = {"split_rows": split_rows, "max_broadcast_rows": max_broadcast_rows}
    return {
        "speedfines": lambda: speed_fines(shared, speed_limit),
        "avgspeedfines": lambda: avg_speed_fines(shared, zone, avg_limit, order_by, zone_state, **options),
        "accidents": lambda: accidents(shared, window, order_by, stop_state, **options),
    }


def states_after(shared: DataFrame, order_by: OrderBy, zone: tuple[int, int], window: int,
                 zone_state: DataFrame | None, stop_state: DataFrame | None) -> dict[str, DataFrame]:
    """The per-vehicle state after these reports, from which a later run resumes."""
    return {
        "zone_state": zone_state_snapshot(shared, zone, zone_state, order_by),
        "stop_state": stop_state_snapshot(shared, max(window - 1, 0), stop_state, order_by),
    }


def _write_outputs(shared: DataFrame, out_dir: str, order_by: OrderBy, speed_limit: int, zone: tuple[int, int],
                   avg_limit: int, window: int, split_rows: int, max_broadcast_rows: int,
                   zone_state: DataFrame | None = None, stop_state: DataFrame | None = None,
                   state_out: str | None = None) -> DataFrame:
    """Compute and write the three outputs from the persisted rows.

    Returns one (output, rows) row per output; with ``state_out`` also
    writes the per-vehicle state after these rows.
    """
    results = enforcement_results(shared, order_by, speed_limit, zone, avg_limit, window, split_rows,
                                  max_broadcast_rows, zone_state, stop_state)
    counts = [(name, write_csv_counted(build(), output_path(out_dir, name))) for name, build in results.items()]
    if state_out is not None:
        for name, state in states_after(shared, order_by, zone, window, zone_state, stop_state).items():
            state.write.mode("errorifexists").parquet(posixpath.join(state_out, name))
    return shared.sparkSession.createDataFrame(counts, JOB_RESULT_DDL)


def read_saved_state(spark: SparkSession, state_in: str | None) -> tuple[DataFrame | None, DataFrame | None]:
    """The zone and stop state written by an earlier run into ``state_in``."""
    if state_in is None:
        return None, None
    return (
        read_table(spark, posixpath.join(state_in, "zone_state")),
        read_table(spark, posixpath.join(state_in, "stop_state")),
    )


def run_all_outputs(reports: DataFrame, out_dir: str, speed_limit: int = SPEED_LIMIT,
                    zone: tuple[int, int] = ZONE, avg_limit: int = AVG_SPEED_LIMIT,
                    window: int = WINDOW_SIZE, split_rows: int = DEFAULT_SPLIT_ROWS,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    zone_state: DataFrame | None = None, stop_state: DataFrame | None = None,
                    state_out: str | None = None) -> DataFrame:
    """Write the three outputs into ``out_dir``; return (output, rows) per output.

    ``reports`` has the report columns with ``seq`` as arrival order.
    Earlier outputs there are replaced.  A failure while reading or
    validating the input propagates before any output is written.  With
    ``zone_state`` / ``stop_state`` (saved by an earlier run over earlier
    reports) the fines continue from that state; with ``state_out`` the
    state after these reports is written there (a new folder) for the next
    run.
    """
    shared = relevant_reports(reports, speed_limit, zone).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shared.count()  # one read of the input; fails here on invalid input
        return _write_outputs(shared, out_dir, "seq", speed_limit, zone, avg_limit, window,
                              split_rows, max_broadcast_rows, zone_state, stop_state, state_out)
    finally:
        shared.unpersist()


def run_parquet_job(spark: SparkSession, reports_path: str, out_dir: str, state_in: str | None = None,
                    state_out: str | None = None, **options) -> DataFrame:
    """The job over the typed report table at ``reports_path``.

    ``state_in`` is the ``state_out`` folder of the run before, if any.
    """
    zone_state, stop_state = read_saved_state(spark, state_in)
    return run_all_outputs(read_reports(spark, reports_path), out_dir, zone_state=zone_state,
                           stop_state=stop_state, state_out=state_out, **options)


def ordered_line_reports(lines: DataFrame, strict: bool, speed_limit: int, zone: tuple[int, int],
                         max_broadcast_rows: int, outputs: Collection[str] = tuple(OUTPUT_FILES)) -> DataFrame:
    """Relevant reports of raw lines placed by file split, in ``SPLIT_ORDER``.

    ``lines`` has the columns of ``scan_lines_by_split``.  The text is read
    once, here, and this fails on invalid input if ``strict``.
    """
    reports = ingest_report_lines(lines, strict=strict).withColumn("seq", F.lit(None).cast("long"))
    placed = ["file_name", "split_start", "split_row"]
    ensure_checkpoint_dir(lines.sparkSession)
    # Stored, because rows read again after a lost executor could come in
    # other file splits.
    shared = relevant_reports(reports, speed_limit, zone, _NEEDED + placed, outputs).checkpoint()
    splits = shared.select("file_name", "split_start").distinct()
    ranked = with_sum_before(splits, ["file_name", "split_start"], F.lit(1).cast("long"), "_split_rank")
    ranks, _ = small_table(ranked, max_broadcast_rows)
    return shared.join(ranks, ["file_name", "split_start"])


def run_lines_job(spark: SparkSession, input_folder: str, out_dir: str, strict: bool = False,
                  speed_limit: int = SPEED_LIMIT, zone: tuple[int, int] = ZONE,
                  avg_limit: int = AVG_SPEED_LIMIT, window: int = WINDOW_SIZE,
                  split_rows: int = DEFAULT_SPLIT_ROWS,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  state_in: str | None = None, state_out: str | None = None) -> DataFrame:
    """The job over a folder of raw report files, reading the text once.

    Lines are validated and typed; arrival order is file name, then place
    in the file.  The needed rows are stored with their file split and
    row within the split; file splits are then ranked (a small table, one
    row per split that holds a needed row), and (split rank, row in split)
    orders each vehicle's reports.  No line numbers are needed, so the text
    is read once.  With ``strict`` one invalid line fails the run before
    any output is written; otherwise invalid lines are skipped.
    ``state_in`` / ``state_out`` continue from and save per-vehicle state
    as in ``run_parquet_job``.
    """
    zone_state, stop_state = read_saved_state(spark, state_in)
    ordered = ordered_line_reports(scan_lines_by_split(spark, input_folder), strict, speed_limit, zone, max_broadcast_rows)
    return _write_outputs(ordered, out_dir, SPLIT_ORDER, speed_limit, zone, avg_limit, window, split_rows,
                          max_broadcast_rows, zone_state, stop_state, state_out)
