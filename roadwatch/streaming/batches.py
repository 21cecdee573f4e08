"""Enforcement on a stream: one run of the batch plans per micro-batch.

Every micro-batch takes all files that wait, orders their reports by feed
order whatever their modification times, and continues from the per-vehicle
state that earlier micro-batches saved.  The batch operators split large
vehicles over many tasks, so a micro-batch may be of any size, also when most
of it belongs to one vehicle.

A micro-batch saves the state of its own vehicles only; now and then one
merges the state of the whole fleet.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.blocks import DEFAULT_BROADCAST_ROWS, DEFAULT_SPLIT_ROWS
from roadwatch.operators.radar import SPEED_LIMIT
from roadwatch.operators.stops import WINDOW_SIZE
from roadwatch.operators.zones import AVG_SPEED_LIMIT, ZONE
from roadwatch.plans.export import output_path
from roadwatch.plans.jobs import SPLIT_ORDER, enforcement_results, ordered_line_reports, relevant_reports, states_after
from roadwatch.schemas import OUTPUT_FILES
from roadwatch.session import hadoop_path
from roadwatch.sources.lines import ingest_report_lines, number_lines, reject_skipped_files, relative_path
from roadwatch.sources.reports import MAX_FILE_AGE
from roadwatch.streaming.store import batch_folders, store_batch

# Every so many micro-batches one saves the state of all vehicles.
MERGE_EVERY = 20
# The state that an output continues from.
_STATE_OF = {"avgspeedfines": "zone_state", "accidents": "stop_state"}
_FOLDER = "feed_folder"


def start_batches(stream: DataFrame, process, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``process(rows, batch)`` on every micro-batch of a stream."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def raw_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of raw report files landing in ``folder``, read in parallel splits.

    Columns: file_name (relative to ``folder``), split_start and line.  Files
    whose names Spark leaves out stop a job on this stream with an error.
    """
    reject_skipped_files(spark, folder, arriving=True)
    raw = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE).option(
        "lineSep", "\n").text(folder)
    return raw.select(relative_path(F.col("_metadata.file_path"), folder).alias("file_name"),
                      F.col("_metadata.file_block_start").alias("split_start"),
                      F.col("value").alias("line", metadata={_FOLDER: folder}))


def _lines_of_batch(rows: DataFrame, stream: DataFrame) -> DataFrame:
    """A micro-batch of ``raw_line_stream`` with the columns of ``scan_lines_by_split``."""
    reject_skipped_files(rows.sparkSession, stream.schema["line"].metadata[_FOLDER], arriving=True)
    return rows.withColumn("split_row", F.monotonically_increasing_id())


def start_line_ingest(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                      strict: bool = False) -> StreamingQuery:
    """Add the typed reports of a ``raw_line_stream`` to ``folder``.

    Read them with ``read_batches``: file_name, line_no and the report's
    fields.  With ``strict`` an invalid line stops the stream.
    """
    def process(rows: DataFrame, batch: int) -> None:
        numbered = number_lines(_lines_of_batch(rows, lines))
        store_batch(ingest_report_lines(numbered, strict).drop("seq"), folder, batch)

    return start_batches(lines, process, checkpoint, available_now)


def _first_needed(batch: int) -> int:
    """The last micro-batch up to ``batch`` that saved the state of all vehicles."""
    return batch - batch % MERGE_EVERY


class VehicleStates:
    """A table with one row for each vehicle, ``vid``, that micro-batches change."""

    def __init__(self, folder: str):
        self.folder = folder
        self.stored: list[tuple[int, str]] = []  # what this run stored, with its micro-batch

    def before(self, spark: SparkSession, batch: int) -> DataFrame | None:
        """Every vehicle's row before micro-batch ``batch``; ``None`` before the first."""
        if not batch:
            return None
        folders = batch_folders(spark, self.folder, range(_first_needed(batch - 1), batch))
        saved = spark.read.parquet(*folders)
        number = F.regexp_extract("_metadata.file_path", r".*/batch-(\d+)/", 1).cast("long")
        newest = saved.groupBy("vid").agg(F.max_by(F.struct(*saved.columns), number).alias("newest"))
        return newest.select("newest.*")

    def save(self, changed: DataFrame, batch: int) -> None:
        """Store the rows that micro-batch ``batch`` changed, or now and then all of them."""
        spark = changed.sparkSession
        if batch and _first_needed(batch) == batch:
            changed = changed.unionByName(self.before(spark, batch).join(changed.select("vid"), "vid", "left_anti"))
        if path := store_batch(changed, self.folder, batch):
            self.stored.append((batch, path))
        # A repetition of this micro-batch can still ask for the rows before it.
        for old in [s for s in self.stored if s[0] < _first_needed(max(batch - 1, 0))]:
            self.stored.remove(old)
            path, files = hadoop_path(spark, old[1])
            files.delete(path, True)


def store_value(spark: SparkSession, folder: str, batch: int, value, kind: str) -> None:
    """Store one value of a micro-batch for the next one."""
    store_batch(spark.createDataFrame([(value,)], f"value {kind}"), folder, batch)


def value_before(spark: SparkSession, folder: str, batch: int):
    """The value that the micro-batch before ``batch`` stored; ``None`` before the first."""
    return spark.read.parquet(*batch_folders(spark, folder, [batch - 1])).first()[0] if batch else None


def start_enforcement_job(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                          strict: bool = False, speed_limit: int = SPEED_LIMIT, zone: tuple[int, int] = ZONE,
                          avg_limit: int = AVG_SPEED_LIMIT, window: int = WINDOW_SIZE,
                          split_rows: int = DEFAULT_SPLIT_ROWS, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                          outputs: Collection[str] = tuple(OUTPUT_FILES)) -> StreamingQuery:
    """Append speed fines, average-speed fines and accidents to ``out_dir``.

    ``stream`` comes from ``report_stream`` (ordered by ``seq``) or from
    ``raw_line_stream`` (ordered by file name, then line).  Reports that sort
    before those of an earlier micro-batch stop the job with an error.  With
    ``strict`` an invalid raw line does too; otherwise such lines are skipped.
    ``outputs`` names the results to write, all three by default; a checkpoint
    belongs to one choice of them.
    """
    from_lines = "line" in stream.columns
    place, order_by = ("file_name", SPLIT_ORDER) if from_lines else ("seq", "seq")
    state_dir = posixpath.join(checkpoint_dir, "vehicles")
    places = posixpath.join(state_dir, "last_place")
    states = {name: VehicleStates(posixpath.join(state_dir, name)) for name in (_STATE_OF.get(o) for o in outputs) if name}

    def process(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        if from_lines:
            shared = ordered_line_reports(_lines_of_batch(rows, stream), strict, speed_limit, zone, max_broadcast_rows, outputs)
        else:
            shared = relevant_reports(rows, speed_limit, zone, outputs=outputs)
        shared = shared.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first, last = shared.agg(F.min(place), F.max(place)).first()
            previous, known = value_before(spark, places, batch), {}
            if batch:
                seen = shared.select("vid").distinct()
                known = {name: state.before(spark, batch).join(seen, "vid", "left_semi") for name, state in states.items()}
            if None not in (first, previous) and first <= previous:
                raise ValueError(f"reports at {place} {first} came after those at {previous}: deliver files in feed order")
            results = enforcement_results(shared, order_by, speed_limit, zone, avg_limit, window, split_rows,
                                          max_broadcast_rows, known.get("zone_state"), known.get("stop_state"))
            for name in outputs:
                store_batch(results[name](), output_path(out_dir, name), batch, "csv")
            after = states_after(shared, order_by, zone, window, known.get("zone_state"), known.get("stop_state"))
            for name, state in states.items():
                state.save(after[name], batch)
            store_value(spark, places, batch, previous if last is None else last, shared.schema[place].dataType.simpleString())
        finally:
            shared.unpersist()

    return start_batches(stream, process, posixpath.join(checkpoint_dir, "stream"), available_now)
