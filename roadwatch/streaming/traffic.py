"""Live traffic picture from the report stream: vehicles and mean speed per
road segment and five minutes of report time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.congestion import cell_traffic, traffic_sums
from roadwatch.streaming.batches import start_batches
from roadwatch.streaming.store import read_batches, store_batch

SUMS_DDL = "xway INT, dir INT, seg INT, start BIGINT, vid INT, reports BIGINT, speed_sum BIGINT"


def start_segment_traffic(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add the stream's reports to the traffic sums in ``folder``.

    Every micro-batch stores its own sums per segment, span and vehicle.  A
    report counts in the span of its own time, however late it arrives.
    """
    def process(rows: DataFrame, batch: int) -> None:
        store_batch(traffic_sums(rows), folder, batch)

    return start_batches(stream, process, checkpoint, available_now)


def segment_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic picture after all micro-batches stored in ``folder``.

    Columns: xway, dir, seg, start (of the five minutes, in seconds),
    vehicles, reports and avg_speed (truncated to an integer).
    """
    sums = read_batches(spark, folder, SUMS_DDL).groupBy("xway", "dir", "seg", "start", "vid")
    return cell_traffic(sums.agg(F.sum("reports").alias("reports"), F.sum("speed_sum").alias("speed_sum")))
