"""The speed radar on a stream, which needs no state.

Fines go through Spark's file sink, which commits each micro-batch exactly
once.  ``roadwatch.streaming.batches`` has the rules that remember vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.radar import SPEED_LIMIT, speed_fines


def start_radar(reports: DataFrame, path: str, checkpoint: str, limit: int = SPEED_LIMIT,
                available_now: bool = True) -> StreamingQuery:
    """Append the speed fines of a report stream to ``path`` as headerless CSV.

    Reports may come in any order.
    """
    writer = speed_fines(reports, limit).writeStream.format("csv").option("checkpointLocation", checkpoint)
    writer = writer.option("header", "false").option("lineSep", "\n")
    return (writer.trigger(availableNow=True) if available_now else writer).start(path)
