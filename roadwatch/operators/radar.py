"""Speed radar: one fine for every report faster than the limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schemas import SPEED_FINE_COLUMNS

SPEED_LIMIT = 90


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Reports with ``speed > limit`` (strict), as fines.

    Columns: time, vid, xway, seg, dir, speed, copied from the report.
    Stateless, so it runs unchanged on a streaming DataFrame; the filter is
    pushed into the Parquet scan and no shuffle is needed.
    """
    return reports.where(F.col("speed") > F.lit(limit)).select(*SPEED_FINE_COLUMNS)
