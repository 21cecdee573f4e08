"""Speed quantiles per road segment from stored hourly summaries.

A summary is a KLL sketch: a few hundred speeds that stand for all reports of a
segment in an hour.  Summaries merge, so later reports only add new ones, and
days are formed without reading any report again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR, DAY = 3600, 86400
# Sketches of this size are wrong by less than one percent of the reports.
SKETCH_SIZE = 400
QUANTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}


def _start(time: str, length: int):
    return F.col(time) - F.pmod(time, F.lit(length))


def add_speed_summaries(reports: DataFrame, folder: str) -> None:
    """Store summaries of new reports beside the earlier ones in ``folder``."""
    hourly = reports.groupBy("xway", "dir", "seg", _start("time", HOUR).alias("hour")).agg(
        F.kll_sketch_agg_bigint(F.col("speed").cast("long"), F.lit(SKETCH_SIZE)).alias("speeds"))
    hourly.write.mode("append").parquet(folder)


def segment_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """The speeds that 15, 50 and 85 percent of the reports don't exceed.

    Columns: xway, dir, seg, period (``hour`` or ``day``), start, reports (exact),
    p15, p50 and p85.  A period has a row if it has reports.
    """
    stored = spark.read.parquet(folder)
    periods = F.array(*[F.struct(F.lit(name).alias("period"), _start("hour", length).alias("start"))
                        for name, length in (("hour", HOUR), ("day", DAY))])
    merged = stored.select("xway", "dir", "seg", F.inline(periods), "speeds").groupBy("xway", "dir", "seg", "period", "start").agg(
        F.kll_merge_agg_bigint("speeds", F.lit(SKETCH_SIZE)).alias("speeds"))
    at = lambda share: F.kll_sketch_get_quantile_bigint("speeds", F.lit(share).cast("double")).cast("int")
    return merged.select("xway", "dir", "seg", "period", "start", F.kll_sketch_get_n_bigint("speeds").alias("reports"),
                         *[at(share).alias(name) for name, share in QUANTILES.items()])
