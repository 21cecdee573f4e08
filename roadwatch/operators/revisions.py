"""Fines that change when late reports are put in their place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.zones import AVG_SPEED_LIMIT, ZONE, zone_averages

_FINE = ["time1", "time2", "xway", "dir", "avg_speed"]


def fine_revisions(reports: DataFrame, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT) -> DataFrame:
    """Average-speed fines in order of arrival (old) against order of report time (new).

    One row for each report that raises different fines in the two: ``seq``,
    ``vid``, ``change`` (``added``, ``removed`` or ``changed``) and the fields of
    both fines, null where there is none.  ``seq`` must be unique.  Speed fines
    do not depend on the order.
    """
    def fines(order_by: str, version: str) -> DataFrame:
        found = zone_averages(reports, zone, order_by).where(F.col("avg_speed") > limit)
        return found.select("seq", "vid", F.struct(*_FINE).alias(version))

    both = fines("seq", "old").join(fines("time", "new"), ["seq", "vid"], "full").where("NOT old <=> new")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    fields = [F.col(f"{version}.{name}").alias(f"{version}_{name}") for version in ("old", "new") for name in _FINE]
    return both.select("seq", "vid", change.alias("change"), *fields)
