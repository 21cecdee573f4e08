"""Which order a vehicle's reports are processed in.

``"seq"`` is arrival order, the order the feed delivered the reports; it is
the default everywhere.  ``"time"`` orders a vehicle's reports by their own
clock, ties broken by arrival, for feeds with late reports.  A pair of
column names ``(major, minor)`` gives arrival order as two BIGINT columns,
e.g. (rank of the file split, row within the split) for raw files read in
one pass; hot vehicles are then split into ranges of ``major``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import ensure_checkpoint_dir

ORDERS = ("seq", "time")

# "seq", "time", or a (major, minor) pair of BIGINT column names.
OrderBy = str | tuple[str, str]


def order_columns(order_by: OrderBy) -> tuple[Column, Column]:
    """The primary and tie-break order values, both BIGINT."""
    if isinstance(order_by, (tuple, list)):
        major, minor = order_by
        return F.col(major).cast("long"), F.col(minor).cast("long")
    if order_by == "seq":
        return F.col("seq").cast("long"), F.col("seq").cast("long")
    if order_by == "time":
        return F.col("time").cast("long"), F.col("seq").cast("long")
    raise ValueError(f"order_by must be one of {ORDERS}, not {order_by!r}")


def with_sum_before(rows: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows earlier in ``order``, which is unique.

    Rows are sorted into ranges and stored; each range is summed by a task
    of its own and continues from the totals of the ranges before it, so no
    task orders the whole table.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.withColumn("_amount", amount).repartitionByRange(*order)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    before = (Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum("_amount").alias("_total"))
    totals = totals.select("_range", F.coalesce(
        F.sum("_total").over(Window.orderBy("_range").rowsBetween(*before)), F.lit(0)).alias("_ranges_before"))
    inside = F.coalesce(F.sum("_amount").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(*before)), F.lit(0))
    summed = ranged.withColumn("_inside", inside).join(totals, "_range").withColumn(name, F.col("_inside") + F.col("_ranges_before"))
    return summed.drop("_amount", "_range", "_inside", "_ranges_before")
