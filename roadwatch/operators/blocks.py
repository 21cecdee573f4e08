"""Per-vehicle ordered processing that stays balanced when one vehicle is huge.

Running summaries and sliding windows are computed per vehicle in arrival
order, so a plain ``Window.partitionBy("vid")`` sends every report of a
vehicle to one task.  Real feeds have a shared default transponder id that
carries a large share of all reports; that single key would serialise the
whole job.

The operators therefore split such *hot* vehicles into ordered blocks:

1. ``hot_vehicles`` counts reports per vehicle with a partial (map-side)
   aggregate and keeps vehicles with more than ``split_rows`` reports.  At
   most ``rows / split_rows`` vehicles qualify.  The table is broadcast
   only after its size is checked (``small_table``); beyond
   ``max_broadcast_rows`` it is joined with a shuffle and AQE's skew-join
   splitting.
2. ``with_blocks`` gives every report of a hot vehicle a block number, a
   contiguous range of its order key with about half of ``split_rows``
   reports, however unevenly they are spread; other vehicles keep block 0.  Windows then partition by
   ``(vid, block)``, which spreads a hot vehicle over many tasks.
3. Each operator adds, to every block, a small *carry* (the folded summary
   of all earlier blocks) or *halo* (the last few rows before the block),
   computed from per-block partial aggregates.  Results are exact; no row
   is dropped or sampled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.session import ensure_checkpoint_dir

# A vehicle with more reports than this is processed as several blocks.
DEFAULT_SPLIT_ROWS = 2_000_000
# Small lookup tables with at most this many rows are broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Blocks per ``split_rows`` reports of a hot vehicle.  Their bounds come from
# a sample, so blocks aim at half the size that they may have.
BLOCKS_PER_SPLIT = 2
# Lookup tables up to this size are fetched to the driver as local relations.
LOCAL_ROWS = 100_000


def small_table(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Materialise a derived lookup table; broadcast it only if it is small.

    Up to ``LOCAL_ROWS`` rows the table is fetched and becomes a local
    relation that is broadcast, the cheapest form for the usual handful of
    rows.  A larger table is persisted while it is written to the session's
    checkpoint folder (cutting its lineage, safe from lost executors) and
    counted; it is broadcast from there when it has at most ``max_rows``
    rows, and otherwise joined with a shuffle.  Returns the table and its
    row count.
    """
    local_cap = min(max_rows, LOCAL_ROWS)
    head = df.limit(local_cap + 1).collect()
    if len(head) <= local_cap:
        local = df.sparkSession.createDataFrame(head, df.schema)
        return F.broadcast(local), len(head)
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        saved = cached.checkpoint(eager=True)
        n = saved.count()
    finally:
        cached.unpersist()
    return (F.broadcast(saved) if n <= max_rows else saved), n


def hot_vehicles(rows: DataFrame, order_col: str, split_rows: int = DEFAULT_SPLIT_ROWS,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame | None:
    """Vehicles with more than ``split_rows`` rows, and how many blocks each needs.

    Columns: ``vid`` and ``_blocks``.  ``None`` when no vehicle is that
    large, so the plan needs no split at all.
    """
    if split_rows < 1:
        raise ValueError("split_rows must be positive")
    counts = rows.groupBy("vid").agg(F.count(order_col).alias("_n")).where(F.col("_n") > F.lit(split_rows))
    blocks = F.ceil(F.col("_n") * F.lit(BLOCKS_PER_SPLIT) / F.lit(split_rows)).cast("long")
    table, n = small_table(counts.select("vid", blocks.alias("_blocks")), max_broadcast_rows)
    return table if n else None


def with_blocks(rows: DataFrame, hot: DataFrame | None, order_col: str) -> DataFrame:
    """Add ``_hot`` (vehicle is split) and ``_blk`` (block number, 0 if not split).

    Reports of hot vehicles are range-partitioned by vehicle and order value,
    which cuts them at quantiles: a few outlying values do not change the
    size of the blocks.  Reports with the same order value share a block.
    The partitions are stored, so that their bounds are drawn only once.
    """
    if hot is None:
        return rows.withColumn("_hot", F.lit(False)).withColumn("_blk", F.lit(0).cast("long"))
    ensure_checkpoint_dir(rows.sparkSession)
    marked = mark_hot(rows, hot)
    n_blocks = hot.agg(F.sum("_blocks")).first()[0]
    split = (
        marked.where("_hot").repartitionByRange(n_blocks, "vid", order_col)
        .withColumn("_blk", F.spark_partition_id().cast("long")).checkpoint()
    )
    return marked.where("NOT _hot").withColumn("_blk", F.lit(0).cast("long")).unionByName(split)


def mark_hot(rows: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Add ``_hot`` to rows keyed by vid (used for saved state rows)."""
    if hot is None:
        return rows.withColumn("_hot", F.lit(False))
    flags = hot.select("vid", F.lit(True).alias("_hot_flag"))
    return (
        rows.join(flags, "vid", "left")
        .withColumn("_hot", F.coalesce(F.col("_hot_flag"), F.lit(False)))
        .drop("_hot_flag")
    )


def null_of(type_name: str) -> Column:
    return F.lit(None).cast(type_name)
