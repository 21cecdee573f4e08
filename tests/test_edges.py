"""Empty inputs, nulls, extreme values and saved state for absent vehicles."""

import pytest
from pyspark.sql import functions as F

from roadwatch import (
    accidents,
    avg_speed_fines,
    resume_accidents,
    resume_avg_speed_fines,
    running_zone_stats,
    speed_fines,
    stop_state_snapshot,
    stop_windows,
    zone_averages,
    zone_state_snapshot,
)
from roadwatch.schemas import STOP_STATE_DDL, ZONE_STATE_DDL
from tests.helpers import bag, reports_df


def test_empty_input_gives_empty_outputs(spark):
    empty = reports_df(spark, [])
    for build in (speed_fines, avg_speed_fines, accidents, running_zone_stats, zone_averages,
                  stop_windows, zone_state_snapshot, stop_state_snapshot):
        assert build(empty).count() == 0


def test_null_lane_and_negative_speed(spark):
    rows = [(t, 5, s, 1, 1, 0, seg, 100) for t, s, seg in
            [(0, 200, 52), (1, 100, 53), (2, -40, 54), (3, 100, 55), (4, 100, 56)]]
    reports = reports_df(spark, rows).withColumn("lane", F.lit(None).cast("int"))
    # Mean (200 + 100 - 40 + 100 + 100) div 5 = 92; the negative speed counts.
    assert bag(avg_speed_fines(reports)) == bag([(0, 4, 5, 1, 0, 92)])
    assert bag(speed_fines(reports)) == bag([(0, 5, 1, 52, 0, 200), (1, 5, 1, 53, 0, 100),
                                             (3, 5, 1, 55, 0, 100), (4, 5, 1, 56, 0, 100)])


def test_speed_sum_beyond_32_bits(spark):
    big = 2_000_000_000
    rows = [(t, 6, big, 1, 1, 0, 52 + t, 100) for t in range(5)]
    reports = reports_df(spark, rows)
    stats = running_zone_stats(reports).orderBy("seq").collect()
    assert stats[-1].speed_sum == 5 * big and stats[-1].segments == [52, 53, 54, 55, 56]
    assert bag(avg_speed_fines(reports)) == bag([(0, 4, 6, 1, 0, big)])


def test_saved_state_of_absent_vehicles_emits_nothing(spark):
    zone = spark.createDataFrame([(77, 0, 10, 500, 5, 1, 0, [52, 53, 54, 55, 56, 56])], ZONE_STATE_DDL)
    stops = spark.createDataFrame([(78, [1, 2, 3], [9, 9, 9])], STOP_STATE_DDL)
    reports = reports_df(spark, [(0, 1, 50, 1, 1, 0, 10, 100)])
    assert resume_avg_speed_fines(zone, reports).count() == 0
    assert resume_accidents(stops, reports).count() == 0


def test_saved_state_continues(spark):
    zone = spark.createDataFrame([(77, 5, 10, 400, 5, 3, 1, [52, 53, 54, 55, 56])], ZONE_STATE_DDL)
    stops = spark.createDataFrame([(77, [1, 2, 3], [9, 9, 9])], STOP_STATE_DDL)
    reports = reports_df(spark, [(20, 77, 0, 1, 1, 0, 54, 9), (30, 77, 200, 2, 1, 0, 53, 9)])
    # 400/6 = 66 after the stop, 600/7 = 85 after the fast report; xway/dir from the state.
    assert bag(resume_avg_speed_fines(zone, reports)) == bag([(5, 20, 77, 3, 1, 66), (5, 30, 77, 3, 1, 85)])
    assert bag(resume_accidents(stops, reports)) == bag([(1, 20, 77, 1, 54, 0, 9)])
    for split in (1, 2):
        assert bag(resume_avg_speed_fines(zone, reports, split_rows=split)) == \
            bag([(5, 20, 77, 3, 1, 66), (5, 30, 77, 3, 1, 85)])
        assert bag(resume_accidents(stops, reports, split_rows=split)) == bag([(1, 20, 77, 1, 54, 0, 9)])


def test_segment_arrays_narrow_and_wide(spark):
    from pyspark.sql import functions as F

    from roadwatch.functions.segments import segment_words, segments_from_words, word_names

    for lo, hi in ((52, 56), (10, 89), (0, 200)):
        names = word_names(lo, hi)
        segs = [lo, hi, lo, (lo + hi) // 2]
        df = spark.createDataFrame([(s,) for s in segs], "seg INT")
        words = df.select(*[w.alias(n) for w, n in zip(segment_words("seg", lo, hi), names)])
        folded = words.agg(*[F.bit_or(n).alias(n) for n in names])
        got = folded.select(segments_from_words(names, lo, hi).alias("s")).first().s
        assert got == sorted(set(segs))


def test_lookup_tables_of_every_size(spark, monkeypatch):
    import roadwatch.operators.blocks as blocks

    df = spark.range(50).withColumnRenamed("id", "k")
    local, n = blocks.small_table(df, max_rows=1000)
    assert n == 50 and local.count() == 50
    monkeypatch.setattr(blocks, "LOCAL_ROWS", 10)
    saved, n = blocks.small_table(df, max_rows=1000)
    assert n == 50 and sorted(r.k for r in saved.collect()) == list(range(50))
    plan = spark.range(200).join(saved, F.col("id") == F.col("k"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    big, n = blocks.small_table(df, max_rows=20)
    assert n == 50 and big.count() == 50


@pytest.mark.parametrize("outlier", [2**31 - 1, -5])
def test_an_outlying_order_value_does_not_undo_the_split(spark, outlier):
    from roadwatch.operators.blocks import hot_vehicles, with_blocks

    rows = spark.range(20_000).selectExpr("0 AS vid", "id AS seq").union(spark.sql(f"SELECT 0, {outlier}L"))
    blocks = with_blocks(rows, hot_vehicles(rows, "seq", split_rows=1000), "seq").groupBy("_blk").agg(
        F.count("*").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last")).orderBy("_blk").collect()
    assert sum(b.n for b in blocks) == 20_001 and max(b.n for b in blocks) <= 1000
    assert all(a["last"] < b["first"] for a, b in zip(blocks, blocks[1:]))
