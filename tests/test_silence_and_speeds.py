"""Silences on a stream against stored reports, and speed quantiles against sorted speeds."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.silence import silent_vehicles
from roadwatch.operators.speeds import add_speed_summaries, segment_speed_quantiles
from roadwatch.sources.reports import read_reports, report_stream
from roadwatch.streaming import batches
from roadwatch.streaming.silence import CHANGE_DDL, reported_silences, start_silence_watch
from roadwatch.streaming.store import read_batches
from tests.helpers import bag, reports_df


def _watch(spark, scratch, deliveries):
    """Deliver each set of reports, then run the watch; the silences known after each."""
    watched, out, ckpt = (os.path.join(scratch, d) for d in ("watched", "out", "ckpt"))
    for reports in deliveries:
        reports.coalesce(1).write.mode("append").parquet(watched)
        assert start_silence_watch(report_stream(spark, watched), out, ckpt).awaitTermination(300)
        yield bag(reported_silences(spark, out))


def test_a_silence_is_reported_corrected_and_withdrawn(spark, scratch):
    # Reports made up for the test: vehicle 1 falls silent, vehicle 2 moves the clock, vehicle 3 takes an exit.
    at = lambda time, vid, lane=1: (time, vid, 50, 7, lane, 0, time // 100, time)
    steps = [
        ([at(0, 1), at(0, 2), at(5, 3, 4)], []),
        ([at(110, 2), at(220, 2)], [(1, 0, 7, 0, 0, 0, None)]),           # the clock alone shows it
        ([at(60, 1)], [(1, 60, 7, 0, 0, 60, None)]),                      # a late report moves it
        ([at(300, 1), at(310, 2)], [(1, 60, 7, 0, 0, 60, 300)]),          # the vehicle is back
        ([at(180, 1, None)], []),                                         # a late report closes the gap
    ]
    seq, deliveries = 0, []
    for rows, _ in steps:
        deliveries.append(reports_df(spark, rows, list(range(seq, seq + len(rows)))))
        seq += len(rows)
    for found, (_, want) in zip(_watch(spark, scratch, deliveries), steps, strict=True):
        assert found == bag(want)
    changes = read_batches(spark, os.path.join(scratch, "out"), CHANGE_DDL)
    assert sorted((r.batch, r.silent_from, r.holds) for r in changes.collect()) == [
        (1, 0, True), (2, 0, False), (2, 60, True), (3, 60, True), (4, 60, False)]


def test_silences_do_not_depend_on_deliveries(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet")).where("vid % 5 < 2")
    parts = [reports.where(F.pmod(F.xxhash64("seq"), F.lit(4)) == part) for part in range(4)]
    *_, found = _watch(spark, scratch, parts)
    want = bag(silent_vehicles(reports))
    assert found == want and want


@pytest.mark.parametrize("n_deliveries", [1, 3])
def test_speed_quantiles_within_two_percent(spark, scratch, n_deliveries):
    rng = random.Random(n_deliveries)
    # Made up for the test: one busy segment, one with few reports, and times before zero.
    rows = [(rng.randint(-4000, 90_000), 1, int(rng.gauss(60, 15)), 1, 1, 0, 5 if i % 200 else 6, 0) for i in range(40_000)]
    folder = os.path.join(scratch, "speeds")
    for part in range(n_deliveries):
        add_speed_summaries(reports_df(spark, rows[part::n_deliveries]), folder)
    speeds = defaultdict(list)
    for time, _, speed, *_, seg, _ in rows:
        for period, length in (("hour", 3600), ("day", 86400)):
            speeds[seg, period, time // length * length].append(speed)
    found = {(r.seg, r.period, r.start): r for r in segment_speed_quantiles(spark, folder).collect()}
    assert found.keys() == speeds.keys()
    for key, row in found.items():
        n = len(speeds[key])
        assert row.reports == n and row.p15 <= row.p50 <= row.p85
        for share, speed in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            assert speed in speeds[key]
            assert sum(s < speed for s in speeds[key]) <= (share + 0.02) * n
            assert sum(s <= speed for s in speeds[key]) >= (share - 0.02) * n
