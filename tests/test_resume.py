"""Snapshots and resumed runs agree with one run over the whole feed."""

import os

import pytest
from pyspark.sql import functions as F

from roadwatch import (
    resume_accidents,
    resume_avg_speed_fines,
    stop_state_snapshot,
    zone_state_snapshot,
)
from roadwatch.sources.reports import read_reports
from tests.helpers import bag
from tests.model import model


@pytest.mark.parametrize("split_rows", [2_000_000, 40])
def test_snapshot_then_resume_equals_model(spark, data_dir, split_rows):
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    cut = reports.approxQuantile("seq", [0.5], 0.0)[0]
    first, second = reports.where(F.col("seq") < cut), reports.where(F.col("seq") >= cut)

    zstate = zone_state_snapshot(first)
    sstate = stop_state_snapshot(first)
    got_avg = bag(resume_avg_speed_fines(zstate, second, split_rows=split_rows))
    got_acc = bag(resume_accidents(sstate, second, split_rows=split_rows))

    rows = sorted((tuple(r) for r in reports.collect()), key=lambda r: r[0])
    early = [r for r in rows if r[0] < cut]
    late = [r for r in rows if r[0] >= cut]
    model_zone = {
        r.vid: dict(min=r.min_time, max=r.max_time, sum=r.speed_sum, n=r.n_event,
                    xway=r.xway, dir=r.dir, segs=set(r.segments))
        for r in zstate.collect()
    }
    model_stops = {r.vid: list(zip(r.stop_times, r.stop_pos)) for r in sstate.collect()}
    _, want_avg, want_acc = model(late, zone_state=model_zone, stop_state=model_stops)
    assert got_avg == bag(want_avg)
    assert got_acc == bag(want_acc)

    # The resumed run adds exactly what the whole run adds after the cut.
    _, early_avg, early_acc = model(early)
    _, all_avg, all_acc = model(rows)
    assert bag(want_avg) + bag(early_avg) == bag(all_avg)
    assert bag(want_acc) + bag(early_acc) == bag(all_acc)


def test_snapshots_hold_last_state(spark, data_dir):
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    rows = sorted((tuple(r) for r in reports.collect()), key=lambda r: r[0])
    last_stops = {}
    for seq, time, vid, speed, *_rest, pos in rows:
        if speed == 0:
            last_stops.setdefault(vid, []).append((time, pos))
    want = {v: (tuple(t for t, _ in s[-3:]), tuple(p for _, p in s[-3:])) for v, s in last_stops.items()}
    got = {r.vid: (tuple(r.stop_times), tuple(r.stop_pos)) for r in stop_state_snapshot(reports).collect()}
    assert got == want
    zs = {r.vid: r for r in zone_state_snapshot(reports).collect()}
    for r in zs.values():
        assert r.segments == sorted(set(r.segments)) and all(52 <= s <= 56 for s in r.segments)
        assert r.min_time <= r.max_time and r.n_event >= 1
