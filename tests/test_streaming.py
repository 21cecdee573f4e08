"""Streams give the batch results, across micro-batch cuts, restarts and cut-off attempts."""

import os
import random
import shutil
import time

import pytest
from pyspark.sql import functions as F

from roadwatch import accidents, avg_speed_fines, ingest_report_lines, scan_report_lines, speed_fines
from roadwatch.plans.export import read_output
from roadwatch.schemas import SPEED_FINE_DDL, TYPED_LINE_DDL
from roadwatch.sources.reports import read_reports, report_stream
from roadwatch.streaming import batches, store
from roadwatch.streaming.batches import raw_line_stream, start_enforcement_job, start_line_ingest
from roadwatch.streaming.radar import start_radar
from roadwatch.streaming.store import read_batches
from tests.helpers import bag, reports_df

RULES = {"speedfines": speed_fines, "avgspeedfines": avg_speed_fines, "accidents": accidents}


def _deliver(sources, watched, names, start):
    for i, (src, name) in enumerate(zip(sources, names)):
        target = os.path.join(watched, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copyfile(src, target)
        os.utime(target, (start + i, start + i))


def _cut_files(reports, folder, bounds):
    """One Parquet file for each range of seq between two bounds."""
    parts = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = os.path.join(folder, f"{i:03d}")
        reports.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.parquet(part)
        parts += [os.path.join(part, f) for f in sorted(os.listdir(part)) if f.endswith(".parquet")]
    return parts


def _folders(scratch, *names):
    found = [os.path.join(scratch, name) for name in names]
    os.makedirs(found[0])
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_batch_cuts_and_restart(spark, data_dir, scratch, seed, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 3)
    rng = random.Random(seed)
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    seqs = sorted(r.seq for r in reports.select("seq").collect())
    cuts = sorted(rng.sample(seqs[1:], rng.randint(2, 6)))
    parts = _cut_files(reports, os.path.join(scratch, "parts"), [seqs[0], *cuts, seqs[-1] + 1])
    watched, out, single, ckpt = _folders(scratch, "watched", "out", "single", "ckpt")
    stop_after = rng.randint(1, len(parts) - 1)
    start = time.time()
    for lo, hi in ((0, stop_after), (stop_after, len(parts))):
        _deliver(parts[lo:hi], watched, [f"{i:04d}.parquet" for i in range(lo, hi)], start + lo)
        stream = report_stream(spark, watched, rng.choice([1, 2]))
        jobs = [start_enforcement_job(stream, out, ckpt), start_radar(stream, single, ckpt + "-radar")]
        jobs += [start_enforcement_job(stream, single + name, f"{ckpt}-{name}", split_rows=500, outputs=[name])
                 for name in ("avgspeedfines", "accidents")]
        for job in jobs:
            assert job.awaitTermination(600)
    want = {name: bag(rule(reports)) for name, rule in RULES.items()}
    assert {name: bag(read_output(spark, out, name)) for name in RULES} == want
    assert bag(spark.read.schema(SPEED_FINE_DDL).csv(single)) == want["speedfines"]
    for name in ("avgspeedfines", "accidents"):
        assert bag(read_output(spark, single + name, name)) == want[name]


def test_window_size_and_limits_on_a_stream(spark, data_dir, scratch):
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    watched, out, ckpt = _folders(scratch, "watched", "out", "ckpt")
    parts = _cut_files(reports, os.path.join(scratch, "parts"), [0, 3000, 2**60])
    _deliver(parts, watched, ["0.parquet", "1.parquet"], time.time())
    job = start_enforcement_job(report_stream(spark, watched, 1), out, ckpt, window=3, zone=(10, 89), avg_limit=55)
    assert job.awaitTermination(600)
    assert bag(read_output(spark, out, "accidents")) == bag(accidents(reports, size=3))
    assert bag(read_output(spark, out, "avgspeedfines")) == bag(avg_speed_fines(reports, (10, 89), 55))


def test_a_backlog_of_one_vehicle_runs_in_several_tasks(spark, scratch):
    """Of the micro-batch's reports, made up for the test, nearly all have id 0."""
    rows = [(t, 0 if t % 50 else t, 0 if t % 7 else 95, 0, 1, 0, 52 + t % 5, t // 40) for t in range(6000)]
    reports = reports_df(spark, rows)
    watched, out, ckpt = _folders(scratch, "watched", "out", "ckpt")
    reports.coalesce(1).write.mode("append").parquet(watched)
    blocks = []
    plain = store.store_batch

    def spy(result, folder, batch, fmt="parquet"):
        if folder.endswith((".csv")):
            blocks.append(result.withColumn("task", F.spark_partition_id()).where("vid = 0").select("task").distinct().count())
        return plain(result, folder, batch, fmt)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    batches.store_batch = spy
    try:
        job = start_enforcement_job(report_stream(spark, watched), out, ckpt, split_rows=200, avg_limit=1,
                                    outputs=["avgspeedfines", "accidents"])
        assert job.awaitTermination(600)
    finally:
        batches.store_batch = plain
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(blocks) == 2 and min(blocks) > 1
    assert bag(read_output(spark, out, "avgspeedfines")) == bag(avg_speed_fines(reports, limit=1))
    assert bag(read_output(spark, out, "accidents")) == bag(accidents(reports))


class Stopped(Exception):
    """Stands for a process that ends at this point."""


@pytest.mark.parametrize("moment", ["before", "during", "after"])
def test_a_stream_restarts_after_a_stop_at_any_moment(spark, data_dir, scratch, monkeypatch, moment):
    """Stop the job at each write of its second micro-batch in turn, and once of its first."""
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    watched, out, ckpt = _folders(scratch, "watched", "out", "ckpt")
    parts = _cut_files(reports, os.path.join(scratch, "parts"), [0, 3000, 2**60])
    _deliver(parts, watched, ["0.parquet", "1.parquet"], time.time())
    mark, plain = store._mark_valid, store.store_batch
    stopped = set()

    def stop_once(folder, batch):
        if (folder, batch) not in stopped and (batch or not stopped):
            stopped.add((folder, batch))
            raise Stopped

    def storing(rows, folder, batch, fmt="parquet"):
        if moment == "before":
            stop_once(folder, batch)
        found = plain(rows, folder, batch, fmt)
        if moment == "after":
            stop_once(folder, batch)
        return found

    def marking(spark, target, attempt):
        if moment == "during":
            folder, name = os.path.split(target)
            stop_once(folder, int(name.removeprefix("batch-")))
        mark(spark, target, attempt)

    monkeypatch.setattr(batches, "store_batch", storing)
    monkeypatch.setattr(store, "_mark_valid", marking)
    for _ in range(8):
        job = start_enforcement_job(report_stream(spark, watched, 1), out, ckpt)
        try:
            job.awaitTermination(600)
            break
        except Exception as error:
            assert "Stopped" in str(error)
    assert len(stopped) == 7
    assert {name: bag(read_output(spark, out, name)) for name in RULES} == {n: bag(r(reports)) for n, r in RULES.items()}


def _write_files(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"".join(line.encode() + b"\n" for line in lines))


def test_line_stream_ingest_equals_batch(spark, scratch):
    # Feed files made up for the test, with malformed and out-of-range lines.
    files = {
        "feeds/f-000.csv": ["0,1,95,0,1,0,7,100", "bad", "30,1,0,0,1,0,7,100\r", "", "31,2,1,0,1,0,7,100\r\r"],
        "feeds/f-001.csv": ["60,1,0,0,1,0,7,100,extra", "90,1,0,0,1,0,7,100"],
        "feeds/f-002.csv": ["120,1,0,0,1,0,7,100", "0,2,2147483648,0,1,0,7,1"],
    }
    watched, out, ckpt = _folders(scratch, "watched", "out", "ckpt")
    for names in (["feeds/f-000.csv"], ["feeds/f-001.csv", "feeds/f-002.csv"]):
        _write_files(watched, {name: files[name] for name in names})
        assert start_line_ingest(raw_line_stream(spark, watched), out, ckpt).awaitTermination(600)
    got = read_batches(spark, out, TYPED_LINE_DDL)
    want = ingest_report_lines(scan_report_lines(spark, watched)).drop("seq")
    assert bag(got.select(*want.columns)) == bag(want)
    assert got.count() == 5

    job = start_enforcement_job(raw_line_stream(spark, watched), out + "2", ckpt + "2")
    assert job.awaitTermination(600)
    assert bag(read_output(spark, out + "2", "accidents")) == bag([(30, 120, 1, 0, 7, 0, 100)])
    assert bag(read_output(spark, out + "2", "speedfines")) == bag([(0, 1, 0, 7, 0, 95)])
    with pytest.raises(Exception, match="invalid report line"):
        start_line_ingest(raw_line_stream(spark, watched), out + "3", ckpt + "3", strict=True).awaitTermination(600)


@pytest.mark.parametrize("name", [".b.csv", "_late/c.csv", ".old/d.csv"])
def test_files_that_spark_leaves_out_stop_a_stream(spark, scratch, name):
    watched, out, ckpt = _folders(scratch, "watched", "out", "ckpt")
    _write_files(watched, {"a.csv": ["0,1,95,0,1,0,7,100"], ".coming.csv.tmp": ["unfinished"]})
    lines = raw_line_stream(spark, watched)
    # It arrives after the stream was set up.
    _write_files(watched, {name: ["0,2,95,0,1,0,7,100"]})
    for job in (lambda: start_enforcement_job(lines, out, ckpt), lambda: start_line_ingest(lines, out + "2", ckpt + "2")):
        with pytest.raises(Exception, match=name.split("/")[-1]):
            job().awaitTermination(600)


def _stopped_vehicle(folder, name, times, stamp):
    """A made-up feed file with one vehicle's stopped reports."""
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.writelines(f"{t},5,0,1,1,0,7,{t // 100}\n" for t in times)
    os.utime(path, (stamp, stamp))


def test_old_files_are_read_and_misplaced_ones_fail(spark, scratch):
    watched, out, ckpt = _folders(scratch, "watched", "out", "ckpt")
    now = time.time()

    def run():
        assert start_enforcement_job(raw_line_stream(spark, watched), out, ckpt, outputs=["accidents"]).awaitTermination(600)

    _stopped_vehicle(watched, "b.csv", [1, 2, 3], now)
    run()
    # Three weeks older than the newest file, but next in feed order.
    _stopped_vehicle(watched, "c.csv", [4, 5], now - 21 * 86400)
    run()
    assert read_output(spark, out, "accidents").count() == 2
    _stopped_vehicle(watched, "a.csv", [0], now + 1)
    with pytest.raises(Exception, match="feed order"):
        run()
