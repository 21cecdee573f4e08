"""The streaming job equals the batch job, whatever the files' times and sizes."""

import os

import pytest

from roadwatch import accidents, avg_speed_fines, speed_fines
from roadwatch.plans.export import read_output
from roadwatch.plans.jobs import run_lines_job
from roadwatch.sources.reports import read_reports, report_stream
from roadwatch.streaming.batches import raw_line_stream, start_enforcement_job
from roadwatch.streaming.store import batch_path
from tests.helpers import bag

OUTPUTS = ("speedfines", "avgspeedfines", "accidents")


def _outputs(spark, out):
    return {n: bag(read_output(spark, out, n)) for n in OUTPUTS}


def _write_lines(reports, folder, names, stamp):
    """Raw feed files with equal modification times, one after another in arrival order."""
    rows = [",".join(str(v or 0) for v in r[1:]) for r in reports]
    size = -(-len(rows) // len(names))
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.writelines(line + "\n" for line in rows[i * size:(i + 1) * size])
        os.utime(path, (stamp, stamp))


def test_raw_files_in_name_order_across_restarts(spark, data_dir, scratch):
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet")).orderBy("seq").collect()
    source, watched, out, once, ckpt = (os.path.join(scratch, d) for d in ("source", "watched", "out", "once", "ckpt"))
    os.makedirs(source)
    os.makedirs(watched)
    names = [f"f{i}.csv" for i in range(9)]
    _write_lines(reports, source, names, 1_700_000_000)
    # The second delivery is stamped weeks before the first.
    for delivery, stamp in ((names[:4][::-1], 1_700_000_000), (names[4:8][::-1], 1_697_000_000), (names[8:], 1_690_000_000)):
        for name in delivery:
            path = os.path.join(watched, name)
            with open(os.path.join(source, name)) as f, open(path, "w") as g:
                g.write(f.read())
            os.utime(path, (stamp, stamp))
        job = start_enforcement_job(raw_line_stream(spark, watched), out, ckpt, split_rows=500)
        assert job.awaitTermination(600)
    run_lines_job(spark, source, once)
    assert _outputs(spark, out) == _outputs(spark, once)
    assert os.path.isdir(batch_path(os.path.join(ckpt, "vehicles", "zone_state"), 2))

    _write_lines(reports[:500], watched, ["a.csv"], 1_700_000_001)
    with pytest.raises(Exception, match="feed order"):
        start_enforcement_job(raw_line_stream(spark, watched), out, ckpt).awaitTermination(600)


def test_a_repeated_micro_batch_writes_nothing_twice(spark, data_dir, scratch):
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    watched, out, ckpt = (os.path.join(scratch, d) for d in ("watched", "out", "ckpt"))
    reports.repartitionByRange(3, "seq").write.parquet(watched)
    # One file for each micro-batch, named and dated in the order of seq.
    for i, name in enumerate(sorted(n for n in os.listdir(watched) if n.endswith(".parquet"))):
        os.utime(os.path.join(watched, name), (1_700_000_000 + i,) * 2)
    start = lambda: start_enforcement_job(report_stream(spark, watched, 1), out, ckpt)
    assert start().awaitTermination(600)
    want = {"speedfines": bag(speed_fines(reports)), "avgspeedfines": bag(avg_speed_fines(reports)),
            "accidents": bag(accidents(reports))}
    assert _outputs(spark, out) == want
    # As if the last micro-batch had failed just before it was recorded as done.
    commits = os.path.join(ckpt, "stream", "commits")
    for name in (f for f in os.listdir(commits) if f.lstrip(".").split(".")[0] == "2"):
        os.remove(os.path.join(commits, name))
    assert start().awaitTermination(600)
    assert _outputs(spark, out) == want
