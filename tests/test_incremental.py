"""Runs chained through saved state equal one run over all reports."""

import os

import pytest
from pyspark.sql import functions as F

from roadwatch import accidents, avg_speed_fines, speed_fines, stop_state_snapshot, zone_state_snapshot
from roadwatch.cli import main
from roadwatch.plans.export import read_output
from roadwatch.plans.jobs import run_lines_job, run_parquet_job
from roadwatch.sources.reports import read_reports
from tests.helpers import bag


def _outputs(spark, out):
    return {n: bag(read_output(spark, out, n)) for n in ("speedfines", "avgspeedfines", "accidents")}


@pytest.mark.parametrize("split_rows", [2_000_000, 25])
def test_two_parquet_runs_equal_one(spark, data_dir, scratch, split_rows):
    reports = read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    cut = reports.approxQuantile("seq", [0.4], 0.0)[0]
    halves = []
    for i, cond in enumerate((F.col("seq") < cut, F.col("seq") >= cut)):
        path = os.path.join(scratch, f"part{i}")
        reports.where(cond).write.parquet(path)
        halves.append(path)
    s1, s2 = os.path.join(scratch, "state1"), os.path.join(scratch, "state2")
    o1, o2 = os.path.join(scratch, "out1"), os.path.join(scratch, "out2")
    if split_rows == 2_000_000:
        assert main(["batch", halves[0], o1, "--state-out", s1]) == 0
        assert main(["batch", halves[1], o2, "--state-in", s1, "--state-out", s2]) == 0
    else:
        run_parquet_job(spark, halves[0], o1, state_out=s1, split_rows=split_rows)
        run_parquet_job(spark, halves[1], o2, state_in=s1, state_out=s2, split_rows=split_rows)
    first, second = _outputs(spark, o1), _outputs(spark, o2)
    assert first["avgspeedfines"] + second["avgspeedfines"] == bag(avg_speed_fines(reports))
    assert first["accidents"] + second["accidents"] == bag(accidents(reports))
    assert first["speedfines"] + second["speedfines"] == bag(speed_fines(reports))
    assert bag(spark.read.parquet(os.path.join(s2, "zone_state"))) == bag(zone_state_snapshot(reports))
    assert bag(spark.read.parquet(os.path.join(s2, "stop_state"))) == bag(stop_state_snapshot(reports))


def test_two_raw_file_runs_equal_one(spark, scratch):
    # Feed lines made up for the test: one vehicle stopping across both runs.
    day1 = ["0,30,90,2,1,0,52,274560", "30,30,90,2,1,0,53,279840", "60,30,100,2,1,0,54,285120",
            "90,30,90,2,1,0,55,290400", "120,30,0,2,1,0,56,295680", "150,30,0,2,1,0,56,295680"]
    day2 = ["180,30,0,2,1,0,56,295680", "210,30,0,2,1,0,56,295680", "240,30,0,5,1,1,56,295680"]
    folders = []
    for i, lines in enumerate((day1, day2)):
        folder = os.path.join(scratch, f"day{i}", "feeds")
        os.makedirs(folder)
        with open(os.path.join(folder, "f.csv"), "wb") as f:
            f.write(b"".join(line.encode() + b"\n" for line in lines))
        folders.append(os.path.dirname(folder))
    s1 = os.path.join(scratch, "s1")
    o1, o2 = os.path.join(scratch, "o1"), os.path.join(scratch, "o2")
    run_lines_job(spark, folders[0], o1, state_out=s1)
    run_lines_job(spark, folders[1], o2, state_in=s1)
    first, second = _outputs(spark, o1), _outputs(spark, o2)
    assert first["avgspeedfines"] + second["avgspeedfines"] == bag(
        [(0, 120, 30, 2, 0, 74), (0, 150, 30, 2, 0, 61)])
    assert second["accidents"] == bag([(120, 210, 30, 2, 56, 0, 295680), (150, 240, 30, 5, 56, 1, 295680)])
    assert first["accidents"] == bag([])
