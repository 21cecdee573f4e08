"""The command line runs the batch job and the stream job."""

import os
import shutil

from roadwatch.cli import main
from roadwatch.plans.export import read_output
from roadwatch.sources.reports import read_reports
from roadwatch import accidents, avg_speed_fines, speed_fines
from tests.helpers import bag


def test_batch_and_stream_modes(spark, data_dir, scratch, capsys):
    table = os.path.join(data_dir, "sf0.001", "position_reports.parquet")
    reports = read_reports(spark, table)
    expected = {
        "speedfines": bag(speed_fines(reports)),
        "avgspeedfines": bag(avg_speed_fines(reports)),
        "accidents": bag(accidents(reports)),
    }
    assert main(["batch", table, os.path.join(scratch, "batch")]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert {k: int(v) for k, v in printed.items()} == {k: sum(v.values()) for k, v in expected.items()}

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copyfile(table, os.path.join(landing, "part-0.parquet"))
    out = os.path.join(scratch, "stream")
    assert main(["stream", landing, out, os.path.join(scratch, "ckpt"), "--once"]) == 0
    for name, want in expected.items():
        assert bag(read_output(spark, out, name)) == want


def test_batch_lines_mode(spark, scratch, capsys):
    folder = os.path.join(scratch, "raw", "feeds")
    os.makedirs(folder)
    # Feed lines made up for the test; one is malformed.
    with open(os.path.join(folder, "f.csv"), "wb") as f:
        f.write(b"0,1,95,0,1,0,7,100\nnot a report\n30,1,0,0,1,0,7,100\n")
    assert main(["batch", os.path.join(scratch, "raw"), os.path.join(scratch, "out"), "--lines"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed == {"speedfines": "1", "avgspeedfines": "0", "accidents": "0"}
