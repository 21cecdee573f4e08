"""Written outputs: headerless CSV, line feeds, overwrite, empty results."""

import glob
import os

from roadwatch import speed_fines
from roadwatch.plans.export import export, output_path
from roadwatch.plans.jobs import run_all_outputs
from tests.helpers import bag, reports_df

ROWS = [
    (0, 1, 95, 2, 1, 0, 7, 100),
    (30, 1, 0, 2, 1, 0, 7, 100),
    (60, -4, 120, 3, 1, 1, 8, 200),
]


def _text(path):
    data = b""
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, "rb") as f:
            data += f.read()
    return data


def test_format_and_overwrite(spark, scratch):
    reports = reports_df(spark, ROWS)
    back = export(speed_fines(reports), scratch, "speedfines")
    assert bag(back) == bag([(0, 1, 2, 7, 0, 95), (60, -4, 3, 8, 1, 120)])
    text = _text(output_path(scratch, "speedfines"))
    assert sorted(text.split(b"\n")) == [b"", b"0,1,2,7,0,95", b"60,-4,3,8,1,120"]
    assert b"\r" not in text and b'"' not in text
    # A second run replaces the earlier output instead of adding to it.
    export(speed_fines(reports, limit=100), scratch, "speedfines")
    assert _text(output_path(scratch, "speedfines")).strip() == b"60,-4,3,8,1,120"


def test_empty_result_still_writes(spark, scratch):
    reports = reports_df(spark, ROWS)
    back = export(speed_fines(reports, limit=1000), scratch, "speedfines")
    assert back.count() == 0
    assert os.path.isdir(output_path(scratch, "speedfines"))


def test_all_outputs_counts(spark, scratch):
    rows = [(t, 9, 0, 1, 1, 0, 56, 295680) for t in range(0, 150, 30)] + ROWS
    counts = {r.output: r.rows for r in run_all_outputs(reports_df(spark, rows), scratch).collect()}
    assert counts == {"speedfines": 2, "avgspeedfines": 0, "accidents": 2}


def test_counted_write_matches_written_rows(spark, scratch):
    from roadwatch.plans.export import read_output, write_csv_counted

    reports = reports_df(spark, ROWS)
    assert write_csv_counted(speed_fines(reports), output_path(scratch, "speedfines")) == 2
    assert read_output(spark, scratch, "speedfines").count() == 2
    assert write_csv_counted(speed_fines(reports, limit=1000), output_path(scratch, "speedfines")) == 0
    assert read_output(spark, scratch, "speedfines").count() == 0
