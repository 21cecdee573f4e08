"""Ordered scan of raw report files: exact line numbers however files are split."""

import os

import pytest

from roadwatch import scan_report_lines
from roadwatch.plans.jobs import run_lines_job
from roadwatch.plans.export import read_output


def _write(folder, name, lines, ending=b"\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        for line in lines:
            f.write(line.encode("utf-8") + ending)
    return path


@pytest.mark.parametrize("max_bytes", ["128MB", "256"])
def test_line_numbers_follow_files(spark, scratch, max_bytes):
    # Feed files made up for the test, with blank, malformed and CRLF lines.
    big = [f"{i},{i % 7},{i % 120},1,1,0,{i % 100},{i * 10}" for i in range(3000)]
    files = {
        "feeds/b.csv": big,
        "feeds/a.csv": ["1,2,3,4,5,6,7,8", "", "x,y", "9,9,9,9,9,9,9,9\r"],
        "feeds/c.csv": ["only line"],
        "feeds/sub/d.csv": [],
    }
    for name, lines in files.items():
        _write(scratch, name, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    try:
        got = scan_report_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_key = {(r.file_name, r.line_no): r.line for r in got}
    want = {}
    for name, lines in files.items():
        for i, line in enumerate(lines):
            want[(name, i + 1)] = line.removesuffix("\r")
    assert by_key == want
    order = [(r.file_name, r.line_no) for r in sorted(got, key=lambda r: r.seq)]
    assert order == sorted(want)
    assert sorted(r.seq for r in got) == list(range(len(want)))


def test_lines_job_writes_three_outputs(spark, scratch):
    folder = os.path.join(scratch, "in")
    # Made-up feed lines, one of them deliberately malformed.
    _write(folder, "feeds/x-1.csv", [
        "0,30,90,2,1,0,52,274560", "30,30,90,2,1,0,53,279840", "bad line",
        "60,30,100,2,1,0,54,285120", "90,30,90,2,1,0,55,290400",
    ])
    _write(folder, "feeds/x-2.csv", [
        "120,30,0,2,1,0,56,295680", "150,30,0,2,1,0,56,295680",
        "180,30,0,2,1,0,56,295680", "210,30,0,2,1,0,56,295680",
    ], ending=b"\r\n")
    out = os.path.join(scratch, "out")
    counts = {r.output: r.rows for r in run_lines_job(spark, folder, out).collect()}
    assert counts == {"speedfines": 1, "avgspeedfines": 2, "accidents": 1}
    assert [tuple(r) for r in read_output(spark, out, "accidents").collect()] == [(120, 210, 30, 2, 56, 0, 295680)]
    with pytest.raises(Exception):
        run_lines_job(spark, folder, os.path.join(scratch, "strict"), strict=True)


def test_long_and_multibyte_lines_across_tiny_splits(spark, scratch):
    # Lines made up for the test: long extra fields and non-ASCII digits.
    lines = []
    for i in range(400):
        extra = ",x" * (i % 7) * 300 if i % 5 == 0 else ""
        digits = "１２" if i % 11 == 0 else str(i)
        lines.append(f"{i},{digits},1,1,1,0,7,100{extra}")
    _write(scratch, "feeds/long.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got = {(r.file_name, r.line_no): r.line for r in scan_report_lines(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {("feeds/long.csv", i + 1): line for i, line in enumerate(lines)}


@pytest.mark.parametrize("split_rows", [2_000_000, 3])
def test_one_read_lines_job_equals_line_ordered_queries(spark, data_dir, scratch, split_rows):
    from roadwatch import accidents, avg_speed_fines, speed_fines
    from roadwatch.sources.lines import reports_from_lines
    from tests.helpers import bag

    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "report_lines.parquet"))
    by_file = {}
    for r in table.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    folder = os.path.join(scratch, "in")
    for name, lines in by_file.items():
        _write(folder, name, lines)
    # Two more files so that arrival order spans several files.
    head = [line for lines in by_file.values() for line in lines][:300]
    _write(folder, "feeds/zz-extra-1.csv", head)
    _write(folder, "feeds/zz-extra-2.csv", list(reversed(head)))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        exact = reports_from_lines(scan_report_lines(spark, folder), order_col="seq")
        want = {
            "speedfines": bag(speed_fines(exact)),
            "avgspeedfines": bag(avg_speed_fines(exact)),
            "accidents": bag(accidents(exact)),
        }
        out = os.path.join(scratch, "out")
        counts = {r.output: r.rows for r in run_lines_job(spark, folder, out, split_rows=split_rows).collect()}
        got = {name: bag(read_output(spark, out, name)) for name in want}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want
    assert counts == {name: sum(v.values()) for name, v in want.items()}


def test_only_one_carriage_return_is_dropped_on_the_file_path(spark, scratch):
    from roadwatch import ingest_report_lines
    from roadwatch.sources.lines import scan_lines_by_split

    # Lines made up for the test: one or two trailing carriage returns.
    _write(scratch, "feeds/cr.csv", ["0,1,95,0,1,0,7,100\r", "0,1,95,0,1,0,7,100\r\r", "1,1,95,0,1,0,7,100"])
    typed = ingest_report_lines(scan_lines_by_split(spark, scratch))
    assert sorted(r.time for r in typed.collect()) == [0, 1]
    scanned = {r.line_no: r.line for r in scan_report_lines(spark, scratch).collect()}
    assert scanned == {1: "0,1,95,0,1,0,7,100", 2: "0,1,95,0,1,0,7,100\r", 3: "1,1,95,0,1,0,7,100"}


@pytest.mark.parametrize("folder,path,expected", [
    ("/data/in", "file:/data/in/feeds/a.csv", "feeds/a.csv"),
    ("/data/in/", "file:///data/in/feeds/a.csv", "feeds/a.csv"),
    ("file:/data/in", "file:/data/in/x.csv", "x.csv"),
    ("s3a://bucket/landing", "s3a://bucket/landing/feeds/b.csv", "feeds/b.csv"),
    ("hdfs://nn:8020/feeds/raw", "hdfs://nn:8020/feeds/raw/2027/01/c.csv", "2027/01/c.csv"),
])
def test_relative_file_names(spark, folder, path, expected):
    from pyspark.sql import functions as F

    from roadwatch.sources.lines import relative_path

    got = spark.range(1).select(relative_path(F.lit(path), folder).alias("r")).first().r
    assert got == expected


def test_lines_survive_a_change_of_file_splits(spark, scratch):
    # Feed lines made up for the test; the frame is built under one split size and run under another.
    _write(scratch, "feeds/a.csv", [f"{i},1,1,1,1,0,7,100" for i in range(2500)])
    key = "spark.sql.files.minPartitionNum"
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set(key, "4")
    try:
        lines = scan_report_lines(spark, scratch)
        spark.conf.set(key, "12")
        got = {r.line_no: r.line for r in lines.collect()}
    finally:
        spark.conf.unset(key)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == {i + 1: f"{i},1,1,1,1,0,7,100" for i in range(2500)}


def test_file_names_in_a_folder_with_a_space(spark, scratch):
    folder = os.path.join(scratch, "in put")
    _write(folder, "feeds/a +b%.csv", ["x"])
    assert [r.file_name for r in scan_report_lines(spark, folder).collect()] == ["feeds/a +b%.csv"]


@pytest.mark.parametrize("name", ["_c.csv", ".b.csv", "_late/c.csv", ".old/d.csv", "f.csv._COPYING_", ".e.csv.tmp"])
def test_files_that_spark_skips_are_an_error(spark, scratch, name):
    _write(scratch, "feeds/a.csv", ["x"])
    _write(scratch, "feeds/_SUCCESS", [])
    _write(scratch, "_day=1/b.csv", ["x"])
    assert scan_report_lines(spark, scratch).count() == 2
    _write(scratch, "feeds/" + name, ["y"])
    with pytest.raises(ValueError, match=name.split("/")[-1]):
        scan_report_lines(spark, scratch)
    with pytest.raises(ValueError, match=name.split("/")[-1]):
        run_lines_job(spark, scratch, scratch + "-out")
