"""The report archive and the traffic picture against their SQL."""

import os

from pyspark.sql import functions as F

from roadwatch.plans import tables
from roadwatch.plans.archive import archive_report_feed, rejected_lines, report_history
from roadwatch.sources.lines import read_report_lines
from roadwatch.sources.reports import read_reports, report_stream
from roadwatch.streaming.traffic import segment_traffic, start_segment_traffic
from tests.helpers import bag
from tests.test_result_sql import duck


def test_archive_grows_by_new_lines_only(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    lines = read_report_lines(spark, os.path.join(folder, "report_lines.parquet"))
    middle = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    archive_report_feed(lines.where(F.col("line_id") <= middle), scratch)
    want = duck(folder, tables.REPORT_HISTORY_SQL)
    assert bag(archive_report_feed(lines, scratch)) == want
    assert bag(archive_report_feed(lines, scratch)) == want
    assert bag(rejected_lines(spark, scratch)) == duck(folder, tables.INVALID_REPORT_LINES_SQL)
    assert any(name.startswith("xway=") for name in os.listdir(os.path.join(scratch, "history")))


def test_archive_without_valid_lines(spark, scratch):
    lines = spark.createDataFrame([(1, "a.csv", 1, "no report")], "line_id long, file_name string, line_no int, line string")
    assert archive_report_feed(lines, scratch).count() == report_history(spark, scratch).count() == 0
    assert rejected_lines(spark, scratch).count() == 1


def test_traffic_sums_over_batches_and_restarts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    reports = read_reports(spark, os.path.join(folder, "position_reports.parquet"))
    watched, sums, ckpt = (os.path.join(scratch, d) for d in ("watched", "sums", "ckpt"))
    for part in range(2):
        reports.where(F.col("seq") % 2 == part).repartition(2).write.mode("append").parquet(watched)
        assert start_segment_traffic(report_stream(spark, watched, 1), sums, ckpt).awaitTermination(600)
    assert len(os.listdir(sums)) == 4
    assert bag(segment_traffic(spark, sums)) == duck(folder, tables.SEGMENT_TRAFFIC_SQL)
