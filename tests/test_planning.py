"""Planning summaries: late reports of a vehicle that is compared in blocks."""

import os

import pytest

from roadwatch.operators.planning import late_report_share
from tests.helpers import bag


@pytest.mark.parametrize("split_rows", [1, 7, 500])
def test_late_reports_do_not_depend_on_blocks(spark, data_dir, split_rows):
    reports = spark.read.parquet(os.path.join(data_dir, "sf0.001", "station_reports.parquet"))
    assert bag(late_report_share(reports, split_rows)) == bag(late_report_share(reports))


def test_only_a_larger_earlier_time_makes_a_report_late(spark):
    rows = [(1, "a", 1, 10), (2, "b", 1, 10), (3, "b", 1, 9), (4, "a", 2, 5), (5, "a", 1, 11)]
    reports = spark.createDataFrame(rows, "seq long, file_name string, vid long, time long")
    assert bag(late_report_share(reports)) == {("a", 3, 0, 0.0): 1, ("b", 2, 1, 0.5): 1}
