"""Plan shape: pushdown into the scan, one exchange per stateful query, no Python."""

import os

import pytest

from roadwatch import accidents, avg_speed_fines, speed_fines, stop_state_snapshot, zone_state_snapshot
from roadwatch.operators.tolls import segment_tolls
from roadwatch.operators.trips import vehicle_trips
from roadwatch.sources.reports import read_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def reports(spark, data_dir):
    return read_reports(spark, os.path.join(data_dir, "sf0.001", "position_reports.parquet"))


def test_radar_has_no_exchange_and_pushes_filter(reports):
    plan = _plan(speed_fines(reports))
    assert "Exchange" not in plan
    assert "GreaterThan(speed,90)" in plan


@pytest.mark.parametrize("build", [avg_speed_fines, accidents])
def test_stateful_queries_shuffle_once(reports, build):
    plan = _plan(build(reports))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_trips_shuffle_reports_once_and_then_only_their_sums(reports):
    plan = _plan(vehicle_trips(reports))
    assert plan.count("Exchange hashpartitioning") == 2
    # The tasks that read reports already sum them up over spans of many seconds.
    assert "partial_min(time" in plan


def test_tolls_shuffle_reports_by_vehicle_and_by_segment_only(reports):
    plan = _plan(segment_tolls(reports))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Union" not in plan and "Join" not in plan


def test_column_pruning(reports):
    plan = _plan(accidents(reports))
    assert "lane" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_snapshots_limit_before_shuffle(reports):
    assert "WindowGroupLimit" in _plan(stop_state_snapshot(reports))
    plan = _plan(zone_state_snapshot(reports))
    assert "HashAggregate" in plan and "partial_" in plan


@pytest.mark.parametrize("build", [avg_speed_fines, accidents])
def test_split_vehicle_plan(reports, build):
    # vid 0 is a hot vehicle here; its blocks come from a broadcast layout
    # and its carry from a map-side aggregate, never a per-vehicle task.
    plan = _plan(build(reports, split_rows=5))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "Exchange hashpartitioning(vid#" in plan and ", _blk#" in plan


def _max_method_sizes(df, capsys):
    import re

    df.collect()  # runs this plan, which settles its adaptive stages
    capsys.readouterr()
    df.explain("codegen")
    text = capsys.readouterr().out
    return [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]


def test_generated_methods_stay_compilable(spark, data_dir, capsys):
    # Methods over 8000 bytes of bytecode are not JIT-compiled by default,
    # which made line validation several times slower once; keep them small.
    from roadwatch.plans import tables

    folder = os.path.join(data_dir, "sf0.001")
    for build in (tables.ingest_report_lines_query, tables.avg_speed_fines_from_lines,
                  tables.avg_speed_fines_wide_zone, tables.running_zone_stats_query,
                  tables.accidents_query):
        sizes = _max_method_sizes(build(spark, folder), capsys)
        assert sizes and max(sizes) < 8000, (build.__name__, sizes)
