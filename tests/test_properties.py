"""Random feeds against the sequential model, with and without vehicle splitting."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch import accidents, avg_speed_fines, running_zone_stats, speed_fines, stop_windows, zone_averages
from tests.helpers import bag, reports_df
from tests.model import intermediate, model

# Few vehicles, few positions and speeds near the limits, so that runs of
# stops, full zone coverage and boundary means all occur.
report = st.tuples(
    st.integers(0, 300),                 # time
    st.sampled_from([0, 1, 2]),          # vid (0 is frequent, like a shared id)
    st.sampled_from([0, 0, 0, 59, 60, 61, 90, 91, 120, -3]),  # speed
    st.integers(0, 2),                   # xway
    st.integers(0, 4),                   # lane
    st.integers(0, 1),                   # dir
    st.integers(51, 57),                 # seg
    st.sampled_from([100, 100, 100, 200]),  # pos
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(report, min_size=0, max_size=60), split_rows=st.sampled_from([1, 3, 2_000_000]))
def test_matches_sequential_model(spark, rows, split_rows):
    reports = reports_df(spark, rows)
    seq_rows = [(i, *r) for i, r in enumerate(rows)]
    want_speed, want_avg, want_acc = model(seq_rows)
    assert bag(speed_fines(reports)) == bag(want_speed)
    assert bag(avg_speed_fines(reports, split_rows=split_rows)) == bag(want_avg)
    assert bag(accidents(reports, split_rows=split_rows)) == bag(want_acc)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(report, min_size=0, max_size=50), size=st.sampled_from([1, 2, 3]))
def test_window_sizes_and_zones(spark, rows, size):
    reports = reports_df(spark, rows)
    seq_rows = [(i, *r) for i, r in enumerate(rows)]
    _, want_avg, want_acc = model(seq_rows, zone=(53, 55), avg_limit=55, size=size)
    assert bag(avg_speed_fines(reports, zone=(53, 55), limit=55, split_rows=2)) == bag(want_avg)
    assert bag(accidents(reports, size=size, split_rows=2)) == bag(want_acc)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(report, min_size=0, max_size=50), split_rows=st.sampled_from([1, 4]))
def test_report_time_order_with_split_vehicles(spark, rows, split_rows):
    reports = reports_df(spark, rows)
    seq_rows = sorted(((i, *r) for i, r in enumerate(rows)), key=lambda r: (r[1], r[0]))
    _, want_avg, want_acc = model(seq_rows)
    assert bag(avg_speed_fines(reports, order_by="time", split_rows=split_rows)) == bag(want_avg)
    assert bag(accidents(reports, order_by="time", split_rows=split_rows)) == bag(want_acc)


def test_extreme_order_values_keep_blocks_in_order(spark):
    # Report times at both ends of BIGINT, one vehicle split into many blocks.
    times = [-(2**63), -(2**62), -5, 0, 7, 2**40, 2**62, 2**63 - 1]
    rows = [(t, 0, 0, 1, 1, 0, 53, 100) for t in times]
    reports = reports_df(spark, rows)
    seq_rows = sorted(((i, *r) for i, r in enumerate(rows)), key=lambda r: (r[1], r[0]))
    _, _, want_acc = model(seq_rows)
    assert bag(accidents(reports, order_by="time", split_rows=1)) == bag(want_acc)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(report, min_size=0, max_size=50), split_rows=st.sampled_from([1, 4, 2_000_000]))
def test_intermediate_results_match_sequential_model(spark, rows, split_rows):
    reports = reports_df(spark, rows)
    want_stats, want_averages, want_windows = intermediate([(i, *r) for i, r in enumerate(rows)])
    assert bag(running_zone_stats(reports, split_rows=split_rows)) == bag(want_stats)
    assert bag(zone_averages(reports, split_rows=split_rows)) == bag(want_averages)
    windows = stop_windows(reports, split_rows=split_rows).select("seq", "vid", "n", "time1", "time2", "min_pos", "max_pos")
    assert bag(windows) == bag(want_windows)
