"""Each table query against the DuckDB SQL that states what it returns."""

import os

import duckdb
import pytest

from roadwatch.plans import tables
from tests.helpers import bag

PAIRS = {
    "speed_fines_query": "SPEED_FINES_SQL",
    "speed_fines_above_70": "SPEED_FINES_ABOVE_70_SQL",
    "zone_reports_query": "ZONE_REPORTS_SQL",
    "stopped_reports_query": "STOPPED_REPORTS_SQL",
    "running_zone_stats_query": "RUNNING_ZONE_STATS_SQL",
    "zone_averages_query": "ZONE_AVERAGES_SQL",
    "avg_speed_fines_query": "AVG_SPEED_FINES_SQL",
    "avg_speed_fines_wide_zone": "AVG_SPEED_FINES_WIDE_ZONE_SQL",
    "avg_speed_fines_by_report_time": "AVG_SPEED_FINES_BY_REPORT_TIME_SQL",
    "stop_windows_query": "STOP_WINDOWS_SQL",
    "accidents_query": "ACCIDENTS_SQL",
    "accidents_three_stops": "ACCIDENTS_THREE_STOPS_SQL",
    "accidents_by_report_time": "ACCIDENTS_BY_REPORT_TIME_SQL",
    "zone_state_snapshot_query": "ZONE_STATE_SNAPSHOT_SQL",
    "stop_state_snapshot_query": "STOP_STATE_SNAPSHOT_SQL",
    "resume_avg_speed_fines_query": "RESUME_AVG_SPEED_FINES_SQL",
    "resume_accidents_query": "RESUME_ACCIDENTS_SQL",
    "ingest_report_lines_query": "INGEST_REPORT_LINES_SQL",
    "invalid_report_lines_query": "INVALID_REPORT_LINES_SQL",
    "speed_fines_from_lines": "SPEED_FINES_FROM_LINES_SQL",
    "avg_speed_fines_from_lines": "AVG_SPEED_FINES_FROM_LINES_SQL",
    "accidents_from_lines": "ACCIDENTS_FROM_LINES_SQL",
    "repeat_offenders_query": "REPEAT_OFFENDERS_SQL",
    "fines_per_segment_query": "FINES_PER_SEGMENT_SQL",
    "late_report_share_query": "LATE_REPORT_SHARE_SQL",
    "vehicle_trips_query": "VEHICLE_TRIPS_SQL",
    "shared_vehicle_ids_query": "SHARED_VEHICLE_IDS_SQL",
    "accident_clusters_query": "ACCIDENT_CLUSTERS_SQL",
    "accident_warnings_query": "ACCIDENT_WARNINGS_SQL",
    "fine_revisions_query": "FINE_REVISIONS_SQL",
    "segment_tolls_query": "SEGMENT_TOLLS_SQL",
    "silent_vehicles_query": "SILENT_VEHICLES_SQL",
    "congestion_areas_query": "CONGESTION_AREAS_SQL",
}

TABLES = ["position_reports", "report_lines", "zone_state", "stop_state", "station_reports"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return bag(con.execute(sql).fetchall())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", sorted(PAIRS))
def test_query_matches_result_sql(spark, data_dir, query, sf):
    folder = os.path.join(data_dir, sf)
    got = bag(getattr(tables, query)(spark, folder))
    want = duck(folder, getattr(tables, PAIRS[query]))
    assert got == want, (query, sum(got.values()), sum(want.values()))
