"""Named enforcement queries over a folder of stored tables.

Each function takes a SparkSession and a folder holding the Parquet tables
``position_reports``, ``report_lines``, ``zone_state`` and ``stop_state``,
and returns the query's result as a DataFrame.  They are the catalogue a
scheduler or notebook runs; the operators they call work on any DataFrame.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.congestion import congestion_areas
from roadwatch.operators.incidents import accident_clusters, accident_warnings
from roadwatch.operators.planning import fines_per_segment, late_report_share, repeat_offenders
from roadwatch.operators.radar import speed_fines
from roadwatch.operators.revisions import fine_revisions
from roadwatch.operators.silence import silent_vehicles
from roadwatch.operators.stops import (
    accidents,
    resume_accidents,
    stop_state_snapshot,
    stop_windows,
    stopped_reports,
)
from roadwatch.operators.tolls import segment_tolls
from roadwatch.operators.trips import shared_vehicle_ids, vehicle_trips
from roadwatch.operators.zones import (
    avg_speed_fines,
    resume_avg_speed_fines,
    running_zone_stats,
    zone_averages,
    zone_reports,
    zone_state_snapshot,
)
from roadwatch.schemas import REPORT_FIELDS
from roadwatch.sources.lines import (
    ingest_report_lines,
    invalid_report_lines,
    read_report_lines,
    reports_from_lines,
)
from roadwatch.sources.reports import read_reports, read_table


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reports(spark, table_path(tables_dir, "position_reports"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_report_lines(spark, table_path(tables_dir, "report_lines"))


# Reports table ---------------------------------------------------------------

def speed_fines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed radar at 90 mph over the report table."""
    return speed_fines(_reports(spark, tables_dir))


def speed_fines_above_70(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed radar with a 70 mph limit."""
    return speed_fines(_reports(spark, tables_dir), limit=70)


def zone_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports inside the control zone, segments 52 to 56."""
    return zone_reports(_reports(spark, tables_dir))


def running_zone_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-vehicle zone summary after every zone report."""
    return running_zone_stats(_reports(spark, tables_dir))


def zone_averages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running integer mean zone speed once the whole zone has been seen."""
    return zone_averages(_reports(spark, tables_dir))


def avg_speed_fines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines: zone 52 to 56, limit 60."""
    return avg_speed_fines(_reports(spark, tables_dir))


def avg_speed_fines_wide_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines over segments 10 to 89 with a 55 mph limit."""
    return avg_speed_fines(_reports(spark, tables_dir), zone=(10, 89), limit=55)


def avg_speed_fines_by_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines with each vehicle's reports ordered by report time."""
    return avg_speed_fines(_reports(spark, tables_dir), order_by="time")


def stopped_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with speed exactly 0."""
    return stopped_reports(_reports(spark, tables_dir))


def stop_windows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding window of up to four stops per stopped report."""
    return stop_windows(_reports(spark, tables_dir))


def accidents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts: four consecutive stops at one position."""
    return accidents(_reports(spark, tables_dir))


def accidents_three_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts from a window of three stops."""
    return accidents(_reports(spark, tables_dir), size=3)


def accidents_by_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts with each vehicle's stops ordered by report time."""
    return accidents(_reports(spark, tables_dir), order_by="time")


def zone_state_snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final zone summary per vehicle, to resume a later run from."""
    return zone_state_snapshot(_reports(spark, tables_dir))


def stop_state_snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's last three stops, to resume a later run from."""
    return stop_state_snapshot(_reports(spark, tables_dir))


def resume_avg_speed_fines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines continuing from the saved zone state."""
    state = read_table(spark, table_path(tables_dir, "zone_state"))
    return resume_avg_speed_fines(state, _reports(spark, tables_dir))


def resume_accidents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts continuing from the saved stops."""
    state = read_table(spark, table_path(tables_dir, "stop_state"))
    return resume_accidents(state, _reports(spark, tables_dir))


# Raw lines table --------------------------------------------------------------

def ingest_report_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports from the valid raw lines, seq = line_id."""
    typed = ingest_report_lines(_lines(spark, tables_dir))
    return typed.select(F.col("line_id").alias("seq"), *REPORT_FIELDS)


def invalid_report_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines the typed ingest rejects."""
    return invalid_report_lines(_lines(spark, tables_dir))


def speed_fines_from_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Speed radar over the valid raw lines; with ``strict`` an invalid line fails the run."""
    return speed_fines(reports_from_lines(_lines(spark, tables_dir), strict))


def avg_speed_fines_from_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Average-speed fines over the valid raw lines, in line order."""
    return avg_speed_fines(reports_from_lines(_lines(spark, tables_dir), strict))


def accidents_from_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Accident alerts over the valid raw lines, in line order."""
    return accidents(reports_from_lines(_lines(spark, tables_dir), strict))


# Planning ----------------------------------------------------------------------

def repeat_offenders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with three fines or more."""
    return repeat_offenders(_reports(spark, tables_dir), min_fines=3)


def fines_per_segment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines by road segment and hour."""
    return fines_per_segment(_reports(spark, tables_dir))


def late_report_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late reports in every file of the station feed."""
    return late_report_share(read_table(spark, table_path(tables_dir, "station_reports")))


def vehicle_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's trips with their travel speed."""
    return vehicle_trips(_reports(spark, tables_dir))


def shared_vehicle_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids that several vehicles use at once."""
    return shared_vehicle_ids(_reports(spark, tables_dir))


def accident_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts of the station feed merged into incidents."""
    return accident_clusters(read_table(spark, table_path(tables_dir, "station_reports")))


def accident_warnings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles of the station feed to warn of each incident."""
    return accident_warnings(read_table(spark, table_path(tables_dir, "station_reports")))


def fine_revisions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines that late reports add, remove or change."""
    return fine_revisions(_reports(spark, tables_dir))


def segment_tolls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toll of every vehicle of the station feed for every segment it enters."""
    return segment_tolls(read_table(spark, table_path(tables_dir, "station_reports")))


def silent_vehicles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles of the station feed that fell silent on the road."""
    return silent_vehicles(read_table(spark, table_path(tables_dir, "station_reports")))


def congestion_areas_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic jams in the station feed, followed along the road and through time."""
    return congestion_areas(read_table(spark, table_path(tables_dir, "station_reports")))


# SQL statements of the results (DuckDB dialect, tables as views under their names)
# Each constant states what the query of the same name returns; tests run it
# on DuckDB and compare it with the Spark result as a multiset.

SPEED_FINES_SQL = """
SELECT time, vid, xway, seg, dir, speed FROM position_reports WHERE speed > 90
"""

SPEED_FINES_ABOVE_70_SQL = """
SELECT time, vid, xway, seg, dir, speed FROM position_reports WHERE speed > 70
"""

ZONE_REPORTS_SQL = """
SELECT seq, time, vid, speed, xway, lane, dir, seg, pos
FROM position_reports WHERE seg BETWEEN 52 AND 56
"""

STOPPED_REPORTS_SQL = """
SELECT seq, time, vid, speed, xway, lane, dir, seg, pos
FROM position_reports WHERE speed = 0
"""

RUNNING_ZONE_STATS_SQL = """
SELECT seq, vid, min_time, max_time, speed_sum, n_event, first_xway, first_dir,
       list_filter(range(52, 57), lambda s: ((seen >> (s - 52)) & 1) = 1) AS segments
FROM (
  SELECT seq, vid, min(time) OVER w AS min_time, max(time) OVER w AS max_time,
         sum(speed::BIGINT) OVER w AS speed_sum, count(*) OVER w AS n_event,
         first_value(xway) OVER w AS first_xway, first_value(dir) OVER w AS first_dir,
         bit_or(1::BIGINT << (seg - 52)) OVER w AS seen
  FROM position_reports WHERE seg BETWEEN 52 AND 56
  WINDOW w AS (PARTITION BY vid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""


def _zone_averages_sql(lo: int, hi: int, order: str) -> str:
    full = (1 << (hi - lo + 1)) - 1
    return f"""
SELECT seq, time1, time2, vid, first_xway AS xway, first_dir AS dir, avg_speed
FROM (
  SELECT seq, vid, min(time) OVER w AS time1, max(time) OVER w AS time2,
         first_value(xway) OVER w AS first_xway, first_value(dir) OVER w AS first_dir,
         CAST((sum(speed::BIGINT) OVER w) // (count(*) OVER w) AS INT) AS avg_speed,
         bit_or(1::HUGEINT << (seg - {lo})) OVER w AS seen
  FROM position_reports WHERE seg BETWEEN {lo} AND {hi}
  WINDOW w AS (PARTITION BY vid ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE seen = {full}::HUGEINT
"""


ZONE_AVERAGES_SQL = _zone_averages_sql(52, 56, "seq")

AVG_SPEED_FINES_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_speed FROM ({ZONE_AVERAGES_SQL}) WHERE avg_speed > 60
"""

AVG_SPEED_FINES_WIDE_ZONE_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_speed
FROM ({_zone_averages_sql(10, 89, "seq")}) WHERE avg_speed > 55
"""

AVG_SPEED_FINES_BY_REPORT_TIME_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_speed
FROM ({_zone_averages_sql(52, 56, "time, seq")}) WHERE avg_speed > 60
"""


def _stop_windows_sql(size: int, order: str, source: str = "position_reports") -> str:
    return f"""
SELECT seq, vid, xway, seg, dir, pos, CAST(count(*) OVER w AS INT) AS n,
       min(time) OVER w AS time1, max(time) OVER w AS time2,
       min(pos) OVER w AS min_pos, max(pos) OVER w AS max_pos
FROM {source} WHERE speed = 0
WINDOW w AS (PARTITION BY vid ORDER BY {order} ROWS BETWEEN {size - 1} PRECEDING AND CURRENT ROW)
"""


def _accidents_sql(size: int, order: str, source: str = "position_reports") -> str:
    return f"""
SELECT time1, time2, vid, xway, seg, dir, pos
FROM ({_stop_windows_sql(size, order, source)}) WHERE n = {size} AND min_pos = max_pos
"""


STOP_WINDOWS_SQL = f"""
SELECT seq, vid, n, time1, time2, min_pos, max_pos FROM ({_stop_windows_sql(4, "seq")})
"""

ACCIDENTS_SQL = _accidents_sql(4, "seq")
ACCIDENTS_THREE_STOPS_SQL = _accidents_sql(3, "seq")
ACCIDENTS_BY_REPORT_TIME_SQL = _accidents_sql(4, "time, seq")

ZONE_STATE_SNAPSHOT_SQL = """
SELECT vid, min(time) AS min_time, max(time) AS max_time, sum(speed::BIGINT) AS speed_sum,
       count(*) AS n_event, arg_min(xway, seq) AS xway, arg_min(dir, seq) AS dir,
       list_sort(list_distinct(list(seg))) AS segments
FROM position_reports WHERE seg BETWEEN 52 AND 56 GROUP BY vid
"""

STOP_STATE_SNAPSHOT_SQL = """
SELECT vid, list(time ORDER BY seq) AS stop_times, list(pos ORDER BY seq) AS stop_pos
FROM (
  SELECT vid, seq, time, pos, row_number() OVER (PARTITION BY vid ORDER BY seq DESC) AS rn
  FROM position_reports WHERE speed = 0
) WHERE rn <= 3 GROUP BY vid
"""

RESUME_AVG_SPEED_FINES_SQL = """
SELECT time1, time2, vid, xway, dir, avg_speed FROM (
  SELECT kind, vid, min(t1) OVER w AS time1, max(t2) OVER w AS time2,
         first_value(xway) OVER w AS xway, first_value(dir) OVER w AS dir,
         CAST((sum(s) OVER w) // (sum(n) OVER w) AS INT) AS avg_speed,
         bit_or(mask) OVER w AS seen
  FROM (
    SELECT 0 AS kind, 0::BIGINT AS seq, vid::INT AS vid, min_time AS t1, max_time AS t2,
           speed_sum AS s, n_event AS n, xway, dir,
           list_reduce(list_transform(segments, lambda g: 1::BIGINT << (g - 52)), lambda a, b: a | b) AS mask
    FROM zone_state
    UNION ALL
    SELECT 1, seq, vid, time, time, speed::BIGINT, 1, xway, dir, 1::BIGINT << (seg - 52)
    FROM position_reports WHERE seg BETWEEN 52 AND 56
  )
  WINDOW w AS (PARTITION BY vid ORDER BY kind, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE kind = 1 AND seen = 31 AND avg_speed > 60
"""

RESUME_ACCIDENTS_SQL = """
SELECT time1, time2, vid, xway, seg, dir, pos FROM (
  SELECT kind, vid, xway, seg, dir, pos, count(*) OVER w AS n,
         min(time) OVER w AS time1, max(time) OVER w AS time2,
         min(pos) OVER w AS lo, max(pos) OVER w AS hi
  FROM (
    SELECT 0 AS kind, i::BIGINT AS ord, vid::INT AS vid, stop_times[i] AS time, stop_pos[i] AS pos,
           NULL::INT AS xway, NULL::INT AS seg, NULL::INT AS dir
    FROM (SELECT *, unnest(range(1, len(stop_times) + 1)) AS i FROM stop_state)
    UNION ALL
    SELECT 1, seq, vid, time, pos, xway, seg, dir FROM position_reports WHERE speed = 0
  )
  WINDOW w AS (PARTITION BY vid ORDER BY kind, ord ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
) WHERE kind = 1 AND n = 4 AND lo = hi
"""

# Raw lines: one trailing CR dropped, eight signed ASCII integers, then the
# end or ",anything"; every value within 32 bits.
_TYPED_LINES = r"""
  SELECT line_id, file_name, line_no, line, t,
         regexp_full_match(t, '[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?', 's')
         AND TRY_CAST(split_part(t, ',', 1) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(t, ',', 2) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(t, ',', 3) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(t, ',', 4) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(t, ',', 5) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(t, ',', 6) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(t, ',', 7) AS INTEGER) IS NOT NULL
         AND TRY_CAST(split_part(t, ',', 8) AS INTEGER) IS NOT NULL AS valid
  FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM report_lines)
"""

REPORTS_FROM_LINES_SQL = f"""
SELECT line_id AS seq,
       CAST(split_part(t, ',', 1) AS INTEGER)::BIGINT AS time,
       CAST(split_part(t, ',', 2) AS INTEGER) AS vid,
       CAST(split_part(t, ',', 3) AS INTEGER) AS speed,
       CAST(split_part(t, ',', 4) AS INTEGER) AS xway,
       CAST(split_part(t, ',', 5) AS INTEGER) AS lane,
       CAST(split_part(t, ',', 6) AS INTEGER) AS dir,
       CAST(split_part(t, ',', 7) AS INTEGER) AS seg,
       CAST(split_part(t, ',', 8) AS INTEGER) AS pos
FROM ({_TYPED_LINES}) WHERE valid
"""

INGEST_REPORT_LINES_SQL = REPORTS_FROM_LINES_SQL

INVALID_REPORT_LINES_SQL = f"""
SELECT line_id, file_name, line_no, line FROM ({_TYPED_LINES}) WHERE NOT valid
"""

SPEED_FINES_FROM_LINES_SQL = f"""
SELECT time, vid, xway, seg, dir, speed FROM ({REPORTS_FROM_LINES_SQL}) WHERE speed > 90
"""

AVG_SPEED_FINES_FROM_LINES_SQL = f"""
WITH position_reports AS ({REPORTS_FROM_LINES_SQL})
{AVG_SPEED_FINES_SQL}
"""

ACCIDENTS_FROM_LINES_SQL = f"""
WITH position_reports AS ({REPORTS_FROM_LINES_SQL})
{ACCIDENTS_SQL}
"""

RAISED_FINES_SQL = f"""
SELECT 'speed' AS kind, vid, time, xway, dir, seg FROM position_reports WHERE speed > 90
UNION ALL
SELECT 'average', r.vid, r.time, r.xway, r.dir, r.seg
FROM position_reports r JOIN ({ZONE_AVERAGES_SQL}) a ON r.seq = a.seq WHERE a.avg_speed > 60
"""

REPEAT_OFFENDERS_SQL = f"""
SELECT vid, sum(CASE WHEN kind = 'speed' THEN 1 ELSE 0 END)::BIGINT AS speed_fines,
       sum(CASE WHEN kind = 'average' THEN 1 ELSE 0 END)::BIGINT AS avg_speed_fines,
       min(time) AS first_time, max(time) AS last_time
FROM ({RAISED_FINES_SQL}) GROUP BY vid HAVING count(*) >= 3
"""

FINES_PER_SEGMENT_SQL = f"""
SELECT xway, dir, seg, floor(time / 3600)::BIGINT AS hour,
       sum(CASE WHEN kind = 'speed' THEN 1 ELSE 0 END)::BIGINT AS speed_fines,
       sum(CASE WHEN kind = 'average' THEN 1 ELSE 0 END)::BIGINT AS avg_speed_fines
FROM ({RAISED_FINES_SQL}) GROUP BY xway, dir, seg, floor(time / 3600)::BIGINT
"""

LATE_REPORT_SHARE_SQL = """
SELECT file_name, count(*) AS reports, sum(CASE WHEN time < latest THEN 1 ELSE 0 END)::BIGINT AS late_reports,
       sum(CASE WHEN time < latest THEN 1 ELSE 0 END)::DOUBLE / count(*) AS late_share
FROM (
  SELECT file_name, time,
         max(time) OVER (PARTITION BY vid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM station_reports
) GROUP BY file_name
"""

VEHICLE_TRIPS_SQL = """
SELECT vid, xway, dir, min(time) AS time1, max(time) AS time2, first(pos ORDER BY time, seq) AS pos1,
       last(pos ORDER BY time, seq) AS pos2, count(*) AS reports,
       CASE WHEN max(time) > min(time)
            THEN (abs(last(pos ORDER BY time, seq) - first(pos ORDER BY time, seq)) / 5280)
                 / ((max(time) - min(time)) / 3600) END AS travel_mph
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY vid, xway, dir ORDER BY time, seq) AS trip
  FROM (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time, seq) <= 120
                       THEN 0 ELSE 1 END AS starts
        FROM position_reports)
) GROUP BY vid, xway, dir, trip
"""

SHARED_VEHICLE_IDS_SQL = f"""
WITH trips AS (SELECT row_number() OVER () AS trip, * FROM ({VEHICLE_TRIPS_SQL})),
met AS (
  SELECT a.vid, a.trip, count(*) FILTER (WHERE b.trip <> a.trip) AS others,
         count(*) FILTER (WHERE b.time1 <= a.time1) AS at_start
  FROM trips a JOIN trips b ON a.vid = b.vid AND a.time1 <= b.time2 AND b.time1 <= a.time2
  GROUP BY a.vid, a.trip)
SELECT vid, count(*) AS trips, count(*) FILTER (WHERE others > 0) AS overlapping_trips, max(at_start) AS most_at_once
FROM met GROUP BY vid HAVING max(others) > 0
"""

ACCIDENT_CLUSTERS_SQL = f"""
SELECT xway, dir, seg, pos, min(time1) AS time1, max(time2) AS time2, count(DISTINCT vid) AS vehicles, count(*) AS alerts
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY xway, dir, seg, pos ORDER BY time1, time2, vid ROWS UNBOUNDED PRECEDING) AS incident
  FROM (SELECT *, CASE WHEN time1 <= max(time2) OVER (PARTITION BY xway, dir, seg, pos ORDER BY time1, time2, vid
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       THEN 0 ELSE 1 END AS opens
        FROM ({_accidents_sql(4, "seq", "station_reports")}))
) GROUP BY xway, dir, seg, pos, incident
"""

ACCIDENT_WARNINGS_SQL = f"""
SELECT i.xway, i.dir, i.seg, i.pos, i.time1, r.vid, min(r.time) AS warned_at
FROM ({ACCIDENT_CLUSTERS_SQL}) i JOIN station_reports r
  ON r.xway = i.xway AND r.dir = i.dir AND r.time BETWEEN i.time1 AND i.time2
 AND ((i.dir = 0 AND r.seg BETWEEN i.seg - 4 AND i.seg) OR (i.dir = 1 AND r.seg BETWEEN i.seg AND i.seg + 4))
WHERE NOT EXISTS (
  SELECT 1 FROM ({_accidents_sql(4, "seq", "station_reports")}) a
  WHERE a.vid = r.vid AND a.xway = i.xway AND a.dir = i.dir AND a.seg = i.seg AND a.pos = i.pos
    AND a.time1 BETWEEN i.time1 AND i.time2)
GROUP BY i.xway, i.dir, i.seg, i.pos, i.time1, r.vid
"""

SEGMENT_TRAFFIC_SQL = """
SELECT xway, dir, seg, (floor(time / 300) * 300)::BIGINT AS start, count(DISTINCT vid) AS vehicles,
       count(*) AS reports, trunc(sum(speed) / count(*))::INT AS avg_speed
FROM position_reports GROUP BY xway, dir, seg, (floor(time / 300) * 300)::BIGINT
"""

REPORT_HISTORY_SQL = f"""
SELECT min(seq) AS seq, time, vid, speed, xway, lane, dir, seg, pos, count(*) AS copies
FROM ({REPORTS_FROM_LINES_SQL}) GROUP BY time, vid, speed, xway, lane, dir, seg, pos
"""

FINE_REVISIONS_SQL = f"""
WITH old AS (SELECT * FROM ({_zone_averages_sql(52, 56, "seq")}) WHERE avg_speed > 60),
     new AS (SELECT * FROM ({_zone_averages_sql(52, 56, "time, seq")}) WHERE avg_speed > 60)
SELECT seq, vid, CASE WHEN old.time1 IS NULL THEN 'added' WHEN new.time1 IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.time1, old.time2, old.xway, old.dir, old.avg_speed, new.time1, new.time2, new.xway, new.dir, new.avg_speed
FROM old FULL JOIN new USING (seq, vid)
WHERE (old.time1, old.time2, old.xway, old.dir, old.avg_speed) IS DISTINCT FROM (new.time1, new.time2, new.xway, new.dir, new.avg_speed)
"""

SEGMENT_TOLLS_SQL = """
WITH entries AS (
  SELECT * FROM (SELECT *, lag(seg) OVER w AS seg_before, lag(time) OVER w AS time_before FROM station_reports
                 WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, seq))
  WHERE time_before IS NULL OR time - time_before > 120 OR seg <> seg_before),
priced AS (
  SELECT e.seq, e.time, e.vid, e.xway, e.dir, e.seg, count(DISTINCT r.vid) AS vehicles,
         trunc(sum(r.speed) / count(r.speed))::INT AS avg_speed
  FROM entries e LEFT JOIN station_reports r
    ON r.xway = e.xway AND r.dir = e.dir AND r.seg = e.seg AND r.time BETWEEN e.time - 300 AND e.time - 1
  GROUP BY e.seq, e.time, e.vid, e.xway, e.dir, e.seg)
SELECT *, CASE WHEN vehicles > 5 AND avg_speed < 40 THEN 2 * (vehicles - 5) * (vehicles - 5) ELSE 0 END AS toll FROM priced
"""

SILENT_VEHICLES_SQL = """
WITH last_of AS (
  SELECT vid, time, arg_max(struct_pack(xway, dir, seg, pos, lane), seq) AS place FROM station_reports GROUP BY vid, time)
SELECT vid, time AS silent_from, place.xway, place.dir, place.seg, place.pos, back_at
FROM (SELECT *, lead(time) OVER (PARTITION BY vid ORDER BY time) AS back_at FROM last_of)
WHERE (back_at > time + 120 OR (back_at IS NULL AND (SELECT max(time) FROM station_reports) > time + 120))
  AND place.lane IS DISTINCT FROM 4
"""

CONGESTION_AREAS_SQL = """
WITH RECURSIVE reports AS (
  SELECT *, (floor(time / 300) * 300)::BIGINT AS start FROM station_reports),
cells AS (
  SELECT xway, dir, start, seg FROM reports GROUP BY xway, dir, start, seg
  HAVING trunc(sum(speed) / count(*)) < 40 AND count(DISTINCT vid) >= 2),
reach AS (
  SELECT xway, dir, start, seg, start AS first_start, seg AS first_seg FROM cells
  UNION
  SELECT c.xway, c.dir, c.start, c.seg, r.first_start, r.first_seg FROM reach r JOIN cells c
    ON c.xway = r.xway AND c.dir = r.dir AND abs(c.seg - r.seg) <= 1 AND abs(c.start - r.start) <= 300),
jams AS (
  SELECT xway, dir, start, seg, min(struct_pack(a := first_start, b := first_seg)) AS first FROM reach GROUP BY xway, dir, start, seg)
SELECT j.xway, j.dir, first.a, first.b, max(j.start) + 300, min(j.seg), max(j.seg), count(DISTINCT (j.start, j.seg)),
       count(DISTINCT r.vid), count(*)
FROM jams j JOIN reports r ON r.xway = j.xway AND r.dir = j.dir AND r.start = j.start AND r.seg = j.seg
GROUP BY j.xway, j.dir, first
"""
