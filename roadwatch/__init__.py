"""roadwatch: traffic-enforcement analytics on Spark.

From a table or stream of highway position reports, roadwatch computes

* speed fines: every report faster than a limit (default 90 mph);
* average-speed fines: a fine at every report inside a control zone
  (segments 52 to 56 by default) once the vehicle has been seen in every
  zone segment and its running integer mean speed exceeds a limit (60 mph);
* accident alerts: an alert whenever a vehicle's last four stopped reports
  (speed 0) share one position.

Batch queries are DataFrame window plans; streams run the same plans on every
micro-batch, from saved per-vehicle state, and give the same rows.
"""

from roadwatch.operators.radar import speed_fines
from roadwatch.operators.stops import (
    accidents,
    resume_accidents,
    stop_state_snapshot,
    stop_windows,
    stopped_reports,
)
from roadwatch.operators.zones import (
    avg_speed_fines,
    resume_avg_speed_fines,
    running_zone_stats,
    zone_averages,
    zone_reports,
    zone_state_snapshot,
)
from roadwatch.sources.lines import (
    ingest_report_lines,
    invalid_report_lines,
    scan_lines_by_split,
    scan_report_lines,
)
from roadwatch.sources.reports import read_reports

__all__ = [
    "accidents",
    "avg_speed_fines",
    "ingest_report_lines",
    "invalid_report_lines",
    "read_reports",
    "resume_accidents",
    "resume_avg_speed_fines",
    "running_zone_stats",
    "scan_lines_by_split",
    "scan_report_lines",
    "speed_fines",
    "stop_state_snapshot",
    "stop_windows",
    "stopped_reports",
    "zone_averages",
    "zone_reports",
    "zone_state_snapshot",
]
