"""Schemas of the position reports, the three outputs and the saved states.

The raw feed is headerless and positional; these schemas fix the column
names and types.  Output columns follow the order of the written files
(``seg`` before ``dir`` in the outputs, unlike the input).
"""

from pyspark.sql import types as T

# Fields of a raw report line, in file order.
REPORT_FIELDS = ["time", "vid", "speed", "xway", "lane", "dir", "seg", "pos"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("time", T.LongType(), False),
        T.StructField("vid", T.IntegerType(), False),
        T.StructField("speed", T.IntegerType(), False),
        T.StructField("xway", T.IntegerType(), False),
        T.StructField("lane", T.IntegerType(), True),
        T.StructField("dir", T.IntegerType(), False),
        T.StructField("seg", T.IntegerType(), False),
        T.StructField("pos", T.IntegerType(), False),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

SPEED_FINE_COLUMNS = ["time", "vid", "xway", "seg", "dir", "speed"]
SPEED_FINE_DDL = "time BIGINT, vid INT, xway INT, seg INT, dir INT, speed INT"

AVG_SPEED_FINE_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_speed"]
AVG_SPEED_FINE_DDL = "time1 BIGINT, time2 BIGINT, vid INT, xway INT, dir INT, avg_speed INT"

ACCIDENT_COLUMNS = ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]
ACCIDENT_DDL = "time1 BIGINT, time2 BIGINT, vid INT, xway INT, seg INT, dir INT, pos INT"

# Output file names of the three enforcement results.
OUTPUT_FILES = {
    "speedfines": "speedfines.csv",
    "avgspeedfines": "avgspeedfines.csv",
    "accidents": "accidents.csv",
}

OUTPUT_DDL = {
    "speedfines": SPEED_FINE_DDL,
    "avgspeedfines": AVG_SPEED_FINE_DDL,
    "accidents": ACCIDENT_DDL,
}

REPORT_LINE_DDL = "line_id BIGINT, file_name STRING, line_no INT, line STRING"

TYPED_LINE_DDL = ("file_name STRING, line_no INT, time BIGINT, vid INT, speed INT, xway INT, lane INT, dir INT, "
                  "seg INT, pos INT")

ZONE_STATE_DDL = (
    "vid INT, min_time BIGINT, max_time BIGINT, speed_sum BIGINT, n_event BIGINT, "
    "xway INT, dir INT, segments ARRAY<INT>"
)

STOP_STATE_DDL = "vid INT, stop_times ARRAY<BIGINT>, stop_pos ARRAY<INT>"

JOB_RESULT_DDL = "output STRING, rows BIGINT"
