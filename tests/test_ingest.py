"""Validation and typing of raw report lines."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadwatch import ingest_report_lines, invalid_report_lines
from roadwatch.sources.lines import reports_from_lines

# Feed lines made up for the test: (line, accepted?, typed values when accepted).
LINES = [
    ("0,1,95,0,1,0,7,100", True, (0, 1, 95, 0, 1, 0, 7, 100)),
    ("0,1,95,0,1,0,7,100\r", True, (0, 1, 95, 0, 1, 0, 7, 100)),
    ("0,1,+95,0,1,0,007,100", True, (0, 1, 95, 0, 1, 0, 7, 100)),
    ("0,1,-5,0,1,0,7,100", True, (0, 1, -5, 0, 1, 0, 7, 100)),
    ("0,1,95,0,1,0,7,100,x", True, (0, 1, 95, 0, 1, 0, 7, 100)),
    ("0,1,95,0,1,0,7,100,", True, (0, 1, 95, 0, 1, 0, 7, 100)),
    ("2147483647,1,95,0,1,0,7,-2147483648", True, (2147483647, 1, 95, 0, 1, 0, 7, -2147483648)),
    ("0000000000001,1,95,0,1,0,7,100", True, (1, 1, 95, 0, 1, 0, 7, 100)),
    ("0,1,95,0,1,0,7", False, None),
    ("0,1,,0,1,0,7,100", False, None),
    ("0,1, 95,0,1,0,7,100", False, None),
    ('0,1,"95",0,1,0,7,100', False, None),
    ("0,1,95.0,0,1,0,7,100", False, None),
    ("2147483648,1,95,0,1,0,7,100", False, None),
    ("0,1,95,0,x,0,7,100", False, None),
    ("", False, None),
    ("time,vid,speed,xway,lane,dir,seg,pos", False, None),
    ("0;1;95;0;1;0;7;100", False, None),
    ("0,1,95,0,1,0,7,100\r\r", False, None),
    ("0,1,９5,0,1,0,7,100", False, None),
    ("0,1,95,0,1,0,7,1000000000000", False, None),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, "feeds/a.csv", i + 1, text) for i, (text, _, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")


def test_accepts_and_types_exactly_the_valid_lines(lines):
    got = {r.line_id: (r.time, r.vid, r.speed, r.xway, r.lane, r.dir, r.seg, r.pos)
           for r in ingest_report_lines(lines).collect()}
    want = {i: v for i, (_, ok, v) in enumerate(LINES) if ok}
    assert got == want


def test_invalid_lines_are_the_complement(lines):
    bad = {r.line_id: r.line for r in invalid_report_lines(lines).collect()}
    assert bad == {i: text for i, (text, ok, _) in enumerate(LINES) if not ok}


def test_types(lines):
    typed = reports_from_lines(lines)
    assert dict(typed.dtypes) == {
        "seq": "bigint", "time": "bigint", "vid": "int", "speed": "int", "xway": "int",
        "lane": "int", "dir": "int", "seg": "int", "pos": "int",
    }


@pytest.mark.parametrize("use", ["count", "vid_only", "filtered"])
def test_strict_fails_on_any_invalid_line_even_when_pruned(lines, use):
    typed = ingest_report_lines(lines, strict=True)
    with pytest.raises(PySparkException):
        if use == "count":
            typed.count()
        elif use == "vid_only":
            typed.select("vid").collect()
        else:
            typed.where(F.col("speed") > 1000).collect()


def test_strict_passes_clean_lines(spark):
    rows = [(0, "f", 1, "0,1,95,0,1,0,7,100"), (1, "f", 2, "30,1,0,0,1,0,7,100\r")]
    lines = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")
    assert ingest_report_lines(lines, strict=True).count() == 2


def _valid_by_rule(text: str) -> bool:
    """The acceptance rule written out plainly, for comparison."""
    if text.endswith("\r"):
        text = text[:-1]
    parts = text.split(",")
    if len(parts) < 8:
        return False
    for field in parts[:8]:
        digits = field[1:] if field[:1] in "+-" else field
        if not digits or any(c not in "0123456789" for c in digits):
            return False
        if not -(2**31) <= int(field) <= 2**31 - 1:
            return False
    return True


# Made-up lines from an alphabet that hits every rule: signs, commas,
# spaces, carriage returns, letters, a full-width digit and long numbers.
_pieces = st.sampled_from(["0", "7", "12", "+", "-", ",", ",", ",", " ", "\r", "x", "９",
                           "2147483647", "2147483648", "0000000000009", "99999999999", "."])
_lines = st.lists(_pieces, min_size=0, max_size=30).map("".join)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(_lines, min_size=20, max_size=60))
def test_validity_matches_the_rule(spark, texts):
    texts = texts + ["0,1,2,3,4,5,6,7", "0,1,2,3,4,5,6,7,\r", "-2147483648,+1,2,3,4,5,6,7,junk"]
    rows = [(i, "f", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")
    got = {r.line_id for r in ingest_report_lines(lines).select("line_id").collect()}
    assert got == {i for i, t in enumerate(texts) if _valid_by_rule(t)}
