"""Hand-worked cases of the three enforcement rules, batch and split.

Each case lists input reports in arrival order and the expected rows of
each output; an output a case does not list must be empty.
"""

import pytest

from roadwatch import accidents, avg_speed_fines, speed_fines
from tests.helpers import bag, parse_rows, reports_df

CASES = {
    # Radar boundary: 90 is not fined, 91 is; duplicates are fined twice.
    "radar_boundary": dict(
        reports="""
0,1,89,0,1,0,10,52800
30,1,90,0,1,0,10,56000
60,1,91,2,3,0,11,60000
60,1,91,2,3,0,11,60000
90,2,100,3,4,1,70,369600""",
        speed="60,1,2,11,0,91\n60,1,2,11,0,91\n90,2,3,70,1,100",
    ),
    # Running fines; segments 51 and 57 do not count (350/5, 390/6, 400/7).
    "running_fines": dict(
        reports="""
0,10,10,1,1,0,51,269280
30,10,70,1,1,0,52,274560
60,10,70,1,1,0,53,279840
90,10,70,1,1,0,54,285120
120,10,70,1,1,0,55,290400
150,10,70,1,1,0,56,295680
180,10,40,1,1,0,56,297000
210,10,10,1,1,0,56,297500
240,10,90,1,1,0,57,300960""",
        avg="30,150,10,1,0,70\n30,180,10,1,0,65",
    ),
    # Truncation (60.8 is not fined), reverse travel, interleaved vehicles.
    "truncation": dict(
        reports="""
0,11,61,0,1,0,52,274560
1,12,62,3,1,1,56,295680
30,11,61,0,1,0,53,279840
31,12,62,3,1,1,55,290400
60,11,61,0,1,0,54,285120
61,12,62,3,1,1,54,285120
90,11,61,0,1,0,55,290400
91,12,62,3,1,1,53,279840
120,11,60,0,1,0,56,295680
121,12,61,3,1,1,52,274560""",
        avg="1,121,12,3,1,61",
    ),
    # Five zone reports but no segment 54: no fine.
    "missing_segment": dict(
        reports="""
0,13,80,0,1,0,52,274560
30,13,80,0,1,0,53,279840
60,13,80,0,1,0,53,283000
90,13,80,0,1,0,55,290400
120,13,80,0,1,0,56,295680""",
    ),
    # Trips merge; the first xway and dir stick.
    "trips_merge": dict(
        reports="""
0,14,70,1,1,0,52,274560
30,14,70,1,1,0,53,279840
9000,14,80,2,1,1,56,295680
9030,14,80,2,1,1,55,290400
9060,14,80,2,1,1,54,285120
90000,14,10,3,1,1,52,274560""",
        avg="0,9060,14,1,0,76\n0,90000,14,1,0,65",
    ),
    # The window slides: five stops give two alerts, three give none.
    "sliding_window": dict(
        reports="""
0,20,0,1,2,0,7,37000
1,21,0,1,2,0,7,37000
30,20,0,1,2,0,7,37000
31,21,0,1,2,0,7,37000
60,20,0,1,2,0,7,37000
61,21,0,1,2,0,7,37000
90,20,0,1,2,0,7,37000
120,20,0,1,2,0,7,37000""",
        acc="0,90,20,1,7,0,37000\n30,120,20,1,7,0,37000",
    ),
    # Moving does not reset the run; the last stop's attributes win.
    "moving_between_stops": dict(
        reports="""
0,22,0,1,2,0,7,37000
30,22,0,1,2,0,7,37000
60,22,50,1,2,0,7,39000
5000,22,0,1,2,0,7,37000
9000,22,0,3,4,1,8,37000""",
        acc="0,9000,22,3,8,1,37000",
    ),
    # A stop at another position breaks the run.
    "other_position": dict(
        reports="""
0,23,0,1,2,0,7,37000
30,23,0,1,2,0,7,37000
60,23,0,1,2,0,7,37000
90,23,0,1,2,0,7,37001
120,23,0,1,2,0,7,37000
150,23,0,1,2,0,7,37000
180,23,0,1,2,0,7,37000""",
    ),
    # Arrival order decides; times are min and max, not first and last.
    "arrival_order": dict(
        reports="""
90,24,0,1,2,0,7,37000
0,24,0,1,2,0,7,37000
60,24,0,1,2,0,7,37000
30,24,0,1,2,0,7,37000
45,24,0,1,2,0,7,38000
120,25,70,2,1,0,56,295680
0,25,70,1,1,0,52,274560
90,25,70,1,1,0,55,290400
30,25,70,1,1,0,53,279840
60,25,70,1,1,0,54,285120""",
        avg="0,120,25,2,0,70",
        acc="0,90,24,1,7,0,37000",
    ),
    # One vehicle in all three outputs; zeros count in the mean.
    "all_outputs": dict(
        reports="""
0,30,90,2,1,0,52,274560
30,30,90,2,1,0,53,279840
60,30,100,2,1,0,54,285120
90,30,90,2,1,0,55,290400
120,30,0,2,1,0,56,295680
150,30,0,2,1,0,56,295680
180,30,0,2,1,0,56,295680
210,30,0,2,1,0,56,295680""",
        speed="60,30,2,54,0,100",
        avg="0,120,30,2,0,74\n0,150,30,2,0,61",
        acc="120,210,30,2,56,0,295680",
    ),
}


def _expect(case, key):
    return bag(parse_rows(case.get(key, "")))


@pytest.mark.parametrize("split_rows", [2_000_000, 1, 2])
@pytest.mark.parametrize("name", sorted(CASES))
def test_case(spark, name, split_rows):
    case = CASES[name]
    reports = reports_df(spark, parse_rows(case["reports"]))
    assert bag(speed_fines(reports)) == _expect(case, "speed")
    assert bag(avg_speed_fines(reports, split_rows=split_rows)) == _expect(case, "avg")
    assert bag(accidents(reports, split_rows=split_rows)) == _expect(case, "acc")


def test_seq_gaps_and_partitioning_do_not_matter(spark):
    rows = parse_rows(CASES["arrival_order"]["reports"]) + parse_rows(CASES["all_outputs"]["reports"])
    seqs = [1000 + 7 * i for i in range(len(rows))]
    reports = reports_df(spark, rows, seqs).repartition(5)
    want_avg = bag(parse_rows("0,120,25,2,0,70\n0,120,30,2,0,74\n0,150,30,2,0,61"))
    want_acc = bag(parse_rows("0,90,24,1,7,0,37000\n120,210,30,2,56,0,295680"))
    assert bag(avg_speed_fines(reports)) == want_avg
    assert bag(accidents(reports)) == want_acc


def test_time_order_variant(spark):
    # Ordered by report time, vehicle 24 has no alert and 25 is fined on xway 1.
    reports = reports_df(spark, parse_rows(CASES["arrival_order"]["reports"]))
    assert bag(accidents(reports, order_by="time")) == bag([])
    assert bag(avg_speed_fines(reports, order_by="time")) == bag(parse_rows("0,120,25,1,0,70"))


def test_layout_joined_without_broadcast(spark):
    # A zero broadcast limit sends the hot-vehicle layout through a shuffle join.
    case = CASES["all_outputs"]
    reports = reports_df(spark, parse_rows(case["reports"]))
    assert bag(avg_speed_fines(reports, split_rows=1, max_broadcast_rows=0)) == _expect(case, "avg")
    assert bag(accidents(reports, split_rows=1, max_broadcast_rows=0)) == _expect(case, "acc")
