"""Hand-worked trips and incidents."""

import random

from roadwatch.operators.incidents import accident_clusters, accident_warnings
from roadwatch.operators.tolls import segment_tolls
from roadwatch.operators.trips import shared_vehicle_ids, vehicle_trips
from tests.helpers import bag, reports_df


def _at(vid, direction, time, pos):
    return (time, vid, 50, 1, 1, direction, pos // 5280, pos)


def test_trips_split_after_the_gap_and_join_across_hours(spark):
    # Vehicle 1 drives a mile over a full hour's end; exactly 120 seconds do not split.
    rows = [_at(1, 0, 3540, 0), _at(1, 0, 3660, 5280), _at(1, 0, 3781, 9000), _at(2, 1, 3500, 10), _at(2, 0, 3500, 10)]
    got = bag(vehicle_trips(reports_df(spark, rows[::-1])))
    assert got == bag([(1, 1, 0, 3540, 3660, 0, 5280, 2, 30.0), (1, 1, 0, 3781, 3781, 9000, 9000, 1, None),
                       (2, 1, 1, 3500, 3500, 10, 10, 1, None), (2, 1, 0, 3500, 3500, 10, 10, 1, None)])
    assert bag(shared_vehicle_ids(reports_df(spark, rows))) == bag([(2, 2, 2, 2)])


def test_trips_of_late_repeated_and_incomplete_reports(spark):
    # Within a second arrival decides, whatever the size of seq; reports without a time are a trip of their own.
    rows = [_at(1, 0, 130, 400), _at(1, 0, 10, 100), _at(1, 0, 10, 200), _at(1, 0, 130, 300), _at(1, 0, 70, 900),
            (None, 1, 50, 1, 1, 0, 0, 7), (None, 1, 50, 1, 1, 0, 0, 8), (5, None, 50, None, 1, 0, 0, 9), (6, None, 50, None, 1, 0, 0, None)]
    seqs = [2**62, 2**62 + 1, -5, 3, 4, 5, 6, 7, 8]
    numbered = [(seq, *row) for seq, row in zip(seqs, rows)]
    reports = spark.createDataFrame(
        numbered + numbered[1:3], "seq long, time long, vid int, speed int, xway int, lane int, dir int, seg int, pos int")
    got = vehicle_trips(reports).drop("travel_mph")
    assert bag(got) == bag([(1, 1, 0, 10, 130, 200, 400, 7), (1, 1, 0, None, None, None, None, 2), (None, None, 0, 5, 6, 9, None, 2)])
    assert vehicle_trips(reports.limit(0)).count() == 0


def _tolls(reports, free):
    """The tolls by their definition, one entry at a time."""
    found, last = [], {}
    for seq, time, vid, speed, xway, _, direction, seg, _ in sorted((r for r in reports if r[1] is not None), key=lambda r: (r[1], r[0])):
        before = last.get((vid, xway, direction))
        last[vid, xway, direction] = time, seg
        if before and time - before[0] <= 120 and before[1] == seg and seg is not None:
            continue
        there = [r for r in reports if r[1] is not None and time - 300 <= r[1] < time and (r[4], r[6], r[7]) == (xway, direction, seg)]
        vehicles = len({r[2] for r in there})
        speeds = sum(r[3] or 0 for r in there) // len(there) if there else None
        toll = 2 * (vehicles - free) ** 2 if vehicles > free and speeds < 40 else 0
        found.append((seq, time, vid, xway, direction, seg, vehicles, speeds, toll))
    return found


def test_tolls_around_full_hours_with_repeated_and_incomplete_reports(spark):
    chance = random.Random(3)
    rows = [(seq, 3600 * chance.randrange(-1, 3) + chance.randrange(-700, 700), chance.choice([0, 0, 1, 2, 3, None]), chance.randrange(70),
             1, 1, chance.randrange(2), chance.choice([4, 4, 5, None]), 0) for seq in range(600)]
    # A vehicle that stays in a segment from one hour to the next, reports without a time or speed, and rows that come twice.
    rows += [(600 + i, 6000 + 100 * i, 9, 10, 2, 1, 0, 7, 0) for i in range(20)] + [(620, 7205, 8, 10, 2, 1, 0, 7, 0)]
    rows += [(621, None, 1, 10, 1, 1, 0, 4, 0), (622, 3590, 4, None, 1, 1, 0, 4, 0), (623, 3590, 4, 20, 1, 1, 0, 4, 0)]
    rows += rows[100:120]
    reports = spark.createDataFrame(rows, "seq long, time long, vid int, speed int, xway int, lane int, dir int, seg int, pos int")
    assert bag(segment_tolls(reports, free=1)) == bag(_tolls(rows, free=1))
    assert segment_tolls(reports.limit(0)).count() == 0


def _stops(vid, start, pos=53_000):
    return [(start + 30 * i, vid, 0, 1, 1, 0, pos // 5280, pos) for i in range(4)]


def test_incidents_and_warnings(spark):
    # Alerts of 100-190 and 190-280 share a second; the one of 281-371 does not.
    rows = _stops(1, 100) + _stops(2, 190) + _stops(3, 281)
    rows += [_at(7, 0, 150, 6 * 5280), _at(7, 0, 130, 10 * 5280), _at(8, 0, 150, 5 * 5280), _at(9, 1, 150, 10 * 5280),
             _at(5, 0, 99, 10 * 5280), _at(6, 0, 371, 9 * 5280)]
    reports = reports_df(spark, rows)
    assert bag(accident_clusters(reports)) == bag([(1, 0, 10, 53_000, 100, 280, 2, 2), (1, 0, 10, 53_000, 281, 371, 1, 1)])
    place = (1, 0, 10, 53_000)
    assert bag(accident_warnings(reports)) == bag([(*place, 100, 7, 130), (*place, 281, 6, 371)])
