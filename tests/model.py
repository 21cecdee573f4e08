"""A plain sequential statement of the enforcement rules, for comparison.

Reports are processed one at a time in the given order, with per-vehicle
state exactly as the rules describe.  Small inputs only.
"""

from __future__ import annotations

from collections import defaultdict, deque


def trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def model(reports, speed_limit=90, zone=(52, 56), avg_limit=60, size=4, zone_state=None, stop_state=None):
    """reports: (seq, time, vid, speed, xway, lane, dir, seg, pos) tuples in arrival order."""
    lo, hi = zone
    speed, avg, acc = [], [], []
    summary = dict(zone_state or {})
    stops = defaultdict(lambda: deque(maxlen=size))
    for vid, saved in (stop_state or {}).items():
        for item in saved:
            stops[vid].append(item)
    for seq, time, vid, spd, xway, lane, dr, seg, pos in reports:
        if spd > speed_limit:
            speed.append((time, vid, xway, seg, dr, spd))
        if lo <= seg <= hi:
            s = summary.get(vid)
            if s is None:
                s = dict(min=time, max=time, sum=0, n=0, xway=xway, dir=dr, segs=set())
                summary[vid] = s
            s["min"], s["max"] = min(s["min"], time), max(s["max"], time)
            s["sum"] += spd
            s["n"] += 1
            s["segs"].add(seg)
            mean = trunc_div(s["sum"], s["n"])
            if s["segs"] >= set(range(lo, hi + 1)) and mean > avg_limit:
                avg.append((s["min"], s["max"], vid, s["xway"], s["dir"], mean))
        if spd == 0:
            w = stops[vid]
            w.append((time, pos))
            if len(w) == size and len({p for _, p in w}) == 1:
                ts = [t for t, _ in w]
                acc.append((min(ts), max(ts), vid, xway, seg, dr, pos))
    return speed, avg, acc


def intermediate(reports, zone=(52, 56), size=4):
    """What the rules see at every report: running zone stats, zone averages and stop windows.

    Each vehicle's earlier reports are looked up afresh, with no state carried.
    """
    lo, hi = zone
    stats, averages, windows = [], [], []
    for i, (seq, time, vid, spd, *_, seg, pos) in enumerate(reports):
        seen = [r for r in reports[:i + 1] if r[2] == vid]
        if lo <= seg <= hi:
            inside = [r for r in seen if lo <= r[7] <= hi]
            times, total = [r[1] for r in inside], sum(r[3] for r in inside)
            first, segments = inside[0], tuple(sorted({r[7] for r in inside}))
            stats.append((seq, vid, min(times), max(times), total, len(inside), first[4], first[6], segments))
            if len(segments) == hi - lo + 1:
                averages.append((seq, min(times), max(times), vid, first[4], first[6], trunc_div(total, len(inside))))
        if spd == 0:
            last = [r for r in seen if r[3] == 0][-size:]
            times, places = [r[1] for r in last], [r[8] for r in last]
            windows.append((seq, vid, len(last), min(times), max(times), min(places), max(places)))
    return stats, averages, windows
