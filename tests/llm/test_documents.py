"""Document operators against brute-force versions, on odd rows and empty tables."""

import random
import re
import time
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import near_duplicates as near
from roadwatch.llm import quality
from roadwatch.llm.packing import best_fit
from roadwatch.llm.secret_scan import find_secrets, looks_random

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_ablation_counts_from_bits(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (32,)], "failures long")
    got = {r.rule: (r.rejected, r.rejected_alone) for r in quality.rule_ablation(ledger, quality.BASE_POLICY).collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (2, 1)}
    with pytest.raises(ValueError):
        quality.policy_mask(quality.Policy("wrong", 1, ("no such rule",)))


def components(prints, distance):
    """Smallest place that each fingerprint reaches."""
    part = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            part[i] = min(part[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
    return part


def test_close_fingerprints_link_all_within_distance(spark):
    rng = random.Random(5)
    # A crowd around one fingerprint, chains of three-bit steps, and single ones.
    base = rng.getrandbits(63)
    prints = {base} | {base ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(150)}
    for _ in range(20):
        step = rng.getrandbits(63)
        for _ in range(4):
            prints.add(step)
            for bit in rng.sample(range(63), 3):
                step ^= 1 << bit
    prints = sorted(prints)
    points = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = near.close_fingerprints(points)
    found = {r.node: r.component for r in near.connected_components(links).collect()}
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links.collect())
    assert [found.get(p, p) for p in prints] == [prints[i] for i in components(prints, 3)]


def test_meetings_by_chance_grow_with_the_input(spark, monkeypatch):
    """Random fingerprints meet about as many others at every size, since cells become finer."""
    for exponent in range(5, 11):
        assert near.chance_meetings(10**exponent, near.best_n_groups(10**exponent, 3), 3) < 40
    # With dear meetings, small tables show it too.
    monkeypatch.setattr(near, "MEETING_COST", 4000)
    members = []
    for n in (5_000, 20_000):
        points = spark.range(n).select(F.xxhash64("id").alias("fingerprint"))
        members.append(near.shared_cells(points, 3).count())
        expected = n * near.chance_meetings(n, near.best_n_groups(n, 3), 3)
        assert expected / 2 < members[-1] < 2 * expected + 20
    assert members[1] < 8 * members[0]


def test_best_fit_fills_and_shrinks():
    placed, offsets, lengths = best_fit([60, 40, 30, 30, 4], (32, 64, 128))
    assert placed == [0, 0, 1, 1, 1] and offsets == [0, 60, 0, 30, 60] and lengths == [128, 64]


def test_secrets_equal_full_comparison_and_stay_fast():
    # Invented tokens and credentials in random order.
    rng = random.Random(6)
    letters = "ABCDEFGHJKMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789"
    token = lambda: "".join(rng.choices(letters, k=28))
    pieces = [lambda: f"secret={token()}", token, lambda: "AKIA" + "Q7" * 9, lambda: "deadbeef" * 4, lambda: f"token: {token()}/AKIA{'B2' * 9}"]
    text = " ".join(rng.choice(pieces)() for _ in range(300))
    found = list(find_secrets(text))
    known = [(a, b) for kind, a, b, _ in found if kind < 3]
    free = [m.span() for m in re.finditer(r"[A-Za-z0-9+/_-]{24,}", text)
            if looks_random(m[0]) and all(b <= m.start() or m.end() <= a for a, b in known)]
    assert free and [(a, b) for kind, a, b, _ in found if kind == 3] == free
    long, start = f"{text} " * 100, time.process_time()
    assert sum(1 for _ in find_secrets(long)) == 100 * len(found)
    assert time.process_time() - start < 20
