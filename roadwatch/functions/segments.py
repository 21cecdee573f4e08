"""Segment coverage as fixed-size bitmasks.

Average-speed control only asks *which* zone segments a vehicle has been
seen in, so the running set of segments is kept as a few 63-bit words
(one bit per zone segment) instead of a growing list.  ``bit_or`` over a
window or a group merges them, the state stays constant per vehicle, and
every expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 63


def word_count(lo: int, hi: int) -> int:
    """Number of 63-bit words that hold one bit per segment of [lo, hi]."""
    if hi < lo:
        raise ValueError(f"empty zone {lo}..{hi}")
    return (hi - lo) // WORD_BITS + 1


def word_names(lo: int, hi: int, prefix: str = "_w") -> list[str]:
    return [f"{prefix}{i}" for i in range(word_count(lo, hi))]


def segment_words(seg: str, lo: int, hi: int) -> list[Column]:
    """One word per 63 segments with the bit of column ``seg`` set (0 if outside)."""
    words = []
    for i in range(word_count(lo, hi)):
        first = lo + i * WORD_BITS
        last = min(hi, first + WORD_BITS - 1)
        words.append(
            F.expr(f"CASE WHEN {seg} BETWEEN {first} AND {last} THEN shiftleft(1L, {seg} - {first}) ELSE 0L END")
        )
    return words


def full_words(lo: int, hi: int) -> list[int]:
    """The word values of a vehicle that has been seen in every segment."""
    width = hi - lo + 1
    out = []
    for i in range(word_count(lo, hi)):
        bits = min(WORD_BITS, width - i * WORD_BITS)
        out.append((1 << bits) - 1)
    return out


def covers_zone(words: list[Column], lo: int, hi: int) -> Column:
    """True when the words show every segment of the zone."""
    cond = F.lit(True)
    for w, full in zip(words, full_words(lo, hi)):
        cond = cond & (w == F.lit(full).cast("long"))
    return cond


# Zones up to this many segments get their segment array from plain CASE
# expressions (kept in generated code); wider ones use a higher-order filter.
_INLINE_SEGMENTS = 64


def segments_from_words(words: list[str], lo: int, hi: int) -> Column:
    """Ascending array of the distinct segments whose bits are set in columns ``words``."""
    if hi - lo + 1 <= _INLINE_SEGMENTS:
        items = []
        for seg in range(lo, hi + 1):
            word, bit = words[(seg - lo) // WORD_BITS], (seg - lo) % WORD_BITS
            items.append(F.expr(f"CASE WHEN (shiftright({word}, {bit}) & 1L) = 1L THEN {seg} END"))
        return F.array_compact(F.array(*items))
    arr = ", ".join(words)
    return F.expr(
        f"filter(sequence({lo}, {hi}), s -> "
        f"(shiftright(element_at(array({arr}), CAST((s - {lo}) div {WORD_BITS} AS INT) + 1), "
        f"CAST((s - {lo}) % {WORD_BITS} AS INT)) & 1L) = 1L)"
    )


def words_from_segments(segments: str, lo: int, hi: int) -> list[Column]:
    """Words of a saved list of segments; repeats and out-of-zone values are ignored."""
    words = []
    for i in range(word_count(lo, hi)):
        first = lo + i * WORD_BITS
        last = min(hi, first + WORD_BITS - 1)
        words.append(
            F.expr(
                f"aggregate(filter({segments}, s -> s BETWEEN {first} AND {last}), 0L, "
                f"(acc, s) -> acc | shiftleft(1L, s - {first}))"
            )
        )
    return words
