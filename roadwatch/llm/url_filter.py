"""URL filtering with a bit-parallel wildcard automaton.

All glob patterns are packed into one Shift-And bit mask over several 64-bit
words: a bit for every position in a pattern, an extra self-loop where a ``*``
stands.  One pass over the characters of a batch of URLs then runs all
patterns on all URLs at once.

A URL is matched in canonical form, ``.host#path``: the host in lower case,
without scheme, port separator, query or fragment.  Neither part can hold a
``#``, so a pattern can tell host and path apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text import ascii_lower, whole_text
from roadwatch.llm.url_patterns import HARMLESS_HOSTS, UNWANTED_HOSTS
from roadwatch.session import ship_package


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, from a path prefix on."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{self.host}#{self.path}*"


DEFAULT_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)
# Canonical URLs to block where no rule fits, and those of them to allow all the same.
BLOCKED_PATTERNS = tuple(f"{host}#*" for hosts in UNWANTED_HOSTS.values() for host in hosts)
EXEMPT_PATTERNS = tuple(f"{host}#*" for host in HARMLESS_HOSTS)
# Bytes that a pattern's special characters stand for.
BYTES_OF = {ord("?"): range(256), ord("^"): b".-"}
# URLs read side by side; their states then stay in the processor's cache.
URLS_AT_ONCE = 1024


class GlobAutomaton:
    """Glob patterns (``*`` any text, ``?`` any byte, ``^`` a dot or hyphen) as Shift-And masks."""

    def __init__(self, patterns: tuple[str, ...]):
        start = loops = 0
        steps = [0] * 256
        self.ends: list[int] = []
        bit = 0
        for pattern in patterns:
            start |= 1 << bit
            for byte in pattern.encode():
                if byte == ord("*"):
                    loops |= 1 << bit
                    continue
                bit += 1
                for b in BYTES_OF.get(byte, (byte,)):
                    steps[b] |= 1 << bit
            self.ends.append(bit)
            bit += 1
        n = max(1, -(-bit // 64))
        pack = lambda mask: np.frombuffer(mask.to_bytes(8 * n, "little"), "<u8")
        self.start, self.loops, self.steps = pack(start), pack(loops), np.stack([pack(s) for s in steps])

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, a column for each pattern: whether all of the text matches."""
        length = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-length, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(length) - length)[order]
        state = np.tile(self.start, (len(texts), 1))
        # Texts still being read come first; ``running[i]`` of them have more than i bytes.
        longest = int(length.max(initial=0))
        running = len(texts) - np.searchsorted(np.sort(length), np.arange(longest), side="right")
        for i, n in enumerate(running):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.steps[data[begin[:n] + i]]) | (now & self.loops)
        found = np.empty((len(texts), len(self.ends)), bool)
        for column, end in enumerate(self.ends):
            found[order, column] = (state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1)
        return found


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.regexp_extract(whole_text(url), r"^[\s\S]*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The path after the host, up to a ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(whole_text(url), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES,
               blocked: tuple[str, ...] = BLOCKED_PATTERNS, id_col: str = "page_id", url_col: str = "url",
               exempt: tuple[str, ...] = EXEMPT_PATTERNS) -> DataFrame:
    """Allow or block every URL.

    Columns: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``
    (``allow`` or ``block``).  The longest rule that fits decides; where none
    does, ``rule`` is null and a match of a ``blocked`` pattern blocks, unless
    an ``exempt`` pattern matches too.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Every row gives one row; an empty table gives an empty result.
    """
    ship_package(pages.sparkSession)
    by_length = tuple(sorted(rules, key=lambda r: (-len(r.name), r.name)))

    @F.pandas_udf("rule string, verdict string")
    def judge(canonical: pd.Series) -> pd.DataFrame:
        automaton = GlobAutomaton(tuple(r.pattern for r in by_length) + tuple(blocked) + tuple(exempt))
        urls = [u.encode("utf-8", "surrogatepass") for u in canonical]
        found = np.concatenate([automaton.matches(urls[i:i + URLS_AT_ONCE]) for i in range(0, max(1, len(urls)), URLS_AT_ONCE)])
        fits, unwanted, harmless = np.split(found, [len(by_length), len(by_length) + len(blocked)], axis=1)
        spam = unwanted.any(axis=1) & ~harmless.any(axis=1)
        first = np.where(fits.any(axis=1), fits.argmax(axis=1) if by_length else -1, -1)
        return pd.DataFrame({
            "rule": [by_length[i].name if i >= 0 else None for i in first],
            "verdict": [by_length[i].verdict if i >= 0 else "block" if s else "allow" for i, s in zip(first, spam)],
        })

    urls = pages.select(F.col(f"`{id_col}`").alias(id_col), url_host(F.col(f"`{url_col}`")).alias("host"),
                        url_path(F.col(f"`{url_col}`")).alias("path"))
    judged = urls.withColumn("judged", judge(F.concat(F.lit("."), "host", F.lit("#"), "path")))
    return judged.select(id_col, "host", "path", "judged.rule", "judged.verdict")
