"""Secrets in texts, judged by how widely each one is used.

Texts are scanned for credentials of known form and for random-looking
tokens.  The hashes of all candidates are then counted over the whole corpus:
one that many owners hold is an example copied from documentation, one that a
single owner or a few hold looks live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import ensure_checkpoint_dir, ship_package

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGNED = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
MIN_ASSIGNED = 6
# A shorter run cannot reach the length from a later start, so these two state it at once.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
RANDOM_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{24,}")
MIN_ENTROPY = 3.8
SCAN_TYPE = "array<struct<kind:int,start:int,end:int,secret:string>>"


def looks_random(token: str) -> bool:
    """Has lower case, upper case and digits, spread like random characters."""
    if not (re.search("[a-z]", token) and re.search("[A-Z]", token) and re.search("[0-9]", token)):
        return False
    n = len(token)
    return -sum(c / n * math.log2(c / n) for c in Counter(token).values()) >= MIN_ENTROPY


def find_secrets(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Kind, start, end (in characters) and value of every candidate."""
    known = []
    for m in ASSIGNED.finditer(text):
        if len(m[2]) >= MIN_ASSIGNED:
            known.append((0, m.start(), m.end(), m[2]))
    known += [(1, m.start(), m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    known += [(2, m.start(), m.end(), m[0]) for m in HEX_RUN.finditer(text)]
    yield from known
    # Both lists are in order, so one pass finds the tokens that no known secret overlaps.
    spans = sorted((start, end) for _, start, end, _ in known)
    passed, known_end = 0, 0
    for m in RANDOM_TOKEN.finditer(text):
        while passed < len(spans) and spans[passed][0] < m.end():
            known_end = max(known_end, spans[passed][1])
            passed += 1
        if known_end <= m.start() and looks_random(m[0]):
            yield 3, m.start(), m.end(), m[0]


def _scan(docs: DataFrame, id_col: str, owner_col: str, text_col: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)

    @F.pandas_udf(SCAN_TYPE)
    def scan(texts: pd.Series) -> pd.Series:
        hashed = lambda secret: hashlib.sha256(secret.encode("utf-8", "surrogatepass")).hexdigest()
        return pd.Series([[{"kind": k, "start": a, "end": b, "secret": hashed(s)} for k, a, b, s in find_secrets(t or "")]
                          for t in texts], dtype=object)

    return docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{owner_col}`").cast("string").alias("owner"),
        scan(F.col(f"`{text_col}`").cast("string")).alias("found")).checkpoint()


def _judged(scanned: DataFrame, max_owners: int) -> DataFrame:
    found = scanned.select("row_id", "id", "owner", F.inline("found"))
    # Each repository and owner counts once for a secret, however often it holds it.
    use = found.select("secret", F.coalesce(F.col("id").cast("string"), F.lit("")).alias("repository"),
                       F.coalesce("owner", F.lit("")).alias("owner")).distinct()
    owners = use.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("n")).groupBy("secret").agg(
        F.count(F.lit(1)).alias("n_owners"))
    repositories = use.groupBy("secret", "repository").agg(F.count(F.lit(1)).alias("n")).groupBy("secret").agg(
        F.count(F.lit(1)).alias("n_repositories"))
    return found.join(owners.join(repositories, "secret"), "secret").withColumn("live", F.col("n_owners") <= max_owners)


def _kind_name():
    return F.get(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))


def scan_secrets(docs: DataFrame, max_owners: int = 3, id_col: str = "doc_id", owner_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """Every candidate secret with its use in the corpus.

    Columns: ``id_col``, ``kind``, ``start`` and ``end`` (characters, end
    exclusive), ``secret_sha256``, ``n_repositories`` (distinct ids that hold
    it), ``n_owners``, and ``live``: true if at most ``max_owners`` hold it.
    Secrets themselves are never returned.

    Null and empty texts have none; null ids and owners count as one each.
    An empty table gives an empty result.
    """
    found = _judged(_scan(docs, id_col, owner_col, text_col), max_owners)
    return found.select(F.col("id").alias(id_col), _kind_name().alias("kind"), "start", "end",
                        F.col("secret").alias("secret_sha256"), "n_repositories", "n_owners", "live")


def secret_spans(docs: DataFrame, max_owners: int = 3, id_col: str = "doc_id", owner_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """One row per document with the spans to mask, in order.

    Columns: ``id_col`` and ``spans``, an array of ``kind``, ``start`` and
    ``end``.  Credentials of known form are always listed; random-looking
    tokens only if they look live.
    """
    scanned = _scan(docs, id_col, owner_col, text_col)
    masked = _judged(scanned, max_owners).where((F.col("kind") < KINDS.index("token")) | F.col("live"))
    spans = masked.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    named = F.transform(F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>")), lambda s: F.struct(
        F.get(F.array(*[F.lit(k) for k in KINDS]), s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.select("row_id", "id").join(spans, "row_id", "left").select(F.col("id").alias(id_col), named.alias("spans"))
