"""Removal of boilerplate: lines that appear on many sites.

The number of distinct sites of every line is estimated with HyperLogLog
sketches that merge in an aggregate.  Lines whose estimate lies near the
threshold are counted exactly; the others are decided by the estimate.  The
lines found are then cut from every document that holds them.

Only built-in operations are used.  A line that very many documents share is
summed in each task before it is shuffled, and the joins on line hashes can be
split by Spark's skew handling, since no group of a line's rows has to stay
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text import broadcast_if_small, nested, whole_text
from roadwatch.session import ensure_checkpoint_dir

# Sketches have 2 ** LG_K registers; the relative standard error is 1.04 / sqrt(2 ** LG_K).
LG_K = 12
ERROR = 1.04 / 2 ** (LG_K / 2)
# Estimates within this many standard errors of the threshold are checked exactly.
NEAR_ERRORS = 5
# Shorter lines repeat by chance: each character less doubles the sites that they must be found on.
SHORT_LINE_CHARS = 10
# Boilerplate is a shared line of which more than this share of the documents have mostly text of their own.
MIN_ORDINARY = 0.2


def _lines(docs: DataFrame, text_col: str, min_sites: int, *kept) -> DataFrame:
    """A row with ``place``, ``line_chars``, ``line_hash`` and ``needed`` for every line that can be boilerplate.

    ``needed`` is the number of sites that makes it a shared line.
    """
    each = docs.select(*kept, F.posexplode(F.split(whole_text(F.col(f"`{text_col}`")), "\n")).alias("place", "line"))
    line = F.trim("line")
    missing = F.greatest(F.lit(0), F.lit(SHORT_LINE_CHARS) - F.length(line))
    return each.where((F.length(line) >= SHORT_LINE_CHARS) | line.rlike(r"\p{L}")).select(
        *each.columns[:-1], F.length("line").alias("line_chars"), F.xxhash64(line).alias("line_hash"),
        (F.lit(min_sites) * F.pow(F.lit(2), missing)).cast("long").alias("needed"))


def shared_lines(docs: DataFrame, min_sites: int = 10, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Hashes (``line_hash``) of the lines found on ``min_sites`` sites or more.

    Spaces around a line do not count.  A line under ten characters needs twice
    as many sites for each character that it lacks ("Home": 64 times as many),
    and is never a shared line without a letter.  Documents without a site
    count as one site together.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col(f"`{site_col}`").cast("string")), F.lit("")).alias("site")
    lines = _lines(docs, text_col, min_sites, site)
    spread = lines.groupBy("line_hash", "needed").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_K)).alias("sites"))
    margin = 1 + NEAR_ERRORS * ERROR * F.col("needed")
    spread = spread.where(F.col("sites") >= F.col("needed") - margin).checkpoint()
    near = broadcast_if_small(spread.where(F.col("sites") <= F.col("needed") + margin))
    exact = (
        lines.join(near, "line_hash", "left_semi")
        .select("line_hash", "needed", "site").distinct()
        .groupBy("line_hash", "needed").agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= F.col("needed"))
    )
    return spread.where(F.col("sites") > F.col("needed") + margin).select("line_hash").union(exact.select("line_hash"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, copy_share: float = 0.8, id_col: str = "doc_id",
                        text_col: str = "text", site_col: str = "source", removed_col: str | None = None) -> DataFrame:
    """The documents without the lines that ``min_sites`` sites or more share.

    Columns stay as they are, except that the text loses the shared lines.
    With ``removed_col``, a column of that name tells how many were cut.

    Where shared lines make up more than ``copy_share`` of a text, it is either
    a short page of boilerplate or a copy of a widely copied document.  Lines
    that ordinary documents share as well are boilerplate and are cut; the
    others are what was copied and stay.  A document of which nothing would be
    left stays whole.  Null and blank texts stay as they are.  Every input row gives one row; an empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    key = (F.col(f"`{id_col}`").alias("key_id"), F.xxhash64(text).alias("key_text"))
    shared = broadcast_if_small(shared_lines(docs, min_sites, text_col, site_col).checkpoint())
    # Rows with the same id and text have the same lines, so their places agree.
    found = (
        _lines(docs, text_col, min_sites, *key, F.length(text).alias("chars")).join(shared, "line_hash")
        .groupBy("key_id", "key_text", "chars").agg(F.collect_set(F.struct("place", "line_hash", "line_chars")).alias("hits"))
    )
    own_chars = F.aggregate("hits", F.col("chars"), lambda rest, hit: rest - hit["line_chars"] - 1)
    found = found.select(F.col("key_id").alias("cut_id"), F.col("key_text").alias("cut_text"), "hits",
                         (own_chars >= (1 - copy_share) * F.col("chars")).alias("ordinary")).checkpoint()
    boilerplate = (
        found.select(F.col("ordinary").cast("int").alias("ordinary"), F.explode("hits.line_hash").alias("line_hash"))
        .groupBy("line_hash").agg(F.avg("ordinary").alias("share")).where(F.col("share") > MIN_ORDINARY)
        .select("line_hash").checkpoint()
    )
    mostly_shared = (
        found.where(~F.col("ordinary")).select("cut_id", "cut_text", F.inline("hits"))
        .join(broadcast_if_small(boilerplate), "line_hash", "left_semi")
        .groupBy("cut_id", "cut_text").agg(F.collect_set("place").alias("places"))
    )
    places = found.where("ordinary").select("cut_id", "cut_text", F.col("hits.place").alias("places")).union(mostly_shared)
    same = F.col("key_id").eqNullSafe(F.col("cut_id")) & (F.col("key_text") == F.col("cut_text"))
    rows = nested(docs, *key).join(places, same, "left")
    lines = F.split(F.col("row")[text_col], "\n")
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("places", i)), "\n")
    rows = rows.select("row", "places", F.when(F.col("places").isNotNull(), left).alias("left"))
    cut = F.col("left").rlike(r"[^\x20\x09-\x0D]")
    columns = [F.when(cut, F.col("left")).otherwise(F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c)
               for c in docs.columns]
    if removed_col:
        columns.append(F.when(cut, F.size("places")).otherwise(F.lit(0)).cast("long").alias(removed_col))
    return rows.select(*columns)
