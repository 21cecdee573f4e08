"""Mixing of document sources to target weights.

Every source gets a target number of words.  The mix is a schedule of slots
of equal length in words.  Points of the golden-ratio sequence, which fill the
unit interval evenly, are mapped through the cumulative targets to sources, so
every stretch of the schedule has the sources in about their target shares.
The documents of a source, shuffled and laid end to end, are cut into blocks
of the slot length, and a source's n-th slot takes its n-th block; a source
whose target exceeds its size starts again from its first block.

Only built-in operations are used.  Ranks and running sums are taken inside
buckets of a source and continued across them from the buckets' totals, so a
source that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.text import n_words, nested
from roadwatch.session import ensure_checkpoint_dir

SLOT_WORDS = 256
# The golden ratio's fraction as a multiple of 2 ** -32, and that many bits' mask.
GOLDEN = 2654435769
LOW_BITS = (1 << 32) - 1
# Documents of a source are shuffled into this many buckets, slots into runs of this length.
SHUFFLE_BUCKETS = 1024
SLOT_RUN = 1 << 12
# Cells of the unit interval in which slots look up their source.
CELLS = 1 << 12


def _sum_before(rows: DataFrame, bucket: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows of the same source."""
    rows = rows.withColumn("amount", amount)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("source_key", bucket).agg(F.sum("amount").alias("in_bucket"))
    totals = totals.select("source_key", bucket, F.coalesce(
        F.sum("in_bucket").over(earlier(Window.partitionBy("source_key").orderBy(bucket))), F.lit(0)).alias("buckets_before"))
    inside = F.coalesce(F.sum("amount").over(earlier(Window.partitionBy("source_key", bucket).orderBy(*order))), F.lit(0))
    return (
        rows.withColumn("inside", inside).join(totals, ["source_key", bucket])
        .withColumn(name, F.col("inside") + F.col("buckets_before"))
        .drop("amount", "inside", "buckets_before")
    )


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources weights in turn, by name, a null name last.

    ``sources`` has one row per source, so one task orders them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, (F.row_number().over(by_name) - 1) % len(weights)))


def source_targets(sources: DataFrame, share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """Add each source's ``target`` in words.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    Together the targets are ``share`` times all words (``max_passes`` times
    at most), split by weight.  No target exceeds ``max_passes`` times its
    source's size; what that leaves over goes to the other sources by weight.
    """
    limit = F.col("source_size") * F.lit(float(max_passes))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(min(share, max_passes)))
    # Words per unit of weight, were all sources with a smaller limit filled;
    # this is largest where the first source stays below its limit.
    level = (budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    leveled = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return leveled.withColumn("target", F.least(limit, F.col("level") * F.col("weight"))).drop("level")


def _slots(sources: DataFrame, slot_words: int) -> DataFrame:
    """``slot``, ``source_key`` and ``block``: the schedule of the mix.

    A source for which the sequence has too few points gets its last slots
    at the end.
    """
    spark = sources.sparkSession
    needed = F.ceil(F.floor("target") / slot_words)
    n_slots = sources.agg(F.sum(needed)).first()[0] or 0
    upto = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(Window.partitionBy())
    spans = sources.where("target > 0").select(
        "source_key", ((upto - F.col("target")) / total).alias("low"), (upto / total).alias("high"))
    cells = spans.select("*", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    # The low 31 bits of the slot keep the product within 64.
    turned = (F.col("slot").bitwiseAND(F.lit(LOW_BITS >> 1)) * F.lit(GOLDEN)).bitwiseAND(F.lit(LOW_BITS))
    points = spark.range(n_slots).select(F.col("id").alias("slot")).withColumn("point", turned / F.lit(float(LOW_BITS + 1)))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").where("point >= low AND point < high").select(
        "source_key", "slot", F.floor(F.col("slot") / SLOT_RUN).alias("run"))
    ranked = _sum_before(drawn, "run", ["slot"], F.lit(1).cast("long"), "block").select("slot", "source_key", "block")
    counts = drawn.groupBy("source_key").agg(F.count(F.lit(1)).alias("n"))
    short = sources.join(counts, "source_key", "left").select(
        "source_key", "source_no", F.coalesce("n", F.lit(0)).alias("n"), needed.alias("needed")).where("n < needed")
    n_sources = sources.count()
    last = short.select("source_key", "source_no", "n", F.explode(F.sequence("n", F.col("needed") - 1)).alias("block")).select(
        (F.lit(n_slots) + (F.col("block") - F.col("n")) * n_sources + F.col("source_no")).alias("slot"), "source_key", "block")
    return ranked.union(last)


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    source, text = F.col(f"`{source_col}`").cast("string"), F.col(f"`{text_col}`")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(f"`{id_col}`").alias("id"), source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        n_words(text).alias("size"), F.xxhash64(text).alias("text_hash"))
    return rows.checkpoint()


def _sources(rows: DataFrame, weights: tuple[float, ...], share: float, max_passes: int) -> DataFrame:
    sizes = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    numbered = repeating_weights(sizes, weights).withColumn(
        "source_no", F.row_number().over(Window.orderBy("source_key")).cast("long") - 1)
    return source_targets(numbered, share, max_passes).checkpoint()


def _schedule(rows: DataFrame, sources: DataFrame, max_passes: int, slot_words: int, seed: int) -> DataFrame:
    shuffled = rows.where("size > 0").withColumn("shuffled", F.xxhash64(F.lit(seed), "id", "text_hash"))
    shuffled = shuffled.withColumn("bucket", F.pmod("shuffled", F.lit(SHUFFLE_BUCKETS)))
    laid = _sum_before(shuffled, "bucket", ["shuffled", "row_id"], F.col("size"), "start")
    laid = laid.join(sources.select("source_key", "source_size", F.floor("target").alias("words")), "source_key")
    # Where each pass over the source places the document, up to the target.
    passes = laid.select("*", F.explode(F.array(*[F.lit(i) for i in range(max_passes)])).alias("pass"))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    passes = passes.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), "words")).where("begin < end")
    blocks = F.sequence(F.floor(F.col("begin") / slot_words), F.floor((F.col("end") - 1) / slot_words))
    parts = passes.select("*", F.explode(blocks).alias("block"))
    first = F.greatest("begin", F.col("block") * slot_words)
    last = F.least("end", (F.col("block") + 1) * slot_words)
    return parts.join(_slots(sources, slot_words), ["source_key", "block"]).select(
        "slot", (first - F.col("block") * slot_words).alias("place"), "row_id", "id",
        (first - F.col("begin")).alias("first_word"), (last - first).alias("n_words"))


def mix_schedule(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 slot_words: int = SLOT_WORDS, seed: int = 0) -> DataFrame:
    """The mix in order: which words of which document each slot holds.

    Columns: ``slot``; ``place`` (of the part in its slot); ``id_col``;
    ``first_word`` and ``n_words`` (the part of the document).  Documents
    without words take no part.  See ``mix_shares`` for the other rules.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _measured(docs, id_col, text_col, source_col)
    parts = _schedule(rows, _sources(rows, weights, share, max_passes), max_passes, slot_words, seed)
    return parts.select("slot", "place", F.col("id").alias(id_col), "first_word", "n_words")


def _shares(docs: DataFrame, weights: tuple[float, ...], share: float, max_passes: int, id_col: str, text_col: str,
            source_col: str, slot_words: int, seed: int) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _measured(docs, id_col, text_col, source_col)
    sources = _sources(rows, weights, share, max_passes)
    taken = _schedule(rows, sources, max_passes, slot_words, seed).groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "row_id", "left").join(
        sources.select("source_key", "source_size", "target"), "source_key").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mix_shares(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               slot_words: int = SLOT_WORDS, seed: int = 0) -> DataFrame:
    """How much of every document the mix takes.

    Columns: ``id_col``; ``size`` (words); ``source_size`` and ``target`` of
    its source; ``taken`` (words the mix takes, repeats counted).  A source's
    words add up to its target, rounded down, and no word is taken more than
    ``max_passes`` times.

    ``weights`` are dealt in turn to the sources by name; documents without a
    source form one source, the last.  Null and blank texts have size 0.
    Every input row gives one row, and a run over the same rows gives the
    same totals per source.  An empty table gives an empty result.
    """
    shares = _shares(docs, weights, share, max_passes, id_col, text_col, source_col, slot_words, seed)
    return shares.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    slot_words: int = SLOT_WORDS, seed: int = 0) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns.

    At most one document of a source is taken in part; it counts as whole if
    at least half of it is taken.  Rows with the same id and text share
    evenly what is taken of them.
    """
    shares = _shares(docs, weights, share, max_passes, id_col, text_col, source_col, slot_words, seed)
    times = shares.where("taken > 0").groupBy("id", "text_hash").agg(
        F.floor(F.sum("taken") / F.sum("size") + 0.5).cast("int").alias("times")).where("times > 0")
    rows = nested(docs, F.col(f"`{id_col}`").alias("row_key"), F.xxhash64(F.col(f"`{text_col}`")).alias("row_text"))
    taken = rows.join(times, F.col("row_key").eqNullSafe(F.col("id")) & (F.col("row_text") == F.col("text_hash")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
