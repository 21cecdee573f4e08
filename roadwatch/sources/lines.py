"""Raw report lines: ordered file scan, typed ingest and validation.

The feed arrives as headerless comma-separated text files.  Arrival order
is file name, then line number.  ``scan_report_lines`` reads a folder of
such files in parallel and still numbers every line exactly, however the
files are split into tasks.  ``ingest_report_lines`` validates and types
the lines; in strict mode one invalid line fails the whole run, otherwise
invalid lines are left out (``invalid_report_lines`` lists them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.lines import drop_trailing_cr, is_valid_report_line, report_values
from roadwatch.operators.blocks import DEFAULT_BROADCAST_ROWS, small_table
from roadwatch.operators.ordering import with_sum_before
from roadwatch.schemas import REPORT_FIELDS
from roadwatch.session import ensure_checkpoint_dir, hadoop_path


# Marks, in the schema, lines whose carriage return is already dropped.
_CR_DROPPED = "carriage_return_dropped"


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored raw lines: line_id (arrival order), file_name, line_no, line."""
    return spark.read.parquet(path).select("line_id", "file_name", "line_no", "line")


def relative_path(path: Column, folder: str) -> Column:
    """A file's encoded ``path`` relative to ``folder`` (scheme and authority ignored)."""
    base = folder.rstrip("/")
    if "://" in base:
        base = "/" + base.split("://", 1)[1].split("/", 1)[-1]
    elif base.startswith("file:"):
        base = base[len("file:"):]
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^.*?\Q" + base + r"\E/", "")


# Names in a folder that Spark's readers leave out: other than partition folders
# such as _day=1, those starting with "_", those starting with ".", and copies
# that are still being made.
_LEFT_OUT = ("_*", ".*", "*._COPYING_")
_NO_FEED = ("_SUCCESS", "_spark_metadata")


def reject_skipped_files(spark: SparkSession, folder: str, arriving: bool = False) -> None:
    """Fail if ``folder`` has files that Spark would silently leave out.

    That is every file whose own name, or that of a folder above it, starts
    with an underscore or a dot; it has to be renamed.  Spark's own markers
    are fine.  In a folder where files are ``arriving``, so are copies that
    are not finished (``.name.tmp`` and ``name._COPYING_``).
    """
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    _, files = hadoop_path(spark, folder)
    level = folder.rstrip("/")
    while files.globStatus(new_path(level + "/*")):
        for pattern in _LEFT_OUT:
            for status in files.globStatus(new_path(f"{level}/{pattern}")):
                name = status.getPath().getName()
                unfinished = name.endswith("._COPYING_") or (name.startswith(".") and name.endswith(".tmp"))
                if name in _NO_FEED or (name.startswith("_") and "=" in name) or (arriving and unfinished):
                    continue
                inside = files.listFiles(status.getPath(), True)
                if inside.hasNext():
                    raise ValueError(f"feed file would not be read, rename it: {inside.next().getPath()}")
        level += "/*"


def scan_lines_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``, read in one parallel pass.

    Columns: file_name (relative to ``folder``), split_start (byte offset of
    the file split the line was read in), split_row (rises with the line's
    place inside its split; comparable only within one split) and line
    (the raw text without its line feed; a trailing carriage return stays,
    and the ingest drops it).  Arrival order is (file_name, split_start,
    split_row); line numbers are not computed, which saves the counting
    pass of ``scan_report_lines``.
    """
    reject_skipped_files(spark, folder)
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(folder, lineSep="\n")
        .select(
            F.col("value").alias("_text"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("split_row"),
        )
    )
    return raw.select(
        relative_path(F.col("_path"), folder).alias("file_name"),
        "split_start",
        "split_row",
        F.col("_text").alias("line"),
    )


def scan_report_lines(spark: SparkSession, folder: str,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every line of every file under ``folder``, numbered within its file.

    Columns: seq (arrival order over the whole folder: file name, then line
    number), file_name (relative to ``folder``), line_no (1-based), line
    (without its line feed and without one trailing carriage return; blank
    lines are kept as empty strings).

    Files are read in parallel splits.  A line's number is the count of
    lines in earlier splits of its file plus its place in its own split: a
    small per-split table (one row per split, so about one per 128 MB of
    text) holds those offsets, so a large file is never read by a single
    task.  How Spark splits files depends on the executors it has just then,
    so the text is read once and stored in the checkpoint folder with its
    splits; counts and lines then always belong together.
    """
    return number_lines(scan_lines_by_split(spark, folder), max_broadcast_rows)


def number_lines(lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Number whole files' lines, given with the columns of ``scan_lines_by_split``.

    Returns the columns of ``scan_report_lines``.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    raw = lines.checkpoint()
    splits = raw.groupBy("file_name", "split_start").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("split_row").alias("_first")
    )
    in_file = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = with_sum_before(splits, ["file_name", "split_start"], F.col("_cnt"), "_all_off")
    offsets = numbered.select(
        "file_name",
        "split_start",
        "_first",
        F.coalesce(F.sum("_cnt").over(in_file), F.lit(0)).alias("_file_off"),
        "_all_off",
    )
    offsets, _ = small_table(offsets, max_broadcast_rows)
    local = F.col("split_row") - F.col("_first")
    return raw.join(offsets, ["file_name", "split_start"]).select(
        (F.col("_all_off") + local).alias("seq"),
        "file_name",
        (F.col("_file_off") + local + 1).cast("int").alias("line_no"),
        drop_trailing_cr(F.col("line")).alias("line", metadata={_CR_DROPPED: True}),
    )


def _line_text(lines: DataFrame) -> Column:
    """A line without its trailing carriage return, which is dropped only once."""
    text = F.col("line")
    return text if _CR_DROPPED in lines.schema["line"].metadata else drop_trailing_cr(text)


def _checked(lines: DataFrame, strict: bool) -> DataFrame:
    """Lines with their parsed values, filtered (or failing) on validity."""
    parsed = lines.withColumn("_text", _line_text(lines)).withColumn("_valid", is_valid_report_line(F.col("_text")))
    if strict:
        # The check lives in a filter so that column pruning cannot drop it.
        failure = F.raise_error(F.concat(F.lit("invalid report line: "), F.col("_text")))
        return parsed.where(F.when(F.col("_valid"), F.lit(True)).otherwise(failure))
    return parsed.where(F.col("_valid"))


def ingest_report_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed reports from raw lines.

    Keeps every column of ``lines`` except ``line`` and adds time (BIGINT),
    vid, speed, xway, lane, dir, seg and pos (INT).  With ``strict`` any
    invalid line fails the run, as a feed that must be clean requires;
    otherwise invalid lines are dropped.
    """
    checked = _checked(lines, strict)
    values = report_values(F.col("_text"))
    keep = [c for c in lines.columns if c != "line"]
    typed = [
        (v.cast("long") if name == "time" else v).alias(name)
        for name, v in zip(REPORT_FIELDS, values)
    ]
    return checked.select(*keep, *typed)


def reports_from_lines(lines: DataFrame, strict: bool = False, order_col: str = "line_id") -> DataFrame:
    """Typed reports in the report-table layout, ``seq`` taken from ``order_col``."""
    typed = ingest_report_lines(lines.select(order_col, "line"), strict)
    return typed.select(F.col(order_col).cast("long").alias("seq"), *REPORT_FIELDS)


def invalid_report_lines(lines: DataFrame) -> DataFrame:
    """The lines that the typed ingest rejects, all columns unchanged."""
    return lines.where(~is_valid_report_line(_line_text(lines)))
