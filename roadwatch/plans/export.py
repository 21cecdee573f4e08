"""Writing the three enforcement outputs as headerless CSV."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadwatch.schemas import OUTPUT_DDL, OUTPUT_FILES
from roadwatch.streaming.store import batch_folders, has_batches


def output_path(out_dir: str, name: str) -> str:
    """Location of output ``name`` (speedfines, avgspeedfines, accidents)."""
    return posixpath.join(out_dir.rstrip("/"), OUTPUT_FILES[name])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV lines ending in a line feed.

    An earlier output at ``path`` is replaced (Spark's overwrite mode); an
    empty result still writes the output folder.
    """
    df.write.mode("overwrite").option("header", "false").option("lineSep", "\n").csv(path)


def write_csv_counted(df: DataFrame, path: str) -> int:
    """``write_csv`` that also returns the number of rows written.

    The count is an observed metric of the write itself, so the output is
    neither computed twice nor read back.
    """
    observation = Observation("written")
    write_csv(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get["rows"])


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a written output back with its integer column types.

    Of a stream's output, only complete micro-batches are read.
    """
    path = output_path(out_dir, name)
    folders = batch_folders(spark, path) if has_batches(spark, path) else [path]
    if not folders:
        return spark.createDataFrame([], OUTPUT_DDL[name])
    return spark.read.schema(OUTPUT_DDL[name]).option("header", "false").option("mode", "FAILFAST").csv(folders)


def export(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write output ``name`` into ``out_dir`` and return it read back."""
    write_csv(df, output_path(out_dir, name))
    return read_output(df.sparkSession, out_dir, name)
