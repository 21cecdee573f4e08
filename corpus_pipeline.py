"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns the
next ones; ``run`` writes every stage's result as Parquet to the folder in
``spark.checkpoint.dir`` and reads it back, so a lost executor never repeats
more than one stage.  The last stage returns the training sequences: which piece
of text has which place in which sequence.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.line_dedup import remove_shared_lines
from roadwatch.llm.mixing import mixed_documents
from roadwatch.llm.near_duplicates import keep_first_of_group
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.quality import WEB_POLICY, keep_passing
from roadwatch.plans.tables import table_path
from roadwatch.session import ensure_checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the web policy rejects."""
    return keep_passing(docs, WEB_POLICY)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that many sources share; ``n_chars`` follows the text."""
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_first_of_group(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = posixpath.join(ensure_checkpoint_dir(spark), f"corpus-pipeline-{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
