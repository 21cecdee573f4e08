"""The training-data operators applied to a folder of stored tables.

Each function takes a SparkSession and a folder with the Parquet tables
``documents``, ``pages`` and ``embeddings``, and runs one operator over the
whole of its table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.bpe import encode_texts
from roadwatch.llm.html_extract import extract_main_text
from roadwatch.llm.language_model import score_texts
from roadwatch.llm.line_dedup import remove_shared_lines
from roadwatch.llm.mixing import mix_shares
from roadwatch.llm.near_duplicates import near_duplicates
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.quality import BASE_POLICY, WEB_POLICY, passes, quality_ledger
from roadwatch.llm.secret_scan import secret_spans
from roadwatch.llm.source_audit import audit_sources
from roadwatch.llm.text import broadcast_if_small
from roadwatch.llm.url_filter import judge_urls
from roadwatch.llm.vector_codes import compress_vectors
from roadwatch.llm.vector_search import exact_top_k
from roadwatch.plans.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measurements, failure bits and verdict."""
    ledger = quality_ledger(_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(WEB_POLICY).alias("kept"), "failures")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size and what a mix of all sources takes of it."""
    return mix_shares(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, max_passes=2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of up to 8,192 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without cross-site boilerplate, and the number of lines cut."""
    found = remove_shared_lines(_table(spark, tables_dir, "documents"), removed_col="n_removed_lines")
    return found.select("doc_id", "text", "n_removed_lines")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return exact_top_k(_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0", k=10, scale=1024)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(_table(spark, tables_dir, "pages"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = secret_spans(_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "token")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability; a seventh of them is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    found = score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code of 16 codebook entries, with its error and that of its label."""
    coded, codebooks = compress_vectors(_table(spark, tables_dir, "embeddings"), keep=["label"])
    coded = coded.checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).checkpoint()
    components = ",".join(map(str, codebooks.ravel().tolist()))
    same_label = coded["label"].eqNullSafe(by_label["label"])
    return coded.join(broadcast_if_small(by_label), same_label).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they give.

    The tokenizer file is ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_texts(_table(spark, tables_dir, "documents"), tokenizer)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which words."""
    return audit_sources(_table(spark, tables_dir, "documents"), min_docs=3, top_terms=200)
