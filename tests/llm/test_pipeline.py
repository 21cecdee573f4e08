"""The corpus pipeline: its result alone gives the training sequences."""

import os
import re
from collections import Counter, defaultdict

import corpus_pipeline
from roadwatch.llm.packing import best_fit


def _sequences(rows):
    """The pieces of every sequence in order, after checking that they fill it without gaps."""
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.sequence, r.place)):
        assert row.place == sum(r.n_tokens for r in found[row.sequence])
        found[row.sequence].append(row)
        assert sum(r.n_tokens for r in found[row.sequence]) <= row.sequence_length
    return found


def test_mixed_sizes_open_several_lengths():
    pieces = sorted([7000] * 5 + [3000] * 20 + [900] * 200 + [50] * 2000, reverse=True)
    _, _, lengths = best_fit(pieces)
    assert len(set(lengths)) >= 3 and sum(pieces) > 0.9 * sum(lengths)


def test_the_pipeline_returns_texts_in_sequences(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    sequences = _sequences(rows)
    assert sequences and all(row.text for row in rows)
    originals = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    words = lambda text: Counter(text.split())
    assert all(words(row.text) <= words(originals[row.doc_id]) for row in rows)
    empty = os.path.join(scratch, "documents.parquet")
    spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0).write.parquet(empty)
    assert corpus_pipeline.run(spark, scratch).count() == 0
