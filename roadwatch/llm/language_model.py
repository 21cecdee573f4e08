"""Log-bilinear language model: training and scoring of whole texts.

The model predicts a word from the one before it.  Both are vectors; a score
is the product of the context word's vector, a transition matrix and the next
word's vector, plus the next word's bias.  It is trained with
noise-contrastive estimation against the unigram distribution.

For a model with one context word, the counts of neighbouring words hold all
that training needs.  Spark gathers them from every training text, and numpy
trains on their table, of a fixed size.  A matrix product then gives the
normalised log-probabilities of all words after all contexts.

The model's vocabulary is the most frequent words, the end of a text, and one
class for all other words.  Inside that class a word has its smoothed share of
the corpus counts, which are kept for every word and joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text import ascii_lower, words
from roadwatch.session import ensure_checkpoint_dir, ship_package

# Words the model tells apart; the last two classes are other words and the end of a text.
CLASSES = 512
OTHER, END = CLASSES - 2, CLASSES - 1
# Most words whose counts every task holds; the counts of the rest are joined.
COMMON_WORDS = 1 << 17
# Characters of text split into words at a time, which bounds a task's memory.
SLICE_CHARS = 1 << 20
DIMENSIONS = 32
NOISE_SAMPLES = 10
# Each context counts as seen this often more, before words in their overall shares.
PRIOR_PAIRS = 20.0
STEPS = 200


def train_log_bilinear(pairs: np.ndarray, dimensions: int = DIMENSIONS, noise_samples: int = NOISE_SAMPLES,
                       steps: int = STEPS, seed: int = 0) -> np.ndarray:
    """Log10 probabilities of every class (column) after every class (row).

    ``pairs[a, b]`` is how often ``b`` follows ``a``.  Training follows the
    expected noise-contrastive gradient over all counts, with Adam steps, and
    starts at the unigram distribution.
    """
    rng = np.random.default_rng(seed)
    n = len(pairs)
    total = max(pairs.sum(), 1.0)
    noise = (pairs.sum(axis=0) + 1.0) / (total + n)
    seen = pairs + PRIOR_PAIRS * noise
    seen /= seen.sum()
    expected_noise = noise_samples * np.outer(seen.sum(axis=1), noise)
    log_noise = np.log(noise_samples * noise)
    context, word = (rng.normal(0, 0.1, (n, dimensions)) for _ in range(2))
    parameters = [context, np.eye(dimensions), word, np.log(noise)]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        context, turn, word, bias = parameters
        turned = context @ turn
        data = 1 / (1 + np.exp(log_noise - (turned @ word.T + bias)))  # probability that a pair is no noise
        slope = seen * (1 - data) - expected_noise * data
        by_context = slope @ word
        gradients = [by_context @ turn.T, context.T @ by_context, slope.T @ turned, slope.sum(axis=0)]
        for p, g, m, s in zip(parameters, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    context, turn, word, bias = parameters
    scores = context @ turn @ word.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the training counts."""

    number: dict[bytes, int]  # of a common word, by falling count
    counts: np.ndarray  # of the common words
    n_tokens: int
    n_distinct: int
    n_texts: int

    def classes(self, numbers: np.ndarray) -> np.ndarray:
        """Model classes of word numbers; -1 is any other word."""
        return np.where((numbers < 0) | (numbers >= OTHER), OTHER, numbers)


def _slices(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in order, in slices of about ``SLICE_CHARS`` characters."""
    ends = texts.str.len().fillna(0).cumsum().to_numpy("int64")
    for _, part in texts.groupby(ends // SLICE_CHARS):
        yield part


def _tokens(texts: pd.Series, number: dict[bytes, int]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Words of each text; all numbers with -2 for an end; each text's length."""
    split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    length = np.array([len(w) + 1 for w in split], np.int64)
    numbers = np.fromiter((number.get(w, -1) for w in chain.from_iterable((*w, None) for w in split)), np.int64, length.sum())
    numbers[np.cumsum(length) - 1] = -2
    return split, numbers, length


def _class_pairs(numbers: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Classes of every token and of the token before it; a text starts after an end."""
    classes = np.where(numbers == -2, END, vocabulary.classes(numbers))
    return np.concatenate(([END], classes[:-1])), classes


def word_counts(docs: DataFrame, text: Column) -> DataFrame:
    """``word`` and its ``n`` in all texts, A-Z lower-cased."""
    raw = docs.select(F.explode(words(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return raw.groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def _common_from(counts: DataFrame, common_words: int) -> int:
    """The lowest count that at most ``common_words`` words reach.

    Counts are compared in steps of about 4 per cent, which keeps their table
    short whatever the corpus.
    """
    step = F.floor(F.log2("n") * 16).alias("step")
    steps = counts.groupBy(step).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect()
    lowest, reached = 1 << 62, 0
    for row in sorted(steps, key=lambda r: -r.step):
        reached += row.words
        if reached > common_words:
            break
        lowest = row.least
    return lowest


def _vocabulary(counts: DataFrame, n_texts: int, common_words: int) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("n") >= _common_from(counts, common_words)).select(F.encode("word", "UTF-8"), "n").collect()
    common = sorted(((bytes(word), n) for word, n in common), key=lambda c: (-c[1], c[0]))
    return Vocabulary({word: i for i, (word, _) in enumerate(common)},
                      np.array([n for _, n in common], np.int64), total + n_texts, distinct + (n_texts > 0), n_texts)


def _pair_counts(training: DataFrame, text: Column, shared) -> np.ndarray:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, total = shared.value, np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for texts in _slices(batch["text"]):
                _, numbers, _ = _tokens(texts, vocabulary.number)
                before, classes = _class_pairs(numbers, vocabulary)
                total += np.bincount(before * CLASSES + classes, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "n": total[pair]})

    counted = training.select(text.cast("string").alias("text")).mapInPandas(count, "pair long, n long")
    # One number for each pair of classes at most: the table's size does not depend on the corpus.
    table = counted.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[table["pair"].to_numpy("int64")] = table["n"]
    return pairs.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text",
                common_words: int = COMMON_WORDS) -> DataFrame:
    """Train on the rows where ``is_training`` holds, and score all rows.

    Columns: ``id_col``; ``is_training``; ``n_tokens``; ``n_known`` (tokens
    seen in training); ``train_tokens``; ``base_score`` and ``score``, the
    log10 probability of the text under add-one unigram counts and under the
    model.  Tokens are words with A-Z lower-cased and one end per text.

    A null or empty text is its end token.  Every row gives one row, repeated
    rows and null ids too.  Without training rows, all tokens are unknown.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    text = F.col(f"`{text_col}`")
    training = docs.where(is_training)
    counts = word_counts(training, text).checkpoint()
    vocabulary = _vocabulary(counts, training.count(), common_words)
    shared = spark.sparkContext.broadcast(vocabulary)
    model = spark.sparkContext.broadcast(train_log_bilinear(_pair_counts(training, text, shared)))
    # Smoothing gives every word one count more, and one share to all unknown words.
    base_total = np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    in_model = int(vocabulary.counts[:OTHER].sum())
    rare_tokens = vocabulary.n_tokens - vocabulary.n_texts - in_model
    rare_words = max(0, vocabulary.n_distinct - (vocabulary.n_texts > 0) - min(OTHER, len(vocabulary.counts)))
    rare_total = np.log10(rare_tokens + rare_words + 1)

    def score_slice(texts: pd.Series) -> pd.DataFrame:
        known, log_model = shared.value, model.value
        split, numbers, length = _tokens(texts, known.number)
        log_count = np.append(np.log10(known.counts + 1.0), [np.log10(known.n_texts + 1.0), 0.0])  # -2: an end; -1: joined later
        before, classes = _class_pairs(numbers, known)
        base = log_count[numbers] - np.where(numbers == -1, 0, base_total)
        inside = np.where((classes == OTHER) & (numbers >= 0), log_count[numbers] - rare_total, 0)
        first = np.cumsum(length) - length
        unknown = (numbers == -1) | ((numbers == -2) & (known.n_texts == 0))
        rare = [[w.decode("utf-8", "surrogatepass") for w, n in zip(ws, numbers[a:a + len(ws)].tolist()) if n == -1]
                for ws, a in zip(split, first.tolist())]
        return pd.DataFrame({
            "n_tokens": length, "n_known": np.add.reduceat((~unknown).astype(np.int64), first),
            "base": np.add.reduceat(base, first), "score": np.add.reduceat(log_model[before, classes] + inside, first), "rare": rare})

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rare array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        nothing = pd.DataFrame({"n_tokens": [], "n_known": [], "base": [], "score": [], "rare": []})
        return pd.concat([*map(score_slice, _slices(texts))] or [nothing], ignore_index=True)

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(f"`{id_col}`").alias("id"),
                       is_training.alias("is_training"), score(text.cast("string")).alias("s"))
    rows = rows.select("row_id", "id", "is_training", "s.*").checkpoint()
    log_n = F.log10(F.coalesce("n", F.lit(0)) + F.lit(1.0))
    rare = (
        rows.select("row_id", F.explode("rare").alias("word")).join(counts, "word", "left")
        .groupBy("row_id").agg(F.count("n").alias("rare_known"), F.sum(log_n - F.lit(float(base_total))).alias("rare_base"),
                               F.sum(log_n - F.lit(float(rare_total))).alias("rare_score"))
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rows.drop("rare").join(rare, "row_id", "left").select(
        F.col("id").alias(id_col), "is_training", "n_tokens", plus("n_known", "rare_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"), plus("score", "rare_score").alias("score"))
