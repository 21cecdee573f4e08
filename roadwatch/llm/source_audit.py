"""Which sources of a language use which words more often than others do.

A first pass finds the vocabulary: every term that enough documents of its
language have.  Its terms are split into shards, and a perfect hash gives each
term of a shard a slot of its own.  The shards are sent to all tasks, with the
terms themselves to verify what is looked up.  A second pass over the texts then
only adds to dense arrays of slots, one array for each source.

Shards have a bounded size.  A vocabulary too large to be sent at once is counted
in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.text import ascii_lower, whole_text
from roadwatch.session import ensure_checkpoint_dir, ship_package

# Terms are runs of ASCII letters and characters beyond ASCII; this is between them.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
HASH_SEED = 42
SHARD_TERMS = 1 << 14
# Terms that are sent to the tasks at a time, which take some 100 MB there.
PASS_TERMS = 1 << 22
# Slots that a task counts in before it hands on what it has.
TASK_SLOTS = 1 << 24
# Documents of a batch that are split into terms at a time.
DOCS_AT_A_TIME = 4000
# Cells of a table of sources and terms that are compared at a time.
CELLS = 1 << 20
SHARE_UNIT_DIGITS = 9


def _slot(hashes: np.ndarray, shift: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    """Where a shift moves each hash to, among ``size`` slots."""
    mixed = hashes ^ (np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed >> np.uint64(32)) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def _bucket(hashes: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shifts that give distinct 64-bit hashes the slots from 0 to their number, and these slots.

    Hashes are dealt into as many buckets.  The fullest come first; each tries
    shifts until all its hashes fall into free slots.  A bucket with one hash
    takes a slot that is left, which its shift names as ``-1 - slot``.
    """
    size = len(hashes)
    shifts, slots, taken = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, bool)
    buckets = _bucket(hashes, max(size, 1))
    order = np.argsort(buckets, kind="stable")
    found, begins, counts = np.unique(buckets[order], return_index=True, return_counts=True)
    for i in np.argsort(-counts, kind="stable")[:(counts > 1).sum()]:
        members = order[begins[i]:begins[i] + counts[i]]
        shift, there = 0, _slot(hashes[members], 0, size)
        while taken[there].any() or len(set(there.tolist())) < len(there):
            shift += 1
            there = _slot(hashes[members], shift, size)
        taken[there] = True
        shifts[found[i]], slots[members] = shift, there
    single = counts == 1
    left = np.flatnonzero(~taken)
    shifts[found[single]], slots[order[begins[single]]] = -1 - left, left
    return shifts, slots


def term_hashes(terms: list[str]) -> np.ndarray:
    """The same hashes as Spark's ``xxhash64``, unsigned."""
    return np.fromiter((xxhash.xxh64_intdigest(t, HASH_SEED) for t in terms), np.uint64, len(terms))


def build_shard(terms: pd.Series) -> tuple[np.ndarray, list[str]]:
    """The shifts of a shard and its terms in order of their slots.

    Of terms with equal hashes the first has a slot; the others follow at the end.
    """
    terms = terms.to_numpy(object)
    _, distinct = np.unique(hashes := term_hashes(terms.tolist()), return_index=True)
    shifts, slots = perfect_hash(hashes[distinct])
    placed = np.empty(len(distinct), object)
    placed[slots] = terms[distinct]
    return shifts, [*placed.tolist(), *np.delete(terms, distinct).tolist()]


class Vocabulary:
    """Some shards of one language.  A term's place is its slot after all earlier shards."""

    def __init__(self, n_shards: int, shards: dict[int, tuple[np.ndarray, list[str]]]):
        self.n_shards = n_shards
        self.sizes, self.begins = np.zeros(n_shards, np.int64), np.zeros(n_shards, np.int64)
        self.shift_begins = np.zeros(n_shards, np.int64)
        terms, shifts, self.others = [], [np.zeros(1, np.int64)], {}
        n_shifts = 1
        for number, (found, in_order) in sorted(shards.items()):
            self.sizes[number], self.begins[number], self.shift_begins[number] = len(found), len(terms), n_shifts
            n_shifts += len(found)
            shifts.append(found)
            self.others |= {t: len(terms) + i for i, t in enumerate(in_order) if i >= len(found)}
            terms += in_order
        self.shifts, self.terms = np.concatenate(shifts).astype(np.int32), pa.array(terms, pa.large_string())

    def places(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Each term's place, or -1 for one that is not in these shards."""
        shard = np.mod(hashes.view(np.int64), self.n_shards)
        size = np.maximum(self.sizes[shard], 1)
        shift = self.shifts[np.where(self.sizes[shard] > 0, self.shift_begins[shard] + _bucket(hashes, size), 0)].astype(np.int64)
        place = self.begins[shard] + np.where(shift < 0, -1 - shift, _slot(hashes, np.maximum(shift, 0), size))
        place[self.sizes[shard] == 0] = -1
        stored = self.terms.take(pa.array(np.maximum(place, 0))) if len(self.terms) else pa.nulls(len(terms), pa.large_string())
        place[~pc.fill_null(pc.equal(stored, terms.cast(pa.large_string())), False).to_numpy(zero_copy_only=False)] = -1
        if self.others:
            for i in np.flatnonzero(place < 0):
                place[i] = self.others.get(terms[i].as_py(), -1)
        return place


def scaled_share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``floor(10**9 * counts / total)`` for counts up to ``total``, without overflow."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(SHARE_UNIT_DIGITS // 3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang`` and ``term`` of every term in at least ``min_docs`` documents of its language."""
    terms = F.array_distinct(F.split(ascii_lower(F.col("text")), BETWEEN_TERMS))
    each = docs.select("lang", F.explode(terms).alias("term")).where("term <> ''")
    return each.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def _shards(kept: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """One row for each shard of the vocabulary: lang, shard, shifts and terms."""
    n_shards = kept.sparkSession.createDataFrame(
        [(lang, _n_shards(n)) for lang, n in sizes.items()], "lang string, n_shards long")
    sharded = kept.join(n_shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "n_shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        shifts, terms = build_shard(rows["term"])
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "shard": rows["shard"].iloc[:1], "shifts": [shifts], "terms": [terms]})

    return sharded.groupBy("lang", "shard").applyInPandas(build, "lang string, shard long, shifts array<long>, terms array<string>")


def _n_shards(n_terms: int) -> int:
    return -(-n_terms // SHARD_TERMS)


def _counts(docs: DataFrame, vocabularies, groups: dict[tuple[str, str], int]) -> DataFrame:
    """How often each group of documents has each term: group, place and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, slots = vocabularies.value, {}
        for batch in batches:
            for begin in range(0, batch.num_rows, DOCS_AT_A_TIME):
                for lang, group, found in _batch_counts(batch.slice(begin, DOCS_AT_A_TIME), known, groups):
                    if group not in slots:
                        slots[group] = np.zeros(len(known[lang].terms), np.int64)
                    slots[group][found[0]] += found[1]
                if sum(map(len, slots.values())) > TASK_SLOTS:
                    yield from _nonzero(slots)
                    slots = {}
        yield from _nonzero(slots)

    found = docs.select("lang", "source", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return found.select(F.shiftright("key", 32).alias("group"), F.col("key").bitwiseAND(F.lit((1 << 32) - 1)).alias("place"), "n")


def _nonzero(slots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for group, counts in slots.items():
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array((group << 32) | place), pa.array(counts[place])], ["key", "n"])


def _batch_counts(batch: pa.RecordBatch, known: dict[str, Vocabulary], groups: dict[tuple[str, str], int]):
    """For each group in a batch its language, its number, and places with their counts."""
    split = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), pattern=BETWEEN_TERMS)
    ends, terms = split.offsets.to_numpy(), split.flatten().dictionary_encode()
    # Offsets of a slice need not begin with 0.
    ends, terms_of = ends - ends[0], terms.indices.to_numpy()
    langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
    members: dict[tuple[str, str], list[np.ndarray]] = {}
    for i, key in enumerate(zip(langs, sources)):
        members.setdefault(key, []).append(terms_of[ends[i]:ends[i + 1]])
    hashes = term_hashes(terms.dictionary.to_pylist())
    places = {lang: known[lang].places(terms.dictionary, hashes) for lang in set(langs) if lang in known}
    for key, parts in members.items():
        if key[0] in places:
            counts = np.bincount(np.concatenate(parts), minlength=len(terms.dictionary))
            used = np.flatnonzero((counts > 0) & (places[key[0]] >= 0))
            yield key[0], groups[key], (places[key[0]][used], counts[used])


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, lang_col: str = "lang",
                  source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare how often the sources of each language use its vocabulary.

    A term's share in a group of documents is ``p = 1 + floor(10**9 * (count + 1) /
    (N + V))``, with N occurrences of V vocabulary terms; p exceeds q by
    ``floor((p - q) ** 2 / q)``.  Returns lang, source, part, item, value and
    rank, with two kinds of rows for every source of a language:

    * ``pair``: every other source, with the excess summed over all terms;
    * ``term``: the ``top_terms`` terms that the source uses more than its
      language does, with the excess over the language's share.

    Null languages, sources and texts are read as empty ones.  Repeated rows are
    documents of their own.  A source without any terms is compared too; in a
    language without a vocabulary all values are 0.  An empty table gives an empty
    result, and other columns are ignored.  Sources are numbered on the driver:
    there are far fewer than rows of the result, which has all pairs of them.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(*[whole_text(F.col(f"`{c}`")).alias(name) for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    kept = kept_terms(docs, min_docs).checkpoint()
    sizes = {row.lang: row.n for row in kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    named = [tuple(row) for row in docs.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    groups = {key: number for number, key in enumerate(named)}

    shards = _shards(kept, sizes).checkpoint()
    passes = []
    for part in _passes(sizes):
        chosen = shards.join(spark.createDataFrame(part, "lang string, shard long"), ["lang", "shard"], "left_semi")
        found: dict[str, dict] = {}
        for row in chosen.toLocalIterator():
            found.setdefault(row.lang, {})[row.shard] = (np.array(row.shifts, np.int64), row.terms)
        vocabularies = spark.sparkContext.broadcast({lang: Vocabulary(_n_shards(sizes[lang]), s) for lang, s in found.items()})
        passes.append((vocabularies, _counts(docs, vocabularies, groups).checkpoint()))

    totals = np.zeros(len(groups), np.int64)
    for _, counts in passes:
        for group, n in counts.groupBy("group").agg(F.sum("n")).collect():
            totals[group] += n
    names = spark.createDataFrame([(number, *key) for key, number in groups.items()], "number long, lang string, source string")
    compared = spark.createDataFrame([], _COMPARED)
    for vocabularies, counts in passes:
        compared = compared.union(_compare(counts, vocabularies, named, totals, sizes, top_terms))
    compared = compared.checkpoint()

    others = names.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    sums = compared.where("other IS NOT NULL").groupBy("number", "other").agg(F.sum("value").alias("value"))
    pairs = names.join(others, "lang").where("number <> other").join(sums, ["number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = compared.where("other IS NULL").join(names, "number").select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.union(terms).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def _passes(sizes: dict[str, int]) -> list[list[tuple[str, int]]]:
    """All shards (lang, number), in parts that are sent to the tasks together."""
    every = [(lang, shard) for lang, n in sorted(sizes.items()) for shard in range(_n_shards(n))]
    at_once = max(1, PASS_TERMS // SHARD_TERMS)
    return [every[i:i + at_once] for i in range(0, len(every), at_once)]


_COMPARED = "number long, other long, item string, value long"


def _compare(counts: DataFrame, vocabularies, named: list[tuple[str, str]], totals: np.ndarray, sizes: dict[str, int],
             top_terms: int) -> DataFrame:
    """Sums for pairs of sources (with ``other``) and candidates for the top terms (with ``item``), from blocks of terms."""
    spark = counts.sparkSession
    members: dict[str, list[int]] = {}
    for number, (lang, _) in enumerate(named):
        members.setdefault(lang, []).append(number)
    widths = {lang: max(1, min(SHARD_TERMS, CELLS // len(numbers))) for lang, numbers in members.items()}
    langs = spark.createDataFrame([(n, lang, widths[lang]) for lang, numbers in members.items() for n in numbers],
                                  "group long, lang string, width long")
    blocks = counts.join(F.broadcast(langs), "group").withColumn("block", F.expr("place div width"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lang, begin = rows["lang"].iloc[0], int(rows["block"].iloc[0] * rows["width"].iloc[0])
        numbers, n_terms = np.array(members[lang]), sizes[lang]
        terms = vocabularies.value[lang].terms.slice(begin, int(rows["width"].iloc[0]))
        table = np.zeros((len(numbers), len(terms)), np.int64)
        table[np.searchsorted(numbers, rows["group"]), rows["place"] - begin] = rows["n"]
        shares = 1 + scaled_share(table + 1, totals[numbers][:, None] + n_terms)
        usual = 1 + scaled_share(table.sum(axis=0) + 1, totals[numbers].sum() + n_terms)
        found = []
        for i, number in enumerate(numbers):
            excess = ((shares[i] - shares) ** 2 // shares).sum(axis=1)
            found.append(pd.DataFrame({"number": number, "other": numbers, "item": None, "value": excess}).drop(index=i))
            more = np.flatnonzero((table[i] > 0) & (shares[i] > usual))
            value = (shares[i, more] - usual[more]) ** 2 // usual[more]
            if len(more) > top_terms:
                least = np.partition(value, -top_terms)[-top_terms]
                more, value = more[value >= least], value[value >= least]
            found.append(pd.DataFrame({"number": number, "other": None, "item": terms.take(pa.array(more)).to_pylist(), "value": value}))
        return pd.concat(found, ignore_index=True).astype({"other": "Int64"})

    return blocks.groupBy("lang", "block").applyInPandas(compare, _COMPARED)
