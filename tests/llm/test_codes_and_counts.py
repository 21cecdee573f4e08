"""Vector codes, token ids and source comparisons against plain versions of the same rules."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadwatch.llm import source_audit
from roadwatch.llm.bpe import MergeAutomaton, WordEncoder, encode_texts
from roadwatch.llm.source_audit import audit_sources, build_shard, scaled_share
from roadwatch.llm.vector_codes import compress_vectors, hilbert_order

# Tokens --------------------------------------------------------------------------

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _merge(word, ranks):
    """Plain byte-pair encoding: join the best pair until none is left."""
    word = list(word)
    while True:
        best = min((ranks[pair], i) for i, pair in enumerate(zip(word, word[1:])) if pair in ranks) if any(
            pair in ranks for pair in zip(word, word[1:])) else None
        if best is None:
            return word
        word[best[1]:best[1] + 2] = [word[best[1]] + word[best[1] + 1]]


@pytest.mark.parametrize("seed", range(30))
def test_the_automaton_has_one_path_for_each_word(seed):
    """Random merges over two or three letters, with many repeated and unreachable ones."""
    rng = random.Random(seed)
    letters = "ab" if seed % 2 else "abc"
    tokens, ranks = list(letters), {}
    for _ in range(25):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            ranks[pair] = len(ranks)
            tokens.append("".join(pair))
    number = {t: i for i, t in enumerate(tokens)}
    automaton = MergeAutomaton(len(tokens), [(number[a], number[b], number[a + b]) for a, b in ranks])

    def paths(word, last=None):
        if not word:
            yield []
        for end in range(1, len(word) + 1):
            token = number.get(word[:end])
            if token is not None and token not in automaton.unreachable and (last is None or automaton.has_arc(last, token)):
                yield from ([word[:end], *rest] for rest in paths(word[end:], token))

    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(1, 11)))
        assert list(paths(word)) == [_merge(word, ranks)]


def test_encoding_equals_the_library(spark):
    rng = random.Random(5)
    # Texts made up for the test, with special tokens, other scripts and odd white space.
    pieces = ["the ", "Straße", "aaaa", "'S", "don't", " ", "\n\n", "\u0085", "Ünïcode", "é", "ΣΑΣ", "日本語", "😀", "12", "ꟊ",
              "\x00", "<|endoftext|>", "<|startoftext|>", "İ", "...", "ab" * 50, " ", "𐵐", "\x1c"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    texts += ["", "a" * 5000, "word " * 300_000]
    library = Tokenizer.from_file(WORD_BPE)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x"), (0, texts[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_texts(docs, WORD_BPE).collect()
    assert len(found) == len(rows)
    for row in found:
        want = library.encode(texts[row.doc_id] if row.doc_id is not None else "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), WORD_BPE).count() == 0


def test_every_character_is_encoded_like_the_library():
    with open(WORD_BPE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    library = Tokenizer.from_file(WORD_BPE)
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for begin in range(0, len(every), 4000):
        text = "".join(f"A{c}b{c}{c}1 " for c in every[begin:begin + 4000] if begin < 0x3000 or ord(c) % 7 == 0)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


# Vectors -------------------------------------------------------------------------

def _plain_codes(vectors, n_parts, n_entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry."""
    parts = np.floor(np.array(vectors) * scale).astype(int).reshape(len(vectors), n_parts, -1).transpose(1, 0, 2)
    books = parts[:, :n_entries].copy()

    def nearest():
        away = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return away.argmin(axis=2), away.min(axis=2).sum(axis=0)

    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(n_parts):
            for entry in range(books.shape[1]):
                if (codes[part] == entry).any():
                    books[part, entry] = parts[part, codes[part] == entry].sum(axis=0) // (codes[part] == entry).sum()
    codes, errors = nearest()
    return codes.T, errors, books


@pytest.mark.parametrize("n_rows,n_entries", [(700, 16), (5, 16), (900, 3)])
def test_codes_equal_a_plain_search(spark, n_rows, n_entries):
    rng = np.random.default_rng(n_rows)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, n_rows)] + rng.normal(scale=0.05, size=(n_rows, 8))).round(2)
    vectors[n_rows // 2:] = vectors[:n_rows - n_rows // 2]  # repeated vectors
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 0, "x"), (-2, [0.0] * 7 + [None], 0, "x"), (-3, [float("nan")] * 8, 0, "x"), (-4, [float("inf")] * 8, 0, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    coded, books = compress_vectors(table, keep=["label"], n_parts=4, n_entries=n_entries, rounds=2, scale=16)
    codes, errors, want_books = _plain_codes(vectors, 4, n_entries, 2, 16)
    assert (books == want_books).all()
    found = {r.vec_id: (list(r.code), r.error, r.label) for r in coded.collect()}
    assert found == {i: (codes[i].tolist(), errors[i], i % 3 or None) for i in range(n_rows)}


def test_codes_of_odd_tables(spark):
    ddl = "vec_id long, embedding array<double>"
    coded, books = compress_vectors(spark.createDataFrame([], ddl))
    assert coded.count() == 0 and books.size == 0
    table = spark.createDataFrame([(None, [1.0] * 5), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], ddl)
    coded, books = compress_vectors(table, n_parts=4, n_entries=2, rounds=0, scale=1)
    assert books.shape == (4, 2, 2)
    # The entries are (1, 2, 0, ...) twice; the other vectors are (1, 1, 1, 1, 1, 0, ...) and zeros.
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 4), (2, 0), (2, 0), (3, 5)]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[hilbert_order(grid * 1000)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


# Sources -------------------------------------------------------------------------

def _plain_audit(docs, min_docs, top_terms):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    rows = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        members = {g[1]: {t: counts[g][t] for t in kept} for g in counts if g[0] == lang}
        whole = {t: sum(m[t] for m in members.values()) for t in kept}
        share = lambda c: {t: 1 + 10**9 * (n + 1) // (sum(c.values()) + len(kept)) for t, n in c.items()}
        shares, usual = {s: share(c) for s, c in members.items()}, share(whole)
        for source, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in shares.items() if other != source]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if members[source][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


@pytest.mark.parametrize("shard_terms,pass_terms,task_slots", [(1 << 14, 1 << 22, 1 << 24), (7, 20, 50)])
def test_audit_equals_plain_counts(spark, monkeypatch, shard_terms, pass_terms, task_slots):
    """Also with tiny shards, several passes and early hand-over of counts."""
    monkeypatch.setattr(source_audit, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(source_audit, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(source_audit, "TASK_SLOTS", task_slots)
    rng = random.Random(3)
    words = ["Über", "naïve", "x", "THE", "the", "λόγος", "don", "a-b", "12", "", "Z{"] + [f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "é", None]))
            for i in range(150)]
    docs += [(900, None, "en", "empty"), (901, "once", "fr", "s1"), (902, None, "fr", "s2"), (1, "the the", "en", "s1"), (1, "the the", "en", "s1")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, source string, term int")
    found = audit_sources(table, min_docs=3, top_terms=5)
    rows = [(r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain_audit(docs, 3, 5)


def test_audit_of_an_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_terms_with_equal_hashes_stay_apart(monkeypatch):
    import pandas as pd
    import pyarrow as pa

    monkeypatch.setattr(source_audit, "term_hashes", lambda terms: np.array([len(t) * 2**33 + 5 for t in terms], np.uint64))
    terms = ["a", "b", "cc", "ddd", "eee", "ffff"]
    shifts, in_order = build_shard(pd.Series(terms))
    assert sorted(in_order) == terms and len(shifts) == 4
    vocabulary = source_audit.Vocabulary(1, {0: (shifts, in_order)})
    asked = [*terms, "g", "hh"]
    places = vocabulary.places(pa.array(asked), source_audit.term_hashes(asked))
    assert [in_order[p] for p in places[:6]] == terms and (places[6:] == -1).all()


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([1, 7 * 10**12, 9 * 10**14]), np.array([9 * 10**14 + 1])
    assert scaled_share(counts, total).tolist() == [10**9 * c // int(total[0]) for c in counts.tolist()]
