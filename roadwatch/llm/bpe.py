"""Byte-pair encoding of texts with a deterministic automaton, and decoding.

A tokenizer file lists merges in order of rank.  They are compiled one by one
into an automaton whose arcs are labelled with tokens and whose only path that
spells a word is the word's encoding.  It has one state for each token, the one
that the token's arcs lead to.  The gadget of a merge of ``a`` and ``b`` into
``c``

* adds an arc ``c`` wherever ``a`` and then ``b`` could be read, leading to a
  copy of the state of ``b``;
* takes the arc ``b`` away from the state of ``a``.

The tables keep each state as "a copy of that state at that time, less these
arcs", so they grow with the merges and not with their square.  Each word of a
text is walked through the automaton once; decoding writes out arc labels.

See Berglund et al., "Constructing a BPE Tokenization DFA" (2024).
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import ship_package

# Words whose encoding a task keeps at hand; others are encoded again.
KNOWN_WORDS = 1 << 17
# Long texts are encoded in slices of about so many characters.
SLICE = 1 << 20
# Arcs and choices of arcs that a task keeps at hand; others are looked up again.
KNOWN_ARCS = 1 << 16
# Up to here all versions of Unicode agree on letters and cases.
SETTLED = 0x530
_NEWER = re.compile(f"[^\\x00-{chr(SETTLED - 1)}]")
_SPACE = re.compile(r"\s")


class MergeAutomaton:
    """The states and arcs that a list of merges makes.

    Tokens are numbers; ``merges`` has the two parts of each merged token and
    the token, in order of rank.  All other tokens are single symbols.
    """

    def __init__(self, n_tokens: int, merges: list[tuple[int, int, int]]):
        self.n_tokens = n_tokens
        self.added_at = [-1] * n_tokens
        self.first, self.last = list(range(n_tokens)), list(range(n_tokens))
        self.removed_at: dict[int, int] = {}
        self.unreachable: set[int] = set()
        for time, (a, b, c) in enumerate(merges):
            if self.added_at[c] >= 0:
                raise ValueError(f"token {c} is merged in two ways")
            if {a, b} & self.unreachable or not self.has_arc(a, b, time):
                self.unreachable.add(c)
            self.removed_at[a * n_tokens + b] = time
            self.added_at[c], self.first[c], self.last[c] = time, a, b

    def has_arc(self, state: int, label: int, time: int = 1 << 62) -> bool:
        """Whether the arc ``label`` leaves ``state`` before the merge ``time``."""
        while self.removed_at.get(state * self.n_tokens + label, time) >= time:
            copied, added = self.added_at[state], self.added_at[label]
            if copied == added == -1:
                return True
            if copied >= added:
                state, time = self.last[state], copied
            if added >= copied:
                label = self.first[label]
                # The arc is added where its first part is still left.
                time = added if copied == added else added + 1
        return False


class WordEncoder:
    """Encodes and decodes with a tokenizer file in JSON.

    The file's model is byte-level BPE whose words are split by a pattern after
    lower-casing, and whose last symbol in a word carries an ending.
    """

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        found = json.loads(tokenizer_json)
        model = found["model"]
        self.tokens: dict[str, int] = dict(model["vocab"])
        self.ending = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(self.tokens[a], self.tokens[b], self.tokens[a + b]) for a, b in pairs]
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.labels = np.full(1 + max([*self.tokens.values(), *special.values()]), "", object)
        for label, token in {**self.tokens, **special}.items():
            self.labels[token] = label
        self.automaton = MergeAutomaton(len(self.labels), merges)
        self.has_arc = lru_cache(KNOWN_ARCS)(self.automaton.has_arc)
        self.trie, self.lengths = self._trie()
        self.known_choices = lru_cache(KNOWN_ARCS)(self._choices)
        splitter = found["pre_tokenizer"]["pretokenizers"][0]
        self.words = re.compile(_settled(splitter["pattern"]["Regex"]))
        self.special = special
        longest_first = sorted(special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None
        self.symbols = str.maketrans({byte: symbol for byte, symbol in enumerate(byte_symbols())})
        self.encoded = lru_cache(KNOWN_WORDS)(self._encoded)

    def _trie(self) -> tuple[dict, list[int]]:
        """All tokens by their symbols, and each token's number of symbols.

        A node maps symbols to nodes, and the empty string to the tokens that
        begin there and have ended so far: the longest, then those before it.
        """
        trie, lengths = {}, [0] * len(self.labels)
        # Shorter tokens come first, so that longer ones find them on their way.
        for label, token in sorted(self.tokens.items(), key=lambda t: len(t[0].removesuffix(self.ending))):
            if token not in self.automaton.unreachable:
                symbols = _ended(label.removesuffix(self.ending)) if self.ending and label.endswith(self.ending) else label
                lengths[token], node, before = len(symbols), trie, None
                for symbol in symbols:
                    node = node.setdefault(symbol, {})
                    before = node.get("", before)
                node[""] = (token, before)
        self.longest = max(lengths)
        return trie, lengths

    def _choices(self, symbols: str) -> tuple | None:
        """The tokens that the symbols begin with, as a pair: the longest one, and the pair for the others."""
        node, found = self.trie, None
        for symbol in symbols:
            node = node.get(symbol)
            if node is None:
                break
            found = node.get("", found)
        return found

    def path(self, word: str) -> list[int]:
        """The tokens of the one path through the automaton that spells ``word``.

        Takes the longest arc at every place and steps back where none leads
        on.  A beginning of the word has only one path as well, so no place is
        reached twice.
        """
        has_arc, choices, lengths, longest, size = self.has_arc, self.known_choices, self.lengths, self.longest, len(word)
        word = _ended(word) if self.ending else word
        choice = self._choices(word[:longest])
        path, untried = [choice[0]], [choice[1]]
        start = lengths[choice[0]]
        while start < size:
            choice = choices(word[start:start + longest])
            while choice is None or (path and not has_arc(path[-1], choice[0])):
                if choice is None:
                    start -= lengths[path.pop()]
                    choice = untried.pop()
                else:
                    choice = choice[1]
            path.append(choice[0])
            untried.append(choice[1])
            start += lengths[choice[0]]
        return path

    def _encoded(self, word: str) -> bytes:
        symbols = word.encode("utf-8").decode("latin-1").translate(self.symbols)
        return struct.pack(f"<{len(path := self.path(symbols))}I", *path)

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens, lower-cased."""
        if text.isascii() or not _NEWER.search(text):
            # Python alone writes a sigma at the end of a word in another way.
            return self.words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        normal = self._library.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(normal)]

    @property
    def _library(self):
        """The tokenizers library's own tables for the newer parts of Unicode."""
        if "library" not in self.__dict__:
            from tokenizers import Tokenizer

            self.library = Tokenizer.from_str(self.json)
        return self.library

    def encode(self, text: str) -> bytes:
        """The text's token ids, each as a little-endian unsigned 32-bit integer."""
        parts = self.specials.split(text) if self.specials else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                found += [b"".join(map(self.encoded, self.split(piece))) for piece in _slices(part)]
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, separated by spaces."""
        return " ".join(self.labels[np.frombuffer(ids, "<u4")].tolist())


def _ended(symbols: str) -> str:
    """The symbols with the last one marked as the end of a word, by a character of its own."""
    return symbols[:-1] + chr(ord(symbols[-1]) + 0x1000)


def _settled(pattern: str) -> str:
    """A pattern with its classes of letters, numbers and white space written out up to ``SETTLED``."""
    classes = {r"\p{L}": "L", r"\p{N}": "N"}
    for name, category in classes.items():
        members = (chr(c) for c in range(SETTLED) if unicodedata.category(chr(c)).startswith(category))
        pattern = pattern.replace(name, "".join(members))
    return pattern.replace(r"\s", r"\t-\r \x85\xa0")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def _slices(text: str) -> Iterator[str]:
    """The text in slices that begin with white space, where no word is cut."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + SLICE) if len(text) - start > SLICE else None
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


@lru_cache(1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


class Tokenizer:
    """Column functions that encode and decode with a tokenizer file.

    ``path`` is a local file of the process that starts the job.  It is read
    once and sent to the tasks; its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            encoder = _encoder(shared.value)
            return pd.Series([encoder.encode(text or "") for text in texts], dtype=object)

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            encoder = _encoder(shared.value)
            return pd.Series([None if i is None else encoder.decode(i) for i in ids], dtype=object)

        @F.pandas_udf("ids binary, decoded string")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            encoder = _encoder(shared.value)
            ids = [encoder.encode(text or "") for text in texts]
            return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(encoder.decode, ids), dtype=object)})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids as BINARY, four bytes each, little-endian: the layout of token files.

        A null text gives no tokens, like an empty one.
        """
        return self._encode(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The text of encoded ids: their labels, separated by spaces; null for null."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``ids`` and their text ``decoded``.

        Spark would encode a text twice if ``decode`` were applied to ``encode``
        and both results were used.
        """
        return self._round_trip(text.cast("string"))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``id_col``, ``ids`` (BINARY, see ``Tokenizer.encode``), ``n_tokens``
    and ``decoded``.  Every row gives one row, repeated rows and null ids too; a
    null text has no tokens.  An empty table gives an empty result, and other
    columns are ignored.
    """
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_path)
    coded = docs.select(F.col(f"`{id_col}`").alias(id_col), tokenizer.round_trip(F.col(f"`{text_col}`")).alias("coded"))
    return coded.select(id_col, "coded.ids", F.expr("octet_length(coded.ids) div 4").alias("n_tokens"), "coded.decoded")
