"""Packing of documents into training sequences of several permitted lengths.

Best fit with variable capacities: pieces are placed from the longest to the
shortest, each in the open sequence that it fills best.  If none has room, a
sequence of the length with the least cost per token is opened: short ones waste
less attention, long ones have less overhead, and what is still to be placed may
not fill them.  In the end every sequence shrinks to the smallest
permitted length that holds its contents.

Pieces are dealt evenly to groups of bounded size that are packed on their
own, so the work spreads over the cluster and no group grows with the data.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text import WHITE_SPACE, n_words, whole_text
from roadwatch.session import ensure_checkpoint_dir, ship_package

LENGTHS = (512, 1024, 2048, 4096, 8192)
GROUP_PIECES = 50_000
# What a sequence costs beside its tokens, in tokens.
SEQUENCE_COST = 16
# At this length attention costs as much as all else that a token needs.
ATTENTION_LENGTH = 1 << 17


def length_cost(length: int, tokens: int, sequence_cost: int = SEQUENCE_COST) -> float:
    """The cost per token of a sequence of some length that will hold so many tokens."""
    return (sequence_cost + length + length * length / ATTENTION_LENGTH) / tokens


def best_fit(pieces: list[int], lengths: tuple[int, ...] = LENGTHS,
             sequence_cost: int = SEQUENCE_COST) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces given in falling order of size.

    Returns each piece's sequence and offset, and each sequence's length.
    """
    lengths = tuple(sorted(lengths))
    open_with: dict[int, list[int]] = defaultdict(list)  # sequences by their free room
    rooms = 0  # bit r is set if a sequence has room r
    left = sum(pieces)
    capacity: list[int] = []
    used: list[int] = []
    placed, offsets = [], []
    for size in pieces:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = open_with[room].pop()
            if not open_with[room]:
                rooms &= ~(1 << room)
        else:
            # What remains to be placed may fill the sequence; the rest of it would be padding.
            room = min((c for c in lengths if c >= size), key=lambda c: length_cost(c, min(c, left), sequence_cost))
            sequence = len(capacity)
            capacity.append(room)
            used.append(0)
        placed.append(sequence)
        offsets.append(used[sequence])
        used[sequence] += size
        left -= size
        open_with[room - size].append(sequence)
        rooms |= 1 << (room - size)
    return placed, offsets, [min(c for c in lengths if c >= u) for u in used]


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id", text_col: str = "text",
                   group_pieces: int = GROUP_PIECES, with_text: bool = False) -> DataFrame:
    """Place every document in a sequence; one row per placed piece.

    Columns: ``id_col``; ``piece`` (0, 1, ... of the document);
    ``first_token`` and ``n_tokens`` (the part of the document);
    ``sequence``; ``sequence_length``; ``place`` (of the piece's first token); and
    ``with_text`` the piece's ``text``.  A document's pieces give its whole text.

    A document's tokens are its words and one end token, so a null or blank
    text has one.  Documents longer than the longest sequence are cut into
    pieces; nothing is dropped.  Repeated rows and null ids are placed like
    any other row, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    longest = max(lengths)
    text = F.col(f"`{text_col}`")
    sizes = docs.select(F.col(f"`{id_col}`").alias("id"), (n_words(text) + 1).alias("size"),
                        *([whole_text(text).alias("text")] if with_text else []))
    # Each part is a word with the white space before it; the last piece takes what is left.
    parts = F.split("text", rf"(?<!{WHITE_SPACE[:-1]})(?={WHITE_SPACE[:-1]})")
    is_last = F.col("piece") == F.floor((F.col("size") - 1) / longest)
    cut = F.array_join(F.slice(parts, F.col("piece") * longest + 1, F.when(is_last, F.col("size")).otherwise(longest)), "")
    piece_text = [F.when(F.col("size") <= longest, F.col("text")).otherwise(cut).alias("text")] if with_text else []
    pieces = (
        sizes.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / longest))).alias("piece"))
        .select("id", "piece", (F.col("piece") * longest).alias("first_token"),
                F.least(F.lit(longest), F.col("size") - F.col("piece") * longest).alias("n_tokens"),
                F.monotonically_increasing_id().alias("row_id"), *piece_text)
        .checkpoint()
    )
    n_groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_tokens", "row_id"], ascending=[False, True])
        placed, offsets, sequence_length = best_fit(group["n_tokens"].tolist(), lengths)
        placed = np.array(placed, "int64")
        return group[["row_id", "id", "piece", "first_token", "n_tokens"]].assign(
            sequence=(group["packed_in"].to_numpy("int64") << 32) + placed,
            sequence_length=np.array(sequence_length, "int64")[placed], place=np.array(offsets, "int64"))

    id_type = pieces.schema["id"].dataType.simpleString()
    schema = f"row_id long, id {id_type}, piece long, first_token long, n_tokens long, sequence long, sequence_length long, place long"
    grouped = pieces.select("row_id", "id", "piece", "first_token", "n_tokens", F.pmod(F.xxhash64("row_id"), F.lit(n_groups)).alias("packed_in"))
    packed = grouped.groupBy("packed_in").applyInPandas(pack, schema)
    if with_text:
        packed = packed.join(pieces.select("row_id", "text"), "row_id")
    return packed.drop("row_id").withColumnRenamed("id", id_col)
