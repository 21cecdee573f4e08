"""Column expressions and row handling shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(text: Column) -> Column:
    """The text, with a null read as an empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(whole_text(text), WHITE_SPACE), "")


def n_words(text: Column) -> Column:
    """Number of words of a text (0 for null), without building them twice."""
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def nested(rows: DataFrame, *computed: Column) -> DataFrame:
    """The rows as one struct column ``row`` beside computed columns.

    Working columns then never clash with the names of the input's own
    columns; ``select("row.*")`` gives the input's columns back.
    """
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *computed)


def broadcast_if_small(table: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored lookup table of a few narrow columns for broadcast, if short enough.

    ``table`` is counted, so it should be checkpointed.  A longer one is left
    to an ordinary join.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
