"""Column expressions over whole texts. A word is a run of characters other than the space and
the ASCII control white space (tab to carriage return)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole(text: str | Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text, in order; an empty list for null."""
    return F.array_remove(F.split(whole(text), "[ \\t-\\r]+"), "")


def lower_ascii(text: str | Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, UPPER, LOWER)
