"""Column expressions on words that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java classes of ASCII white space, and of everything in ASCII but letters and digits.
WHITE_SPACE = r"[ \t-\r]+"
NO_LETTER_OR_DIGIT = r"[\x00-/:-`{-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column, between: str = WHITE_SPACE) -> Column:
    """The words of a text, as they stand; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
