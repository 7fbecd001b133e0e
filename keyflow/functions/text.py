"""Tokenizing lines of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Tokens of a line, split at single spaces (U+0020).

    An empty line gives one empty token and a line of only spaces gives none.
    Otherwise trailing spaces are dropped and every single space splits, so
    leading or repeated spaces give empty tokens.  Tabs, no-break spaces, case
    and punctuation stay inside tokens.  A null line gives no tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.array().cast("array<string>"))
        .when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def words(line: Column | str) -> Column:
    """The longest runs of characters other than the space U+0020; nothing is normalised."""
    return F.filter(F.split(line, " "), lambda word: word != "")
