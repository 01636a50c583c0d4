"""Column expressions for parsing names, delimited lists and free text."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    rtrim,
    split,
    substring_index,
)

from modelyard.functions import ColumnLike

# Matches "Surname, Title. Given". Both groups are greedy, so the title extends through the last period in the name.
NAME_PATTERN = r"(?s)^(.*), (.*\.)"

# Words are delimited by spaces, tabs, line feeds and all ASCII punctuation except the apostrophe.
WORD_SEPARATORS = " \t\n" + string.punctuation.replace("'", "")
_SEPARATOR_CLASS = "".join("\\" + character for character in WORD_SEPARATORS)


class NameParts(NamedTuple):
    title: Column
    surname_length: Column


def strip(column: ColumnLike) -> Column:
    """Strip all leading and trailing ASCII whitespace, unlike ``trim``, which only removes spaces."""
    return btrim(column, lit(string.whitespace))


def rstrip_whitespace(column: ColumnLike) -> Column:
    """Strip all trailing ASCII whitespace."""
    return rtrim(column, lit(string.whitespace))


def name_parts(column: ColumnLike, pattern: str = NAME_PATTERN) -> NameParts:
    """Extract a person's title and surname length. Names that do not match the pattern return null and 0."""
    return NameParts(
        title=nullif(regexp_extract(column, pattern, 2), lit("")),
        surname_length=length(regexp_extract(column, pattern, 1)),
    )


def first_item(column: ColumnLike, separator: str = ",") -> Column:
    """Return the first item of a delimited string, without trimming it."""
    return substring_index(column, separator, 1)


def tokenize(column: ColumnLike) -> Column:
    """Split the full text into lowercase words, preserving their order."""
    return array_remove(split(lower(column), f"[{_SEPARATOR_CLASS}]+"), "")


def text_length(column: ColumnLike, unit: str) -> Column:
    """Return the text length in ``"characters"`` (code points) or ``"words"``."""
    if unit == "characters":
        return length(column)
    if unit == "words":
        return regexp_count(column, lit(f"[^{_SEPARATOR_CLASS}]+"))
    raise ValueError(f"unknown unit of length: {unit!r}")
