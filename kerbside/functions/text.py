"""String expressions on sensor names and landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_last_word(name: str | Column) -> Column:
    """Counter site name: the channel name without its last run of non-space
    characters, keeping the space before it.

    ``'1 rue A N-S'`` gives ``'1 rue A '``; a one-word name gives ``''``; a
    name that ends in a space is unchanged.  The last word goes whether or
    not it names a direction.
    """
    return F.regexp_replace(_c(name), r"[^ ]+\z", "")


def last_word(name: str | Column) -> Column:
    """The last piece of a name split at single spaces ('' after a trailing space)."""
    return F.regexp_extract(_c(name), r"([^ ]*)\z", 1)


def blank(c: str | Column) -> Column:
    """True when a value is NULL or the empty string (whitespace is a value)."""
    col = _c(c)
    return col.isNull() | (col == "")


def file_name(path: str | Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(_c(path), "/", -1)


def extract_of_file(path: str | Column) -> Column:
    """Extract name of a landed CSV: the file name without its final ``_NNN.csv``."""
    return F.regexp_extract(file_name(path), r"^(.*)_[0-9]+\.csv$", 1)
