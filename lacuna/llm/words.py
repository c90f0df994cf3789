"""Words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, and tab to carriage return.
SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text as an array; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used.

    Higher-order functions evaluate what stands outside their lambda for
    every element; a value bound as a lambda variable is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)
