"""Null and NaN handling, column naming and small column builders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Research-visit features in their declared order; the order matters for
# masking the first k features and for model input vectors.
VISIT_FEATURES = ("age", "educ", "ses", "mmse", "etiv", "nwbv", "asf")

MISSING_SUFFIX = "__missing"


def col(name: str) -> Column:
    """A column by name, quoted so that spaces, dots and colons are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean(c: Column | str) -> Column:
    """The value with NaN turned into null (numeric columns only)."""
    c = col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True where the value is null or NaN; never null itself."""
    c = col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def missing_name(feature: str) -> str:
    return feature + MISSING_SUFFIX


def outside(c: Column, lo, hi) -> Column:
    """Strictly outside [lo, hi]; a None bound is no bound; null values give false."""
    tests = []
    if lo is not None:
        tests.append(c < F.lit(float(lo)))
    if hi is not None:
        tests.append(c > F.lit(float(hi)))
    if not tests:
        return F.lit(False)
    expr = tests[0]
    for t in tests[1:]:
        expr = expr | t
    return F.coalesce(expr, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    expr = conditions[0]
    for c in conditions[1:]:
        expr = expr | c
    return expr


def lit_double(value) -> Column:
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def normal_key(c: Column | str) -> Column:
    """Trimmed, upper-cased text, used to match codes and variable names."""
    c = col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))
