"""Missing values estimated from the other values of the same row.

One pass over the table gives means and covariances of all columns, each pair
from the rows that have both. From these follow, for every pattern of gaps,
the linear estimates of what is missing given what is there (the conditional
mean of a joint normal distribution). Patterns are few, so their coefficients
are literals of one projection, and no row is shuffled.

Columns that are products or ratios of others are related by their logarithms;
they are named in ``logs`` and estimated on that scale.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, col

#: Each pattern has its own coefficients, so columns are bounded.
MOST_COLUMNS = 12
#: Share of a column's variance that is taken as noise of its own; it keeps estimates stable where columns nearly repeat each other.
NOISE = 1e-3


@dataclass(frozen=True)
class JointMoments:
    """Means and covariances of ``columns``, those in ``logs`` as logarithms."""

    columns: tuple[str, ...]
    logs: tuple[str, ...]
    mean: np.ndarray
    covariance: np.ndarray


def _scaled(name: str, logs: Sequence[str]) -> Column:
    """The value on the scale of its estimate; null where missing, infinite or without a logarithm."""
    v = clean(col(name).cast("double"))
    v = F.when(F.abs(v) < F.lit(float("inf")), v)
    return F.when(v > 0, F.log(v)) if name in logs else v


def fit_joint_moments(df: DataFrame, columns: Sequence[str], logs: Sequence[str] = ()) -> JointMoments:
    """Means and pairwise covariances in one aggregate; a column without values has mean 0, a pair without rows covariance 0."""
    if len(columns) > MOST_COLUMNS:
        raise ValueError(f"estimates for each pattern of gaps need at most {MOST_COLUMNS} columns")
    rows = df.select(*[_scaled(c, logs).alias(f"x{i}") for i, c in enumerate(columns)])
    k = range(len(columns))
    pairs = [(i, j) for i in k for j in k if i <= j]
    found = rows.agg(*[F.avg(f"x{i}") for i in k], *[F.covar_pop(f"x{i}", f"x{j}") for i, j in pairs]).first()
    values = [0.0 if v is None or not np.isfinite(v) else v for v in found]
    covariance = np.zeros((len(columns),) * 2)
    for (i, j), v in zip(pairs, values[len(columns) :], strict=True):
        covariance[i, j] = covariance[j, i] = v
    # Covariances from different rows may contradict each other; the nearest ones that don't have no negative direction.
    scale = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), 1.0))
    size, direction = np.linalg.eigh(covariance / np.outer(scale, scale))
    covariance = (direction * np.maximum(size, 0.0)) @ direction.T * np.outer(scale, scale)
    return JointMoments(tuple(columns), tuple(logs), np.array(values[: len(columns)]), covariance)


def estimates(moments: JointMoments, present: Sequence[bool]) -> np.ndarray:
    """Per column an intercept and a factor for each column, given which are present; what is present stands for itself."""
    n, here = len(moments.columns), np.array(present, bool)
    out = np.zeros((n, n + 1))
    known, gone = np.flatnonzero(here), np.flatnonzero(~here)
    own = moments.covariance[np.ix_(known, known)]
    own = own + np.diag(np.where(np.diag(own) > 0, NOISE * np.diag(own), 1.0))
    factors = np.linalg.solve(own, moments.covariance[np.ix_(known, gone)]).T if len(known) else np.zeros((len(gone), 0))
    out[gone, 0] = moments.mean[gone] - factors @ moments.mean[known]
    out[np.ix_(gone, known + 1)] = factors
    out[known, known + 1] = 1.0
    return out


def impute_from_others(df: DataFrame, moments: JointMoments) -> DataFrame:
    """``df`` with every missing value of the moments' columns replaced by its estimate; present values stay.

    Null, NaN and infinite values are missing. A row without any value gets the means."""
    names, n = moments.columns, len(moments.columns)
    tables = np.stack([estimates(moments, [p >> i & 1 for i in range(n)]) for p in range(1 << n)])
    scaled = [_scaled(c, moments.logs) for c in names]
    pattern = sum((F.when(x.isNotNull(), 1 << i).otherwise(0) for i, x in enumerate(scaled)), F.lit(0))
    with_pattern = df.withColumn("__pattern", pattern)

    def estimate(k: int) -> Column:
        # As one literal, which Spark reads once when it plans.
        factors = F.get(F.from_json(F.lit(json.dumps(tables[:, k].tolist())), "array<array<double>>"), F.col("__pattern"))
        total = factors[0]
        for i, x in enumerate(scaled):
            total = total + factors[i + 1] * F.coalesce(x, F.lit(0.0))
        return F.exp(total) if names[k] in moments.logs else total

    value = {c: clean(col(c).cast("double")) for c in names}
    filled = {c: F.when(F.abs(value[c]) < F.lit(float("inf")), value[c]).otherwise(estimate(k)) for k, c in enumerate(names)}
    return with_pattern.withColumns(filled).drop("__pattern")
