"""Exact-size random splits and samples that do not depend on row order.

Each row (or entity) gets a keyed uniform draw. Per group the k-th smallest
draw is found by counting draws per bucket and sorting one bucket, and membership is then a
comparison against that boundary: the final table is a projection of the
input with no join back and no extra shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import col
from lacuna.functions.keyed import uniform
from lacuna.functions.ranking import rows_at_ranks


def floor_share(ratio: float, n: int) -> int:
    return math.floor(Fraction(str(ratio)) * n)


def round_share(ratio: float, n: int) -> int:
    """round(ratio * n), half to even, computed exactly."""
    return int((Decimal(str(ratio)) * n).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def largest_remainder(counts: dict, ratio: float, total: int | None = None) -> dict:
    """Share ``floor(ratio * n)`` slots among classes: each gets the floor of
    its exact share, then the rest go one each by largest fractional part,
    ties to the lower class value."""
    r = Fraction(str(ratio))
    n = sum(counts.values())
    total = math.floor(r * n) if total is None else total
    base = {c: math.floor(r * k) for c, k in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(r * counts[c] - base[c]), c))
    for c in order[: max(0, left)]:
        base[c] += 1
    return base


def _before_or_at(u: Column, key: Column, boundary: tuple) -> Column:
    bu, bk = boundary
    return (u < F.lit(bu)) | ((u == F.lit(bu)) & (key <= F.lit(bk)))


def _boundaries(narrow: DataFrame, group_cols: list[str], key: str, quotas: dict, n_rows: int) -> dict:
    """The (u, key) of the last selected row per group, for groups with a
    positive quota. ``narrow`` holds group columns, ``u`` and the key."""
    wanted = {g: k for g, k in quotas.items() if k > 0}
    if not wanted:
        return {}
    ranks = {g if isinstance(g, tuple) else (g,): k - 1 for g, k in wanted.items()}
    rows = rows_at_ranks(narrow, group_cols, "u", [key], ranks, n_rows).select(*group_cols, "u", key).collect()
    out = {}
    for r in rows:
        g = tuple(r[c] for c in group_cols)
        out[g if len(g) > 1 else g[0]] = (r["u"], r[key])
    return out


def _membership(u: Column, key: Column, group_values: list[Column], boundaries: dict) -> Column:
    """True where the row is at or before its group's boundary."""
    expr = None
    for g, b in boundaries.items():
        g = g if isinstance(g, tuple) else (g,)
        test = None
        for c, v in zip(group_values, g):
            t = c.eqNullSafe(F.lit(v))
            test = t if test is None else test & t
        branch = _before_or_at(u, key, b)
        expr = F.when(test, branch) if expr is None else expr.when(test, branch)
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def holdout_split(df: DataFrame, key: str, ratio: float = 0.2, seed: int = 0, out: str = "is_test") -> DataFrame:
    """Mark exactly round(ratio * n) rows (half to even) as the test set."""
    n = df.count()
    k = round_share(ratio, n)
    u = uniform(seed, "holdout", col(key))
    narrow = df.select(F.lit(0).alias("__g"), col(key), u.alias("u"))
    bounds = _boundaries(narrow, ["__g"], key, {0: k}, n)
    return df.withColumn(out, _membership(u, col(key), [F.lit(0)], bounds))


def shuffle_splits(
    df: DataFrame, key: str, ratio: float = 0.8, n_splits: int = 5, seed: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """``n_splits`` independent splits, each marking exactly floor(ratio * n)
    rows as training; one row per key and split."""
    n = df.count()
    k = floor_share(ratio, n)
    rows = df.select(col(key), *[col(c) for c in keep], F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("split"))
    u = uniform(seed, "split", F.col("split"), col(key))
    rows = rows.withColumn("u", u)
    bounds = _boundaries(rows.select("split", key, "u"), ["split"], key, {s: k for s in range(n_splits)}, n)
    return rows.select(
        col(key), *[col(c) for c in keep], "split", _membership(F.col("u"), col(key), [F.col("split")], bounds).alias("is_train")
    )


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(col(label)).count().collect()}


def stratified_splits(
    df: DataFrame, key: str, label: str, ratio: float = 0.8, n_splits: int = 5, seed: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """As ``shuffle_splits`` on labelled rows, with the training total shared
    among classes by largest remainder. Rows with a null label are left out."""
    labelled = df.filter(col(label).isNotNull())
    counts = class_counts(labelled, label)
    quotas = largest_remainder(counts, ratio)
    rows = labelled.select(
        col(key), col(label), *[col(c) for c in keep if c != label],
        F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("split"),
    ).withColumn("u", uniform(seed, "split", F.col("split"), col(key)))
    group_quotas = {(s, c): q for s in range(n_splits) for c, q in quotas.items()}
    bounds = _boundaries(rows.select("split", label, key, "u"), ["split", label], key, group_quotas, sum(counts.values()))
    member = _membership(F.col("u"), col(key), [F.col("split"), col(label)], bounds)
    return rows.withColumn("is_train", member).drop("u")


def stratified_flag(df: DataFrame, key: str, label: str, ratio: float = 0.8, seed: int = 0, split: int = 0) -> Column:
    """A boolean column marking one stratified training set of exact size;
    rows with a null label get null. Used to split a table in place."""
    labelled = df.filter(col(label).isNotNull())
    counts = class_counts(labelled, label)
    quotas = largest_remainder(counts, ratio)
    u = uniform(seed, "split", F.lit(split), col(key))
    narrow = labelled.select(col(label), col(key), u.alias("u"))
    bounds = _boundaries(narrow, [label], key, quotas, sum(counts.values()))
    return F.when(col(label).isNotNull(), _membership(u, col(key), [col(label)], bounds))


def entity_splits(df: DataFrame, entity: str, ratio: float = 0.8, seed: int = 0, out: str = "is_train") -> DataFrame:
    """Split rows by whole entities: exactly floor(ratio * m) of the m
    entities are training, and each row takes its entity's side."""
    entities = df.select(col(entity)).distinct()
    m = entities.count()
    k = floor_share(ratio, m)

    def u_of(c: Column) -> Column:
        return uniform(seed, "entity", c)

    narrow = entities.select(F.lit(0).alias("__g"), col(entity), u_of(col(entity)).alias("u"))
    bounds = _boundaries(narrow, ["__g"], entity, {0: k}, m)
    return df.withColumn(out, _membership(u_of(col(entity)), col(entity), [F.lit(0)], bounds))


def sample_subset(df: DataFrame, key: str, label: str | None, ratio: float, seed: int = 0) -> DataFrame:
    """One random subset of exactly floor(ratio * n) rows, stratified by
    ``label`` when given (null labels left out)."""
    if label is None:
        n = df.count()
        k = floor_share(ratio, n)
        u = uniform(seed, "subset", col(key))
        narrow = df.select(F.lit(0).alias("__g"), col(key), u.alias("u"))
        bounds = _boundaries(narrow, ["__g"], key, {0: k}, n)
        return df.filter(_membership(u, col(key), [F.lit(0)], bounds))
    labelled = df.filter(col(label).isNotNull())
    counts = class_counts(labelled, label)
    quotas = largest_remainder(counts, ratio)
    u = uniform(seed, "subset", col(key))
    narrow = labelled.select(col(label), col(key), u.alias("u"))
    bounds = _boundaries(narrow, [label], key, quotas, sum(counts.values()))
    return labelled.filter(_membership(u, col(key), [col(label)], bounds))


def patient_splits(
    df: DataFrame, entity: str, label: str, order: Sequence[str], test: float = 0.2, ratio: float = 0.8, n_splits: int = 3, seed: int = 0
) -> DataFrame:
    """Set whole entities apart for tests, and split the others several times, stratified.

    Exactly round(test * m) of the m entities have ``is_test`` true. Of the n
    others, each ``train_split_<k>`` marks floor(ratio * n), shared among the
    classes by largest remainder; it is null for test rows. An entity's class is
    the ``label`` of its first row by ``order``. ``df`` has no null labels."""
    from lacuna.session import materialize

    first = F.min_by(col(label), F.struct(*[col(c) for c in order])).alias("__class")
    entities = materialize(df.groupBy(col(entity)).agg(first))
    marked = materialize(holdout_split(entities, entity, test, seed))
    others = marked.where("NOT is_test")
    flags = {f"train_split_{k}": stratified_flag(others, entity, "__class", ratio, seed, k) for k in range(n_splits)}
    marked = marked.withColumns({name: F.when(~F.col("is_test"), flag) for name, flag in flags.items()}).drop("__class")
    return df.join(marked, entity)
