"""Column statistics computed in one aggregate and returned to the driver.

Only a handful of numbers per column come back, so the main job can use
them as literals inside a single fused projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, col


def moments(df: DataFrame, features: Sequence[str]) -> dict[str, dict]:
    """Per feature: count, mean, sample std, min and max over present values."""
    aggs = []
    for f in features:
        v = clean(col(f))
        aggs += [
            F.count(v).alias(f + "#n"),
            F.avg(v).alias(f + "#mean"),
            F.stddev_samp(v).alias(f + "#std"),
            F.min(v).alias(f + "#min"),
            F.max(v).alias(f + "#max"),
        ]
    row = df.agg(*aggs).first()
    return {f: {k: row[f + "#" + k] for k in ("n", "mean", "std", "min", "max")} for f in features}


# Above this many distinct values a column's exact quantiles are found by
# distributed selection instead of one in-memory value map per column.
MAX_MAP_DISTINCT = 1_000_000
SELECTION_BUCKETS = 1024
# A bucket with at most this many distinct values is read to the driver.
LEAF_DISTINCT = 50_000


def quantiles(
    df: DataFrame, features: Sequence[str], qs: Sequence[float], method: str = "exact", accuracy: int = 10000
) -> dict[str, list]:
    """Per feature, the q-quantiles of present values.

    ``exact`` interpolates linearly between order statistics at position
    q*(n-1). Columns with few distinct values (by a sketch count) use
    Spark's exact percentile, whose buffer holds one entry per distinct
    value; others use ``selected_quantiles``. ``approx`` uses
    Greenwald-Khanna sketches with relative rank error 1/accuracy.
    """
    qs = [float(q) for q in qs]
    if method == "approx":
        aggs = [F.percentile_approx(clean(col(f)), F.array(*[F.lit(q) for q in qs]), accuracy).alias(f) for f in features]
        row = df.agg(*aggs).first()
        return {f: (list(row[f]) if row[f] is not None else [None] * len(qs)) for f in features}
    if method != "exact":
        raise ValueError(f"unknown quantile method {method!r}")
    sizes = df.agg(*[F.approx_count_distinct(clean(col(f))).alias(f) for f in features]).first()
    small = [f for f in features if (sizes[f] or 0) <= MAX_MAP_DISTINCT]
    large = [f for f in features if f not in small]
    out: dict[str, list] = {}
    if small:
        row = df.agg(*[F.percentile(clean(col(f)), F.array(*[F.lit(q) for q in qs])).alias(f) for f in small]).first()
        out.update({f: (list(row[f]) if row[f] is not None else [None] * len(qs)) for f in small})
    if large:
        out.update(selected_quantiles(df, large, qs))
    return out


def selected_quantiles(df: DataFrame, features: Sequence[str], qs: Sequence[float]) -> dict[str, list]:
    """Exact quantiles by distributed selection.

    Values are counted per (feature, value) across the cluster and kept.
    Each wanted order statistic is then narrowed down: count the values per
    equal-width bucket of the current range (a table of at most
    SELECTION_BUCKETS rows per target), step into the bucket holding the
    rank, and repeat until the bucket has at most LEAF_DISTINCT distinct
    values, which are read and ranked on the driver."""
    from lacuna.session import materialize

    cells = [F.struct(F.lit(f).alias("var"), clean(col(f)).alias("x")) for f in features]
    long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.var", "c.x").filter(F.col("x").isNotNull())
    counts = materialize(long.groupBy("var", "x").agg(F.count(F.lit(1)).alias("n")))
    meta = {r["var"]: r for r in counts.groupBy("var").agg(F.sum("n").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()}
    # target: (feature, rank) -> [lo, hi, values below lo]
    targets: dict[tuple, list] = {}
    for f in features:
        if f not in meta:
            continue
        n = meta[f]["n"]
        for q in qs:
            pos = q * (n - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                targets[(f, r)] = [meta[f]["lo"], meta[f]["hi"], 0]
    found: dict[tuple, float] = {}
    while targets:
        open_ = list(targets.items())
        b = SELECTION_BUCKETS
        exprs = []
        for i, ((f, _), (lo, hi, _)) in enumerate(open_):
            width = (hi - lo) or 1.0
            inside = (F.col("var") == F.lit(f)) & (F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi))
            bucket = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width) * b), F.lit(b - 1)).cast("int")
            exprs.append(F.when(inside, F.struct(F.lit(i).alias("t"), bucket.alias("b"))))
        tagged = counts.select("x", "n", F.explode(F.filter(F.array(*exprs), lambda e: e.isNotNull())).alias("k"))
        hist = tagged.groupBy("k.t", "k.b").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
        per: dict[int, list] = {}
        for r in hist:
            per.setdefault(r["t"], []).append((r["b"], r["n"], r["d"], r["lo"], r["hi"]))
        leaves = []
        for i, ((f, rank), (lo, hi, below)) in enumerate(open_):
            acc = below
            for _, n, d, new_lo, new_hi in sorted(per.get(i, [])):
                if acc + n > rank:
                    # The bucket's own values bound the next range, so rounding can't move one out of it.
                    if d <= LEAF_DISTINCT:
                        leaves.append((f, rank, new_lo, new_hi, acc))
                        del targets[(f, rank)]
                    else:
                        targets[(f, rank)] = [new_lo, new_hi, acc]
                    break
                acc += n
        for f, rank, lo, hi, below in leaves:
            inside = (F.col("var") == F.lit(f)) & (F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi))
            rows = sorted(
                (r["x"], r["n"]) for r in counts.filter(inside).collect()
            )
            acc = below
            for x, n in rows:
                acc += n
                if acc > rank:
                    found[(f, rank)] = x
                    break
    out = {}
    for f in features:
        if f not in meta:
            out[f] = [None] * len(qs)
            continue
        n = meta[f]["n"]
        vals = []
        for q in qs:
            pos = q * (n - 1)
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            a, c = found[(f, lo_r)], found[(f, hi_r)]
            vals.append(a + (c - a) * (pos - lo_r))
        out[f] = vals
    return out


def medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    return {f: v[0] for f, v in quantiles(df, features, [0.5]).items()}
