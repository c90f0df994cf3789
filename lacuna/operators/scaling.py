"""Scaling parameters, their application, and equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, col, is_missing, lit_double, missing_name


def fit_mean_std(df: DataFrame, features: Sequence[str], train_col: str | None = None) -> DataFrame:
    """Per feature: offset = mean, scale = sample std (n-1), n = values used.

    With ``train_col`` only rows where it is true are used. One aggregate,
    then the single result row is unpivoted; it stays a lazy DataFrame."""
    aggs = []
    for f in features:
        v = clean(col(f))
        if train_col is not None:
            v = F.when(col(train_col), v)
        aggs += [F.avg(v).alias(f + "#o"), F.stddev_samp(v).alias(f + "#s"), F.count(v).alias(f + "#n")]
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(f).alias("variable"), col(f + "#o").alias("offset"), col(f + "#s").alias("scale"), col(f + "#n").alias("n"))
        for f in features
    ]
    return wide.select(F.explode(F.array(*cells)).alias("p")).select("p.*")


def fit_by_split(df: DataFrame, features: Sequence[str], train_cols: Sequence[str]) -> list[dict[str, list]]:
    """For each split, per feature the mean and sample standard deviation over its
    training rows, all from one pass over the table."""
    values = [F.when(col(t), clean(col(f))) for t in train_cols for f in features]
    found = df.agg(*[stat(v) for v in values for stat in (F.avg, F.stddev_samp)]).first()
    pairs = iter(zip(found[::2], found[1::2], strict=True))
    return [{f: list(next(pairs)) for f in features} for _ in train_cols]


def fit_min_max(df: DataFrame, features: Sequence[str], train_col: str | None = None) -> DataFrame:
    """Per feature: offset = minimum, scale = maximum - minimum."""
    aggs = []
    for f in features:
        v = clean(col(f))
        if train_col is not None:
            v = F.when(col(train_col), v)
        aggs += [F.min(v).alias(f + "#lo"), F.max(v).alias(f + "#hi")]
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(f).alias("variable"),
            col(f + "#lo").alias("offset"),
            (col(f + "#hi") - col(f + "#lo")).alias("scale"),
        )
        for f in features
    ]
    return wide.select(F.explode(F.array(*cells)).alias("p")).select("p.*")


def params_dict(params: DataFrame) -> dict[str, tuple]:
    """Collect a (variable, offset, scale) table: one small row per feature."""
    return {r["variable"]: (r["offset"], r["scale"]) for r in params.select("variable", "offset", "scale").collect()}


def apply_scaling(
    df: DataFrame, params: dict[str, tuple], features: Sequence[str], zero_missing: bool = True, mask_cols: bool = False
) -> DataFrame:
    """``(x - offset) / scale`` per feature; a zero or null scale gives null.

    With ``zero_missing`` a missing cell (null or NaN) becomes 0.0 after
    scaling; ``mask_cols`` also treats ``<f>__missing`` as missing."""
    exprs = {}
    for f in features:
        off, sc = params[f]
        v = clean(col(f))
        scaled = F.try_divide(v - lit_double(off), lit_double(sc))
        if zero_missing:
            miss = is_missing(col(f))
            if mask_cols:
                miss = miss | F.coalesce(col(missing_name(f)), F.lit(False))
            scaled = F.when(miss, F.lit(0.0)).otherwise(scaled)
        exprs[f] = scaled
    return df.withColumns(exprs)


def histogram(df: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each feature's min and max (last bin closed;
    a constant feature spans +-0.5). Empty bins are kept; a feature with no
    values gives no rows."""
    spark = df.sparkSession
    aggs = []
    for f in features:
        v = clean(col(f))
        aggs += [F.min(v).alias(f + "#lo"), F.max(v).alias(f + "#hi")]
    row = df.agg(*aggs).first()
    ranges = {}
    for f in features:
        lo, hi = row[f + "#lo"], row[f + "#hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[f] = (float(lo), float(hi))
    if not ranges:
        return spark.createDataFrame([], "variable string, bin int, lo double, hi double, count bigint")
    cells = []
    for f, (lo, hi) in ranges.items():
        v = clean(col(f))
        # The number of later bins' lower bounds, as returned, that the value reaches.
        b = sum(((v >= F.lit(lo + i * (hi - lo) / bins)).cast("int") for i in range(1, bins)), F.when(v.isNotNull(), F.lit(0)))
        cells.append(F.struct(F.lit(f).alias("variable"), b.alias("bin")))
    counted = (
        df.select(F.explode(F.array(*cells)).alias("c"))
        .select("c.*")
        .filter(F.col("bin").isNotNull())
        .groupBy("variable", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The bin frame has features x bins rows whatever the data size.
    frame = spark.createDataFrame(
        [
            (f, i, lo + i * (hi - lo) / bins, lo + (i + 1) * (hi - lo) / bins if i < bins - 1 else hi)
            for f, (lo, hi) in ranges.items()
            for i in range(bins)
        ],
        "variable string, bin int, lo double, hi double",
    )
    return frame.join(F.broadcast(counted), ["variable", "bin"], "left").select(
        "variable", "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
