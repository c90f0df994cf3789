"""Missing-value masks and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, col, is_missing, lit_double, missing_name
from lacuna.functions.stats import moments, quantiles
from lacuna.operators.spec import VariableSpec


def flag_missing(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``<f>__missing`` beside each feature; NaN becomes null, values are kept."""
    exprs = {f: clean(col(f)) for f in features}
    exprs.update({missing_name(f): is_missing(col(f)) for f in features})
    return df.withColumns(exprs)


def flag_and_zero_fill(df: DataFrame, features: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Mask missing values, then fill them with a raw ``fill`` (not a scaled zero)."""
    exprs = {f: F.when(is_missing(col(f)), F.lit(float(fill))).otherwise(col(f)) for f in features}
    exprs.update({missing_name(f): is_missing(col(f)) for f in features})
    return df.withColumns(exprs)


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Fill missing (null or NaN) cells of each column with a literal."""
    return df.withColumns({f: F.coalesce(clean(col(f)), lit_double(v)) for f, v in values.items()})


def impute_mean(df: DataFrame, features: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill missing values with each feature's mean (over ``fit_on``, default all rows)."""
    stats = moments(fit_on if fit_on is not None else df, features)
    return fill_with(df, {f: stats[f]["mean"] for f in features})


def spec_statistics(
    df: DataFrame, spec: dict[str, VariableSpec], features: Sequence[str], masked: dict[str, Column] | None = None
) -> dict[str, float | None]:
    """Per feature, its spec's statistic (mean or median) over present cells,
    leaving out cells where ``masked[f]`` is true. Features with no mode map to None."""
    masked = masked or {}
    means = [f for f in features if spec[f].impute_mode == "mean"]
    meds = [f for f in features if spec[f].impute_mode == "median"]
    view = df.select(
        *[F.when(~masked[f], clean(col(f))).alias(f) if f in masked else clean(col(f)).alias(f) for f in means + meds]
    )
    out: dict[str, float | None] = {f: None for f in features}
    if means:
        row = view.agg(*[F.avg(col(f)).alias(f) for f in means]).first()
        out.update({f: row[f] for f in means})
    if meds:
        out.update({f: v[0] for f, v in quantiles(view, meds, [0.5]).items()})
    return out


def impute_by_spec(df: DataFrame, spec: dict[str, VariableSpec], features: Sequence[str]) -> DataFrame:
    """Fill missing values by each variable's impute mode; features without a
    mode keep their gaps (NaN becomes null)."""
    stats = spec_statistics(df, spec, features)
    return df.withColumns({f: F.coalesce(clean(col(f)), lit_double(stats[f])) for f in features})


def impute_masked(
    df: DataFrame, spec: dict[str, VariableSpec], features: Sequence[str], masks: dict[str, Column]
) -> DataFrame:
    """Overwrite masked cells, whatever they hold, with the spec statistic
    computed from unmasked cells only; unmasked cells are unchanged. For a
    feature with no impute mode masked cells become null."""
    stats = spec_statistics(df, spec, features, masks)
    return df.withColumns({f: F.when(masks[f], lit_double(stats[f])).otherwise(clean(col(f))) for f in features})


__all__ = [
    "fill_with",
    "flag_and_zero_fill",
    "flag_missing",
    "impute_by_spec",
    "impute_masked",
    "impute_mean",
    "quantiles",
    "spec_statistics",
]
