"""One split's full preparation for learning, as one fused projection.

Scaling parameters are fitted on the split's training rows before any
fill; then the chosen missing-value strategy, scaling, categorical
encoding and the label are applied in a single ``select`` over all rows,
with ``is_train`` marking the split's side.

Strategies (numeric cells; categorical encoding in brackets):

- ``flag``: mask, zero-fill in raw units, then scale, so a missing cell
  becomes ``-mean/std`` (``fill_space='scaled'`` gives 0.0 instead)
  [indicators without a null level, mask repeated per indicator];
- ``default_flag``: mask, impute masked cells by the spec's mode, scale [as flag];
- ``default``: impute by the spec's mode (gaps stay where no mode) [null level];
- ``mean``: impute by the mean over ``fit_on`` rows (default all) [null level];
- anything else: mask, gaps stay null after scaling [no null level].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import any_of, clean, col, is_missing, lit_double, missing_name
from lacuna.functions.stats import moments
from lacuna.operators.encoding import indicator_names, vocabulary
from lacuna.operators.missing import spec_statistics
from lacuna.operators.scaling import fit_mean_std, params_dict
from lacuna.operators.spec import VariableSpec

MASKED_STRATEGIES = ("flag", "default_flag")


def preprocess(
    df: DataFrame,
    key: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    train_col: str,
    strategy: str = "flag",
    spec: dict[str, VariableSpec] | None = None,
    fill_space: str = "raw",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    params = params_dict(fit_mean_std(df, numeric, train_col=train_col))
    masked = strategy not in ("default", "mean")
    if strategy == "default_flag" or strategy == "default":
        if spec is None:
            raise ValueError(f"strategy {strategy!r} needs the variable spec")
        stats = spec_statistics(df, spec, numeric)
    elif strategy == "mean":
        m = moments(fit_on if fit_on is not None else df, numeric)
        stats = {f: m[f]["mean"] for f in numeric}
    else:
        stats = {}
    out: list[Column] = [col(key)]
    for f in numeric:
        off, sc = params[f]
        v = clean(col(f))
        if strategy == "flag":
            v = F.coalesce(v, F.lit(0.0))
        elif strategy in ("default_flag", "default", "mean"):
            v = F.coalesce(v, lit_double(stats.get(f)))
        scaled = F.try_divide(v - lit_double(off), lit_double(sc))
        if strategy == "flag" and fill_space == "scaled":
            scaled = F.when(is_missing(col(f)), F.lit(0.0)).otherwise(scaled)
        out.append(scaled.alias(f))
    if masked:
        out += [is_missing(col(f)).alias(missing_name(f)) for f in numeric]
    for c in categorical:
        levels = vocabulary(df, c)
        for name, lv in zip(indicator_names(c, levels), levels):
            out.append(F.coalesce(col(c) == F.lit(lv), F.lit(False)).cast("int").alias(name))
            if strategy in MASKED_STRATEGIES:
                out.append(col(c).isNull().alias(missing_name(name)))
        if not masked:
            out.append(col(c).isNull().cast("int").alias(f"{c}_nan"))
    out += [col(label), col(train_col).alias("is_train")]
    return df.select(*out)


def select_split(df: DataFrame, side: str = "training", train_col: str = "is_train", entity: str | None = None) -> tuple[DataFrame, int]:
    """Rows of one side of a split and its size, in rows or distinct entities."""
    if side not in ("training", "validation"):
        raise ValueError("side is 'training' or 'validation'")
    rows = df.filter(col(train_col) if side == "training" else ~col(train_col))
    size = rows.select(col(entity)).distinct().count() if entity else rows.count()
    return rows, size


def degrade_validation(
    prepared: DataFrame,
    key: str,
    numeric: Sequence[str],
    random_p: float | None = None,
    quantile: float | None = None,
    n_features: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Damage the validation rows of a prepared table, in this order:
    random removal with probability ``random_p``, masking of cells below
    the ``quantile`` of the validation rows (fill values included), and
    masking of the first ``n_features`` features. Masked cells become 0.0
    and their masks are OR-ed with the existing ones; training rows are
    untouched. Validation rows with every feature masked by the random
    step are dropped."""
    from lacuna.operators import degrade

    train = prepared.filter(F.col("is_train"))
    valid = prepared.filter(~F.col("is_train"))
    old = {f: f"__was_{f}" for f in numeric}
    valid = valid.withColumns({old[f]: col(missing_name(f)) for f in numeric})
    if random_p is not None:
        drawn = degrade.drawn_columns(valid, key, numeric, random_p, seed)
        valid = valid.withColumns(
            {**{f: F.when(drawn[f], F.lit(0.0)).otherwise(col(f)) for f in numeric},
             **{missing_name(f): col(missing_name(f)) | drawn[f] for f in numeric}}
        )
        valid = valid.filter(any_of(~col(missing_name(f)) for f in numeric))
    if quantile is not None:
        from lacuna.functions.stats import quantiles

        thr = {f: v[0] for f, v in quantiles(valid, numeric, [quantile]).items()}
        hits = {f: F.coalesce(col(f) > lit_double(thr[f]), F.lit(False)) for f in numeric}
        valid = valid.withColumns(
            {**{f: F.when(hits[f], F.lit(0.0)).otherwise(col(f)) for f in numeric},
             **{missing_name(f): col(missing_name(f)) | hits[f] for f in numeric}}
        )
    if n_features:
        first = list(numeric)[:n_features]
        valid = valid.withColumns({**{f: F.lit(0.0) for f in first}, **{missing_name(f): F.lit(True) for f in first}})
    valid = valid.withColumns({missing_name(f): col(missing_name(f)) | col(old[f]) for f in numeric}).drop(*old.values())
    return train.unionByName(valid)
