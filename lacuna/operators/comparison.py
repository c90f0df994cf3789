"""Whether two models differ in how well they rank the same rows.

Both models are judged on the rows that both predicted. A row's share is how
much of the other class the model ranks on the right side of it, ties counting
half. The mean share of the positives is the AUROC, and the variance of the
two models' shares, taken as differences row by row, gives the standard error
of the difference in AUROC (DeLong's test). The correlation between the models
is thereby allowed for, and no pair of rows is ever formed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import col
from lacuna.operators.metrics import curve_points, score_counts
from lacuna.session import materialize, ship_package

#: Standard errors below this come from rounding; they allow no test.
LEAST_ERROR = 1e-9


def paired_rows(rows: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Per group, pair of models and row that both predicted with the same target: ``score_a`` and ``score_b``.

    ``rows`` has one row per group, model and key. All of a row's predictions
    meet in one shuffle, whatever the number of models; names of models are few."""
    g = list(group_cols)
    models = sorted(r[0] for r in rows.select("model").distinct().collect())
    # A single model is paired with one that has no predictions, and so with no row.
    models += [None] * (2 - len(models))
    names = [F.lit(m).cast("string") for m in models]
    wide = rows.groupBy(*g, key, "target").agg(*[F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(f"p{i}") for i, m in enumerate(names)])
    pairs = [
        F.struct(names[i].alias("model_a"), names[j].alias("model_b"), F.col(f"p{i}").alias("score_a"), F.col(f"p{j}").alias("score_b"))
        for i, j in combinations(range(len(models)), 2)
    ]
    both = wide.select(*g, key, "target", F.explode(F.array(*pairs)).alias("pair")).select(*g, key, "target", "pair.*")
    return both.where("score_a IS NOT NULL AND score_b IS NOT NULL")


def _shares(pairs: DataFrame, g: list[str]) -> DataFrame:
    """Per group, pair, side and score: the share of a positive and of a negative with that score."""
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("prediction")) for s in "ab"]))
    long = pairs.select(*g, "target", sides.alias("s")).select(*g, "target", "s.*")
    points = curve_points(score_counts(long, [*g, "side"]), [*g, "side"])
    return points.select(
        *g,
        "side",
        "score",
        F.try_divide(F.col("N") - F.col("fp") + F.col("neg") / 2, "N").alias("positive"),
        F.try_divide(F.col("tp") - F.col("pos") / 2, "P").alias("negative"),
    )


def compare_models(rows: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Per group and pair of models: both AUROCs on common rows, their
    difference, its standard error and the two-sided p-value.

    Without both classes the AUROCs are null; with fewer than two rows of a
    class, or models that rank alike, there is no test."""
    ship_package()
    g = [*group_cols, "model_a", "model_b"]
    pairs = materialize(paired_rows(rows, group_cols, key))
    shares = materialize(_shares(pairs, g))
    positive = F.col("target") == 1
    judged = pairs
    for s in "ab":
        own = shares.where(F.col("side") == s).select(*g, F.col("score").alias(f"score_{s}"), F.struct("positive", "negative").alias(s))
        judged = judged.join(own, [*g, f"score_{s}"])
    judged = judged.select(
        *g, positive.alias("is_positive"), *[F.when(positive, F.col(f"{s}.positive")).otherwise(F.col(f"{s}.negative")).alias(s) for s in "ab"]
    )
    first, other = F.col("is_positive"), ~F.col("is_positive")
    found = judged.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.when(first, F.col(s))).alias(f"auroc_{s}") for s in "ab"],
        (
            F.var_samp(F.when(first, F.col("a") - F.col("b"))) / F.count_if(first)
            + F.var_samp(F.when(other, F.col("a") - F.col("b"))) / F.count_if(other)
        ).alias("variance"),
    )

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore").astype(float)

    # One row per pair of models is left, so the normal probability, which Spark lacks, costs nothing.
    tested = found.withColumn("difference", F.col("auroc_a") - F.col("auroc_b")).withColumn("std_error", F.sqrt("variance"))
    z = F.when(F.col("std_error") >= LEAST_ERROR, F.col("difference") / F.col("std_error"))
    tested = tested.withColumn("z", z).withColumn("p_value", two_sided("z"))
    p_value = F.when(F.col("z").isNotNull(), F.col("p_value"))
    return tested.select("model_a", "model_b", *group_cols, "n_rows", "auroc_a", "auroc_b", "difference", "std_error", p_value.alias("p_value"))
