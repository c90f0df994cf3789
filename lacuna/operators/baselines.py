"""Classical baselines as MLlib pipelines.

Each pipeline carries its own missing-value strategy, so a saved model
scores new rows exactly as it was trained (missing cells are never silently
zero-filled). Baselines see values only, never masks or quality signals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, SQLTransformer, StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stand-ins for a missing value in the two copies of a feature that let
# boosted trees send missing cells to either side of a split.
MISSING_LOW = -1.0e9
MISSING_HIGH = 1.0e9


def _imputed(features: Sequence[str]) -> tuple[list, list[str]]:
    out = [f + "__imp" for f in features]
    nan_to_null = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"nanvl(`{f}`, CAST(NULL AS DOUBLE)) AS `{f}__raw`" for f in features) + " FROM __THIS__"
    )
    imp = Imputer(inputCols=[f + "__raw" for f in features], outputCols=out, strategy="mean")
    return [nan_to_null, imp], out


def _assembled(cols: list[str], scale: bool) -> list:
    stages = [VectorAssembler(inputCols=cols, outputCol="features_raw" if scale else "features", handleInvalid="keep")]
    if scale:
        stages.append(StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True))
    return stages


def baseline_pipeline(kind: str, features: Sequence[str], label: str, n_train: int, **opts) -> Pipeline:
    """A pipeline for one baseline kind: logistic, decision_tree,
    random_forest, gradient_boosting, boosting_with_nulls or linear_svm."""
    features = list(features)
    weight = opts.get("weight_col")
    if kind == "boosting_with_nulls":
        split = SQLTransformer(
            statement="SELECT *, "
            + ", ".join(
                f"coalesce(nanvl(`{f}`, CAST(NULL AS DOUBLE)), {MISSING_LOW}) AS `{f}__lo`, "
                f"coalesce(nanvl(`{f}`, CAST(NULL AS DOUBLE)), {MISSING_HIGH}) AS `{f}__hi`"
                for f in features
            )
            + " FROM __THIS__"
        )
        cols = [c for f in features for c in (f + "__lo", f + "__hi")]
        gbt = GBTClassifier(
            labelCol=label, featuresCol="features", maxIter=opts.get("trees", 100), maxDepth=opts.get("depth", 6),
            stepSize=opts.get("rate", 0.3), seed=opts.get("seed", 42), minInfoGain=opts.get("min_gain", 0.0),
        )
        return Pipeline(stages=[split, *_assembled(cols, False), gbt])
    if kind == "gradient_boosting":
        cols = list(features)
        gbt = GBTClassifier(
            labelCol=label, featuresCol="features", maxIter=opts.get("trees", 100), maxDepth=opts.get("depth", 3),
            stepSize=opts.get("rate", 0.1), seed=opts.get("seed", 42),
            minInstancesPerNode=opts.get("min_instances", 1), subsamplingRate=opts.get("subsample", 1.0),
            minInfoGain=opts.get("min_gain", 0.0),
        )
        return Pipeline(stages=[*_assembled(cols, False), gbt])
    pre, cols = _imputed(features)
    if kind == "logistic":
        lr = LogisticRegression(
            labelCol=label, featuresCol="features", regParam=opts.get("reg", 1.0 / max(1, n_train)),
            elasticNetParam=opts.get("l1_ratio", 0.0), maxIter=opts.get("max_iter", 100),
            **({"weightCol": weight} if weight else {}),
        )
        return Pipeline(stages=[*pre, *_assembled(cols, True), lr])
    if kind == "decision_tree":
        dt = DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=opts.get("depth", 5), seed=opts.get("seed", 42))
        return Pipeline(stages=[*pre, *_assembled(cols, False), dt])
    if kind == "random_forest":
        rf = RandomForestClassifier(
            labelCol=label, featuresCol="features", numTrees=opts.get("trees", 100), maxDepth=opts.get("depth", 10),
            seed=opts.get("seed", 42), **({"weightCol": weight} if weight else {}),
        )
        return Pipeline(stages=[*pre, *_assembled(cols, False), rf])
    if kind == "linear_svm":
        c = opts.get("C", 1.0)
        svm = LinearSVC(
            labelCol=label, featuresCol="features", regParam=1.0 / (c * max(1, n_train)), maxIter=opts.get("max_iter", 100),
            predictionCol="svm_prediction", rawPredictionCol="svm_raw",
        )
        margin = VectorSlicer(inputCol="svm_raw", outputCol="svm_margin", indices=[1])
        platt = LogisticRegression(labelCol=label, featuresCol="svm_margin", regParam=0.0)
        return Pipeline(stages=[*pre, *_assembled(cols, True), svm, margin, platt])
    raise ValueError(f"unknown baseline {kind!r}")


def class_weights(df: DataFrame, label: str, out: str = "class_weight") -> DataFrame:
    """Weight each row by n / (classes * n_class): classes count equally."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n, k = sum(counts.values()), len(counts)
    expr = F.lit(1.0)
    for c, nc in counts.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(n / (k * nc))).otherwise(expr)
    return df.withColumn(out, expr)


def fit_baseline(kind: str, train: DataFrame, features: Sequence[str], label: str, **opts) -> PipelineModel:
    n = train.count()
    if opts.pop("balance", False):
        train = class_weights(train, label)
        opts["weight_col"] = "class_weight"
    return baseline_pipeline(kind, features, label, n, **opts).fit(train)


def positive_probability(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows of ``keep`` and ``prediction`` = probability of class 1."""
    return model.transform(rows).select(*keep, vector_to_array(F.col("probability"))[1].alias("prediction"))
