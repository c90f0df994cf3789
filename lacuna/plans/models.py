"""Jobs that fit, save, reload and score models on the visit table.

Every fit uses one stratified 80/20 split of the labelled visits (exact
class quotas by largest remainder) and predicts the validation visits.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import VISIT_FEATURES as FEATURES
from lacuna.functions.columns import col
from lacuna.operators import baselines, metrics, modulated, network, splits
from lacuna.operators.encoding import ordinal_encode
from lacuna.operators.quality import SIGNAL_SUFFIX, attach_quality
from lacuna.operators.scaling import fit_mean_std, params_dict
from lacuna.session import materialize, shared_dir
from lacuna.sources.prediction_log import log_predictions, read_predictions
from lacuna.sources.tables import read_table

SPLIT_SEED = 0
MODEL_SEED = 42
OUT_COLUMNS = ["visit_id", "prediction", "dementia"]


def labelled_split(spark: SparkSession, root: str, ratio: float = 0.8, split: int = 0) -> DataFrame:
    """Labelled visits with ``is_train`` from one stratified split."""
    v = read_table(spark, root, "visits").filter(F.col("dementia").isNotNull())
    return v.withColumn("is_train", splits.stratified_flag(v, "visit_id", "dementia", ratio, SPLIT_SEED, split))


def _fit_and_predict(spark, root, kind: str, complete_only: bool = False, **opts) -> DataFrame:
    v = labelled_split(spark, root)
    if complete_only:
        v = v.filter(~F.greatest(*[F.isnan(col(f)) | col(f).isNull() for f in FEATURES]))
    train, valid = v.filter("is_train"), v.filter(~F.col("is_train"))
    model = baselines.fit_baseline(kind, train, FEATURES, "dementia", seed=MODEL_SEED, **opts)
    return baselines.positive_probability(model, valid, ["visit_id", "dementia"]).select(*OUT_COLUMNS)


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _fit_and_predict(spark, root, "logistic", balance=True)


def fit_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return _fit_and_predict(spark, root, "decision_tree", depth=5)


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _fit_and_predict(spark, root, "random_forest", balance=True, trees=100)


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    # A small rate, leaf size, row subsampling and a minimum split gain keep
    # 100 trees from overfitting few complete rows.
    return _fit_and_predict(
        spark, root, "gradient_boosting", complete_only=True, trees=100, depth=3, rate=0.05, min_instances=10, subsample=0.8,
        min_gain=0.01,
    )


def fit_boosting_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    # A minimum gain per split (the counterpart of a minimum split loss) keeps
    # 100 deep trees at rate 0.3 from fitting noise in the residuals.
    return _fit_and_predict(spark, root, "boosting_with_nulls", trees=100, depth=6, rate=0.3, min_gain=0.01)


def fit_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    return _fit_and_predict(spark, root, "linear_svm", C=1.0)


def score_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Fit a logistic baseline, save it, reload it and score every visit."""
    v = labelled_split(spark, root)
    model = baselines.fit_baseline("logistic", v.filter("is_train"), FEATURES, "dementia", balance=True)
    path = f"{shared_dir(spark)}/models/logistic-{uuid.uuid4().hex}"
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    every = read_table(spark, root, "visits")
    return baselines.positive_probability(loaded, every, ["visit_id", "dementia"]).select(*OUT_COLUMNS)


# Network preset for the visit table: hidden widths, modulator widths.
PRESET = {"hidden": (4, 2), "modulator": (8, 4), "activation": "relu", "modulator_activation": "relu", "data_input_modulate": True}


def network_rows(spark: SparkSession, root: str, v: DataFrame, fit_rows: DataFrame) -> tuple[DataFrame, int]:
    """Model rows for the network: scaled features (scaling fitted on
    ``fit_rows``), the scanner code, and quality signals (1.0 for missing cells,
    0.0 for present ones without a signal). Training reads them several times,
    so its callers store them first."""
    v = ordinal_encode(v, "scanner", "scanner_code", among=read_table(spark, root, "visits"))
    v = attach_quality(v, read_table(spark, root, "quality"), "visit_id", FEATURES)
    params = params_dict(fit_mean_std(fit_rows, FEATURES))
    rows = modulated.model_inputs(
        v, "visit_id", FEATURES, params, {f: col(f + SIGNAL_SUFFIX) for f in FEATURES}, ["scanner_code"], "dementia",
        keep=["dementia", "is_train", *FEATURES],
    )
    return rows, len(FEATURES) + 1


def _fitted_network(rows: DataFrame, d: int, plus: bool) -> tuple[network.NetworkConfig, dict]:
    cfg = network.NetworkConfig(n_inputs=d, plus=plus, **PRESET)
    fit = modulated.FitConfig(rounds=40, local_epochs=2, rate=0.01, seed=MODEL_SEED, patience=3)
    params, _, _ = modulated.fit_early_stopping(rows.filter("is_train"), cfg, fit, "visit_id")
    return cfg, params


def fit_modulated(spark: SparkSession, root: str, plus: bool = False) -> DataFrame:
    """Fit the modulated network on training visits; predict validation visits."""
    v = labelled_split(spark, root)
    rows, d = network_rows(spark, root, v, v.filter("is_train"))
    rows = materialize(rows)
    cfg, params = _fitted_network(rows, d, plus)
    return modulated.score(rows.filter(~F.col("is_train")), cfg, params, "visit_id", ["dementia"]).select(*OUT_COLUMNS)


def _score_every_visit(spark: SparkSession, root: str, plus: bool) -> DataFrame:
    """Fit the network on labelled visits, save it, reload it and score all visits."""
    v = labelled_split(spark, root)
    train = v.filter("is_train")
    rows, d = network_rows(spark, root, v, train)
    cfg, params = _fitted_network(materialize(rows), d, plus)
    path = f"{shared_dir(spark)}/models/network-{uuid.uuid4().hex}"
    spark.createDataFrame([(network.params_to_json(params), cfg.to_json())], "params string, config string").write.json(path)
    saved = spark.read.schema("params string, config string").json(path).first()
    every = read_table(spark, root, "visits").withColumn("is_train", F.lit(False))
    rows, _ = network_rows(spark, root, every, train)
    cfg, params = network.NetworkConfig.from_json(saved["config"]), network.params_from_json(saved["params"])
    return modulated.score(rows, cfg, params, "visit_id", ["dementia"]).select(*OUT_COLUMNS)


def score_modulated(spark: SparkSession, root: str) -> DataFrame:
    """Every visit scored by a fitted and reloaded modulated network."""
    return _score_every_visit(spark, root, plus=False)


def score_modulated_plus(spark: SparkSession, root: str) -> DataFrame:
    """The same with a fixed dense layer added to a bias-free modulated one."""
    return _score_every_visit(spark, root, plus=True)


def cross_validate(spark: SparkSession, root: str, n_splits: int = 3, parallelism: int | None = None) -> DataFrame:
    """Per stored split: mean-impute and scale from that split's training
    rows, fit a fresh class-weighted logistic model, log its validation
    predictions, and report validation metrics.

    The split models are fitted by up to ``parallelism`` (default: all
    splits) concurrent Spark jobs, as MLlib's cross-validator does, so the
    many short jobs of each fit overlap; the log is then written one split
    at a time."""
    v = read_table(spark, root, "visits").filter(F.col("dementia").isNotNull())
    marked = splits.stratified_splits(v, "visit_id", "dementia", 0.8, n_splits, SPLIT_SEED, keep=FEATURES).cache()
    log = f"{shared_dir(spark)}/predictions/cross-validate-{uuid.uuid4().hex}"
    run_id = uuid.uuid4().hex

    def part(s: int) -> DataFrame:
        return marked.filter(F.col("split") == F.lit(s))

    def fit(s: int):
        return baselines.fit_baseline("logistic", part(s).filter("is_train"), FEATURES, "dementia", balance=True)

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism or n_splits, n_splits))) as pool:
            fitted = list(pool.map(fit, range(n_splits)))
        for s, model in enumerate(fitted):
            preds = baselines.positive_probability(model, part(s).filter(~F.col("is_train")), ["visit_id", "dementia"])
            log_predictions(preds.withColumn("target", F.col("dementia").cast("double")), log, run_id, "logistic", s, 0)
    finally:
        marked.unpersist()
    logged = read_predictions(spark, log)
    g = ["split"]
    return metrics.ranking_metrics(metrics.score_counts(logged, g), g).select(
        "split", F.col("n_rows").alias("n_validation"), "auroc", "average_precision"
    )


def preprocess(spark: SparkSession, root: str) -> DataFrame:
    """One stratified split of the labelled visits prepared with the flag
    strategy: features scaled by training-row statistics (a missing cell
    becomes the scaled zero), masks, scanner indicators with repeated
    masks, the label and the split side."""
    from lacuna.operators.prepare import preprocess as prepare

    v = labelled_split(spark, root)
    return prepare(v, "visit_id", FEATURES, ["scanner"], "dementia", "is_train", strategy="flag")
