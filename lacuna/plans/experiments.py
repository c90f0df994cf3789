"""End-to-end experiments: dataset bundles, training with per-epoch
validation and logging, and robustness studies under damage and noise."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import VISIT_FEATURES as FEATURES
from lacuna.functions.columns import clean, col, is_missing
from lacuna.functions.keyed import gaussian, uniform
from lacuna.functions.stats import moments, quantiles
from lacuna.operators import assemble, baselines, bootstrap, measures, metrics, missing, modulated, network
from lacuna.operators.clean import null_out_of_range
from lacuna.operators.observations import STAY_COLUMNS, current_observations
from lacuna.operators.quality import SIGNAL_SUFFIX, attach_quality
from lacuna.operators.scaling import fit_by_split, fit_mean_std, params_dict
from lacuna.operators.spec import read_spec
from lacuna.operators.splits import patient_splits
from lacuna.plans.models import MODEL_SEED, PRESET, labelled_split, network_rows
from lacuna.session import materialize, shared_dir
from lacuna.sources.bundle import load_dataset, save_dataset
from lacuna.sources.prediction_log import log_predictions, read_predictions
from lacuna.sources.tables import read_table

BOOTSTRAP_REPLICATES = 1000
BOOTSTRAP_SEED = 42
DAMAGE_SEED = 7


def _new_dir(spark: SparkSession, kind: str) -> str:
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def build_visit_dataset(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Clean visit features by the spec (NaN and out-of-range values become
    null), drop unlabelled visits, mark one stratified 80/20 split, and save
    a bundle with the specs, the split count and training-row scaling."""
    from lacuna.operators.splits import stratified_flag

    spec = read_spec(read_table(spark, root, "variables"))
    v = read_table(spark, root, "visits").filter(F.col("dementia").isNotNull())
    v = null_out_of_range(v.select("visit_id", *FEATURES, "dementia"), spec, FEATURES)
    v = v.withColumn("train_split_0", stratified_flag(v, "visit_id", "dementia", 0.8, 0, 0))
    scaling = params_dict(fit_mean_std(v, FEATURES, train_col="train_split_0"))
    meta = {
        "variables": {f: spec[f].to_json() for f in [*FEATURES, "dementia"] if f in spec},
        "outputs": ["dementia"],
        "number_of_splits": 1,
        "training_split": 0.8,
        "validation_split": 0.2,
        "test_split": 0.0,
        "mean_std_normalization": [{f: list(scaling[f]) for f in FEATURES}],
    }
    path = path or _new_dir(spark, "datasets")
    save_dataset(v, path, meta)
    rows, _ = load_dataset(spark, path)
    return rows


def build_stay_dataset(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One row per stay: the mean of each observation variable (after the
    spec's operations and range cleaning), its missing flag, the imputed
    value by the spec, and the standardised total of each drug; saved as a
    bundle. Repeated and superseded observations count once, with their latest
    value. Rows are dealt by stay and observation before they are averaged, so
    many tasks share a stay with very many."""
    spec = read_spec(read_table(spark, root, "variables"))
    obs_vars = [n for n, s in spec.items() if s.source_table == "observations"]
    drugs = {c.lower(): s.standard_unit for s in spec.values() if s.category == "medication" for c in s.codes}
    current = current_observations(read_table(spark, root, "observations"), STAY_COLUMNS)
    long = assemble.apply_variable_spec(current, read_table(spark, root, "admissions"), spec)
    per_obs = long.repartition("stay_id", "obs_id").groupBy("stay_id").agg(
        *[F.avg(F.when(F.col("variable") == F.lit(n), F.col("value"))).alias(n) for n in obs_vars]
    )
    doses = measures.standardize_doses(read_table(spark, root, "doses"), read_table(spark, root, "patients"), drugs)
    per_drug = doses.groupBy("stay_id").agg(
        *[F.sum(F.when(F.col("drug") == F.lit(d), F.col("amount_std"))).alias(f"{d}_total") for d in sorted(drugs)]
    )
    stays = (
        read_table(spark, root, "admissions")
        .select("stay_id", "patient_id", F.trim("ward").alias("ward"))
        .join(per_obs, "stay_id", "left")
        .join(per_drug, "stay_id", "left")
    )
    # The fills are fitted in several passes over the stays; stored, these are assembled once.
    stays = materialize(missing.flag_missing(stays, obs_vars))
    stays = missing.impute_by_spec(stays, spec, obs_vars)
    meta = {"variables": {n: spec[n].to_json() for n in obs_vars}, "drugs": drugs, "number_of_splits": 0}
    path = path or _new_dir(spark, "datasets")
    save_dataset(stays, path, meta)
    rows, _ = load_dataset(spark, path)
    return rows


def train_modulated_and_validate(spark: SparkSession, root: str, max_epochs: int = 40, patience: int = 3) -> DataFrame:
    """Fit the modulated network on one stratified split. After every epoch:
    score the validation visits, log the predictions (partitioned by model,
    split and epoch), compute validation AUROC, checkpoint the weights.
    Stop once AUROC has not improved for more than ``patience`` epochs.
    Then write the epoch summary and split matrix, and return the best
    epoch's validation predictions."""
    v = labelled_split(spark, root)
    rows, d = network_rows(spark, root, v, v.filter("is_train"))
    # Counting, training and validation each read the rows; stored, these are prepared once.
    rows = materialize(rows.select("visit_id", "x", "m", "label", "is_train", F.col("label").alias("target")))
    cfg = network.NetworkConfig(n_inputs=d, **PRESET)
    fit = modulated.FitConfig(rounds=max_epochs, local_epochs=1, rate=0.01, seed=MODEL_SEED, patience=patience)
    run = uuid.uuid4().hex
    base = _new_dir(spark, "runs")
    log, ckpt = f"{base}/predictions", f"{base}/checkpoints"
    valid = rows.filter(~F.col("is_train"))
    n_valid = valid.count()
    best = {"auc": None, "epoch": -1, "params": None, "bad": 0}

    def on_epoch(epoch: int, params: dict) -> bool:
        scored = modulated.score(valid, cfg, params, "visit_id", ["target"])
        log_predictions(scored, log, run, "modulated", 0, epoch)
        save_network(spark, f"{ckpt}/epoch={epoch}", cfg, params)
        logged = read_predictions(spark, log, "modulated", 0, epoch)
        auc = metrics.ranking_metrics(metrics.score_counts(logged, []), [], cut=False, max_group_rows=n_valid).first()["auroc"]
        if auc is not None and (best["auc"] is None or auc > best["auc"]):
            best.update(auc=auc, epoch=epoch, params={k: x.copy() for k, x in params.items()}, bad=0)
        elif auc is not None and auc == best["auc"]:
            best["bad"] = 0
        else:
            best["bad"] += 1
        return best["bad"] > patience

    modulated.fit_network(rows.filter("is_train"), cfg, fit, "visit_id", on_epoch)
    metrics.epoch_summary(read_predictions(spark, log)).write.mode("overwrite").parquet(f"{base}/epoch_summary")
    metrics.split_matrix(spark.read.parquet(f"{base}/epoch_summary"), [0]).write.mode("overwrite").parquet(f"{base}/split_matrix")
    best_rows = read_predictions(spark, log, "modulated", 0, best["epoch"])
    return best_rows.select("visit_id", "prediction", F.col("target").cast("int").alias("dementia"))


def save_network(spark: SparkSession, path: str, cfg: network.NetworkConfig, params: dict) -> None:
    """Write a network, which is one small row, to ``path``."""
    row = [F.lit(network.params_to_json(params)).alias("params"), F.lit(cfg.to_json()).alias("config")]
    spark.range(0, 1, 1, 1).select(*row).write.mode("overwrite").json(path)


def load_network(spark: SparkSession, path: str) -> tuple[network.NetworkConfig, dict]:
    saved = spark.read.schema("params string, config string").json(path).first()
    return network.NetworkConfig.from_json(saved["config"]), network.params_from_json(saved["params"])


def best_epoch(epochs: DataFrame) -> int:
    """The epoch with the highest validation AUROC in a table of logged metrics, the earliest of equals."""
    return epochs.where("auroc IS NOT NULL").orderBy(F.desc("auroc"), "epoch").first()["epoch"]


def select_and_test_modulated(
    spark: SparkSession, root: str, max_epochs: int = 30, patience: int = 5, path: str | None = None
) -> DataFrame:
    """Fit the modulated network, saving it after every epoch; read the one that
    validated best back, and score patients it has never seen.

    A fifth of the patients are for the test, and four fifths of the others for
    training. ``path`` gets the networks and the validation metrics by epoch.
    Training stops early once AUROC has not risen for more than ``patience`` epochs."""
    base = path or _new_dir(spark, "runs")
    v = read_table(spark, root, "visits").where("dementia IS NOT NULL")
    v = patient_splits(v, "patient_id", "dementia", ["visit_ts", "visit_id"], n_splits=1, seed=MODEL_SEED)
    v = attach_quality(v, read_table(spark, root, "quality"), "visit_id", FEATURES)
    scaling = fit_by_split(v, FEATURES, ["train_split_0"])[0]
    signals = {f: col(f + SIGNAL_SUFFIX) for f in FEATURES}
    sides = ["patient_id", "dementia", "is_test", "train_split_0"]
    rows = materialize(modulated.model_inputs(v, "visit_id", FEATURES, {f: tuple(s) for f, s in scaling.items()}, signals, (), "dementia", keep=sides))
    valid = rows.where("NOT is_test AND NOT train_split_0")
    n_valid = valid.count()
    cfg = network.NetworkConfig(n_inputs=len(FEATURES), **PRESET)
    fit = modulated.FitConfig(rounds=max_epochs, local_epochs=1, rate=0.01, seed=MODEL_SEED)
    history: list[float] = []

    def on_epoch(epoch: int, params: dict) -> bool:
        save_network(spark, f"{base}/networks/{epoch}", cfg, params)
        counts = metrics.score_counts(modulated.score(valid, cfg, params, "visit_id", ["label"]), [], "prediction", "label")
        found = metrics.ranking_metrics(counts, [], cut=False, max_group_rows=n_valid).first()
        auc, precision = (found["auroc"], found["average_precision"]) if found else (None, None)
        row = [F.lit(epoch).alias("epoch"), F.lit(auc).cast("double").alias("auroc"), F.lit(precision).cast("double").alias("average_precision")]
        spark.range(0, 1, 1, 1).select(*row).write.mode("append").parquet(f"{base}/epochs")
        history.append(-1.0 if auc is None else auc)
        return len(history) - 1 - history.index(max(history)) > patience

    modulated.fit_network(rows.where("train_split_0"), cfg, fit, "visit_id", on_epoch)
    epoch = best_epoch(spark.read.parquet(f"{base}/epochs"))
    scored = modulated.score(rows.where("is_test"), *load_network(spark, f"{base}/networks/{epoch}"), "visit_id", ["patient_id", "dementia"])
    return scored.select("visit_id", "patient_id", F.lit(epoch).alias("epoch"), "prediction", "dementia")


# Damage levels of the robustness sweep: random removal shares, quantile
# levels (cells above are masked; lower is harsher) and masked feature counts.
RANDOM_LEVELS = (0.0, 0.2, 0.4, 0.6, 0.8)
QUANTILE_LEVELS = (0.2, 0.4, 0.6, 0.8)
FEATURE_LEVELS = (1, 2, 3, 4, 5)


def _fit_both(net_rows: DataFrame, base_rows: DataFrame, cfg, fit, key: str):
    """Fit the network and the logistic baseline as concurrent Spark jobs
    (the two fits are independent); returns the network's parameters and
    the baseline model."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        net = pool.submit(modulated.fit_early_stopping, net_rows, cfg, fit, key)
        base = pool.submit(baselines.fit_baseline, "logistic", base_rows, FEATURES, "dementia", balance=True)
        return net.result()[0], base.result()


def _fitted_models(spark, root):
    v = labelled_split(spark, root)
    rows, d = network_rows(spark, root, v, v.filter("is_train"))
    rows = materialize(rows)
    cfg = network.NetworkConfig(n_inputs=d, **PRESET)
    fit = modulated.FitConfig(rounds=40, local_epochs=2, rate=0.01, seed=MODEL_SEED, patience=3)
    params, logistic = _fit_both(rows.filter("is_train"), v.filter("is_train"), cfg, fit, "visit_id")
    return rows, cfg, params, logistic


def _score_both(damaged: DataFrame, groups: list[str], cfg, params, logistic) -> DataFrame:
    """Score damaged rows with the network (values x, signals m) and the
    logistic baseline (raw features with masked cells null)."""
    keep = [*groups, "dementia"]
    net = modulated.score(damaged.withColumn("row_key", F.concat_ws("|", *[F.col(c).cast("string") for c in ["visit_id", *groups]])),
                          cfg, params, "row_key", ["visit_id", *keep])
    net = net.select(F.lit("modulated").alias("model"), "visit_id", *keep, "prediction")
    base = baselines.positive_probability(logistic, damaged, ["visit_id", *keep]).select(
        F.lit("logistic").alias("model"), "visit_id", *keep, "prediction"
    )
    return net.unionByName(base)


def _report(scored: DataFrame, groups: list[str], replicates: int) -> DataFrame:
    g = ["model", *groups]
    rows = scored.withColumn("target", F.col("dementia").cast("double"))
    # Both need the counted scores; without this, every row would be damaged and scored twice.
    counts = materialize(metrics.score_counts(rows, g))
    point = metrics.ranking_metrics(counts, g)
    reps = bootstrap.bootstrap_counted(counts, g, replicates, BOOTSTRAP_SEED)
    spread = reps.groupBy(*g).agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("auroc").alias("auroc_mean"),
        F.percentile("auroc", F.lit(0.025)).alias("auroc_p025"),
        F.percentile("auroc", F.lit(0.975)).alias("auroc_p975"),
        F.avg("auprc").alias("auprc_mean"),
        F.percentile("auprc", F.lit(0.025)).alias("auprc_p025"),
        F.percentile("auprc", F.lit(0.975)).alias("auprc_p975"),
    )
    return point.join(spread, g, "left")


def robustness_evaluation(spark: SparkSession, root: str, replicates: int = BOOTSTRAP_REPLICATES) -> DataFrame:
    """For the fitted network and logistic baseline, and each damage level
    (random removal, quantile masking, whole-feature masking) applied to the
    validation visits: AUROC and average precision with bootstrap spread.

    Levels become rows (one exploded copy of each validation visit per
    level), so every level is scored and measured by one plan."""
    rows, cfg, params, logistic = _fitted_models(spark, root)
    valid = rows.filter(~F.col("is_train"))
    n = len(FEATURES)
    xs = [F.col("x")[i] for i in range(n)]
    thresholds = quantiles(valid.select(*[x.alias(f) for x, f in zip(xs, FEATURES)]), FEATURES, QUANTILE_LEVELS)
    levels = [("random", float(p)) for p in RANDOM_LEVELS] + [("quantile", float(q)) for q in QUANTILE_LEVELS] + [
        ("features", float(k)) for k in FEATURE_LEVELS
    ]
    grid = valid.select("*", F.explode(F.array(*[F.struct(F.lit(a).alias("paradigm"), F.lit(b).alias("level")) for a, b in levels])).alias("lv"))
    grid = grid.select("*", "lv.paradigm", "lv.level").drop("lv")
    masks = []
    for i, f in enumerate(FEATURES):
        drawn = uniform(DAMAGE_SEED, "mask", F.lit(f), F.col("visit_id")) < F.col("level")
        q_thr = F.lit(None).cast("double")
        for j, q in enumerate(QUANTILE_LEVELS):
            t = thresholds[f][j]
            q_thr = F.when(F.col("level") == F.lit(float(q)), F.lit(t)).otherwise(q_thr)
        above = F.coalesce(xs[i] > q_thr, F.lit(False))
        masks.append(
            F.when(F.col("paradigm") == "random", drawn)
            .when(F.col("paradigm") == "quantile", above)
            .otherwise(F.lit(float(i)) < F.col("level"))
        )
    x2 = F.array(*[F.when(masks[i], F.lit(0.0)).otherwise(xs[i]) for i in range(n)], F.col("x")[n])
    m2 = F.array(*[F.when(masks[i], F.lit(1.0)).otherwise(F.col("m")[i]) for i in range(n)], F.col("m")[n])
    damaged = grid.withColumns({"x": x2, "m": m2, **{f: F.when(masks[i], F.lit(None).cast("double")).otherwise(clean(col(f))) for i, f in enumerate(FEATURES)}})
    alive = F.greatest(*[~(is_missing(col(f))) for f in FEATURES])
    damaged = damaged.filter((F.col("paradigm") != "random") | alive)
    return _report(_score_both(damaged, ["paradigm", "level"], cfg, params, logistic), ["paradigm", "level"], replicates)


# Noise levels: the upper end of the per-cell strength range, in feature
# standard deviations.
NOISE_LEVELS = (0.0, 0.5, 1.0, 2.0, 5.0, 10.0)


def noise_robustness_evaluation(spark: SparkSession, root: str, replicates: int = BOOTSTRAP_REPLICATES) -> DataFrame:
    """Both models trained on visits noised with strengths up to one standard
    deviation, the per-cell noise level serving as the network's quality
    signal; then validation visits noised at each level and compared by
    AUROC and average precision with bootstrap spread."""
    v = labelled_split(spark, root)
    stats = moments(v.filter("is_train"), FEATURES)
    grid = v.select("*", F.explode(F.array(F.lit(-1.0), *[F.lit(float(x)) for x in NOISE_LEVELS])).alias("level"))
    # level -1 marks the training copy, noised with strengths up to 1 std
    top = F.when(F.col("level") < 0, F.lit(1.0)).otherwise(F.col("level"))
    noisy, sig = {}, {}
    for f in FEATURES:
        s = float(stats[f]["std"] or 0.0)
        sigma = uniform(DAMAGE_SEED, "noise-scale", F.lit(f), F.col("visit_id"), F.col("level")) * top * F.lit(s)
        z = gaussian(DAMAGE_SEED, "noise", F.lit(f), F.col("visit_id"), F.col("level"))
        noisy[f] = clean(col(f)) + sigma * z
        # Signal: the cell's strength on one scale for all levels; 0 without noise.
        sig[f] = F.coalesce(F.try_divide(sigma, F.lit(max(NOISE_LEVELS) * max(stats[g]["std"] or 0.0 for g in FEATURES))), F.lit(0.0))
    grid = grid.withColumns({**noisy, **{f + "_signal": sig[f] for f in FEATURES}})
    grid = grid.filter(((F.col("level") < 0) & F.col("is_train")) | ((F.col("level") >= 0) & ~F.col("is_train")))
    params = params_dict(fit_mean_std(grid.filter(F.col("level") < 0), FEATURES))
    from lacuna.operators.encoding import ordinal_encode

    grid = ordinal_encode(grid, "scanner", "scanner_code", among=read_table(spark, root, "visits"))
    grid = grid.withColumn("row_key", F.concat_ws("|", F.col("visit_id").cast("string"), F.col("level").cast("string")))
    rows = modulated.model_inputs(
        grid,
        "row_key", FEATURES, params, {f: col(f + "_signal") for f in FEATURES}, ["scanner_code"], "dementia",
        keep=["visit_id", "level", "dementia", *FEATURES],
    )
    # Both fits and both models read the noised visits several times; stored, these are noised once.
    rows = materialize(rows)
    cfg = network.NetworkConfig(n_inputs=len(FEATURES) + 1, **PRESET)
    fit = modulated.FitConfig(rounds=40, local_epochs=2, rate=0.01, seed=MODEL_SEED, patience=3)
    train = rows.filter(F.col("level") < 0)
    net_params, logistic = _fit_both(train, train, cfg, fit, "row_key")
    test = rows.filter(F.col("level") >= 0)
    net = modulated.score(test, cfg, net_params, "row_key", ["visit_id", "level", "dementia"]).select(
        F.lit("modulated").alias("model"), "visit_id", "level", "dementia", "prediction"
    )
    base = baselines.positive_probability(logistic, test, ["visit_id", "level", "dementia"]).select(
        F.lit("logistic").alias("model"), "visit_id", "level", "dementia", "prediction"
    )
    return _report(net.unionByName(base), ["level"], replicates)
