"""Exact ranking metrics and losses over a prediction log, per group.

AUROC, average precision and the ROC and precision-recall curves share one
plan: aggregate to one row per group and distinct score with its positive
and negative weight, take running sums from the highest score down
(bucketed, see ``lacuna.functions.ranking``), then aggregate or project.
With weights, a row counts several times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.ranking import descending_running_counts

MULTICLASS_MODEL = "multiclass_modulated"
GROUP = ("model", "split", "epoch")


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """Exact repeats of a logged row count once."""
    return preds.dropDuplicates(["model", "split", "epoch", "visit_id"])


def binary_rows(preds: DataFrame) -> DataFrame:
    """Deduplicated binary-model rows with a usable (non-NaN) prediction."""
    p = distinct_predictions(preds.filter(F.col("model") != F.lit(MULTICLASS_MODEL)))
    return p.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction"))


def score_counts(
    rows: DataFrame, group_cols: Sequence[str], score: str = "prediction", label: str = "target", weight: str | None = None
) -> DataFrame:
    """One row per group and distinct score: ``pos`` and ``neg`` weight."""
    w = F.col(weight) if weight else F.lit(1)
    positive = F.col(label) == F.lit(1)
    return rows.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.sum(F.when(positive, w).otherwise(F.lit(0))).cast("double").alias("pos"),
        F.sum(F.when(positive, F.lit(0)).otherwise(w)).cast("double").alias("neg"),
    )


def curve_points(counts: DataFrame, group_cols: Sequence[str], cut: bool = True, max_group_rows: int | None = None) -> DataFrame:
    return descending_running_counts(counts, list(group_cols), "score", cut=cut, max_group_rows=max_group_rows)


def ranking_metrics(counts: DataFrame, group_cols: Sequence[str], cut: bool = True, max_group_rows: int | None = None) -> DataFrame:
    """Per group: n_rows, AUROC (ties count half) and average precision
    (step-wise: sum of recall steps times precision). A group without both
    classes gets a null AUROC; without positives a null average precision.
    ``cut=False`` skips the checkpoint, for small inputs that are cached;
    ``max_group_rows`` is a known bound on any group's rows (see
    ``descending_running_counts``)."""
    pts = curve_points(counts, group_cols, cut, max_group_rows)
    return pts.groupBy(*group_cols).agg(
        (F.first("P") + F.first("N")).cast("long").alias("n_rows"),
        F.try_divide(
            F.sum(F.col("neg") * (F.lit(2.0) * F.col("tp") - F.col("pos"))),
            F.lit(2.0) * F.first("P") * F.first("N"),
        ).alias("auroc"),
        F.try_divide(F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))), F.first("P")).alias(
            "average_precision"
        ),
    )


def auroc(rows: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    return ranking_metrics(score_counts(rows, group_cols), group_cols).select(*group_cols, "n_rows", "auroc")


def average_precision(rows: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    return ranking_metrics(score_counts(rows, group_cols), group_cols).select(*group_cols, "average_precision")


def roc_curve(rows: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, plus the origin with a null
    threshold; single-class groups give no rows."""
    pts = curve_points(score_counts(rows, group_cols), group_cols).filter((F.col("P") > 0) & (F.col("N") > 0))
    points = pts.select(
        *group_cols, F.col("score").alias("threshold"), (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr")
    )
    origin = pts.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(origin)


def pr_curve(rows: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(threshold, precision, recall) from the highest score down to the first
    score reaching full recall, plus (null, 1, 0); no rows without positives."""
    pts = curve_points(score_counts(rows, group_cols), group_cols).filter(F.col("P") > 0)
    # The first full-recall point is the one whose positives before it fall short.
    reach = pts.filter((F.col("tp") - F.col("pos")) < F.col("P"))
    points = reach.select(
        *group_cols,
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
    )
    start = pts.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(start)


def mean_squared_error(rows: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.pow(F.col("target") - F.col("prediction"), 2)).alias("mse")
    )


def weighted_log_loss(
    rows: DataFrame, group_cols: Sequence[str] = GROUP, w1: float = 2.0, w0: float = 1.0, eps: float = 1e-12
) -> DataFrame:
    """Class-weighted binary log loss; the mean divides by rows, not weights.
    NaN terms are skipped."""
    y, s = F.col("target"), F.col("prediction")
    term = -(F.lit(w1) * y * F.log(s + F.lit(eps)) + F.lit(w0) * (F.lit(1.0) - y) * F.log(F.lit(1.0) - s + F.lit(eps)))
    term = F.when(~F.isnan(term), term)
    return rows.groupBy(*group_cols).agg(F.avg(term).alias("log_loss"), F.sum(term).alias("log_loss_sum"))


def multiclass_rows(preds: DataFrame) -> DataFrame:
    return distinct_predictions(preds.filter(F.col("model") == F.lit(MULTICLASS_MODEL)))


def multiclass_auroc(rows: DataFrame, group_cols: Sequence[str] = GROUP, n_classes: int | None = None) -> DataFrame:
    """Unweighted mean of one-vs-rest AUROCs of exp(log-probability), over
    classes present as both positive and negative; null if none."""
    size = F.size("log_probs")
    n = F.lit(n_classes) if n_classes else size
    per_class = rows.select(
        *group_cols, "target", F.posexplode(F.col("log_probs")).alias("cls", "logp")
    ).filter(F.col("cls") < n).select(
        *group_cols, "cls", F.exp("logp").alias("score"), (F.col("target") == F.col("cls")).cast("int").alias("is_pos")
    )
    g = [*group_cols, "cls"]
    counts = score_counts(per_class, g, score="score", label="is_pos")
    per = ranking_metrics(counts, g)
    return per.groupBy(*group_cols).agg(F.avg("auroc").alias("multiclass_auroc"))


def multiclass_log_loss(rows: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    logp = F.try_element_at(F.col("log_probs"), F.col("target").cast("int") + F.lit(1))
    return rows.groupBy(*group_cols).agg(F.avg(-logp).alias("log_loss"))


def epoch_summary(preds: DataFrame) -> DataFrame:
    """One row per model, split and epoch: auroc, auprc and loss as the
    training log reports them (squared error for binary models, negative
    log-likelihood and macro AUROC for the multiclass model)."""
    b = binary_rows(preds)
    rank = ranking_metrics(score_counts(b, GROUP), GROUP)
    binary = rank.join(mean_squared_error(b, GROUP), list(GROUP)).select(
        *GROUP, F.col("auroc"), F.col("average_precision").alias("auprc"), F.col("mse").alias("loss")
    )
    m = multiclass_rows(preds).filter(~F.coalesce(F.isnan("prediction"), F.lit(False)))
    mc = multiclass_auroc(m.filter(F.col("log_probs").isNotNull()), GROUP).join(
        multiclass_log_loss(m, GROUP), list(GROUP), "full"
    ).select(*GROUP, F.col("multiclass_auroc").alias("auroc"), F.lit(None).cast("double").alias("auprc"), F.col("log_loss").alias("loss"))
    return binary.unionByName(mc)


def split_matrix(summary: DataFrame, splits: Sequence[int], metrics: Sequence[str] = ("auroc", "auprc", "loss")) -> DataFrame:
    """Per model, metric and epoch one column per split; nothing averaged."""
    long = summary.select(
        "model", "split", "epoch",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select("model", "split", "epoch", "m.metric", "m.value")
    return (
        long.groupBy("model", "metric", "epoch")
        .pivot("split", list(splits))
        .agg(F.first("value"))
        .withColumnsRenamed({str(s): f"split_{s}" for s in splits})
    )


def last_epoch_rows(rows: DataFrame, split: int = 0) -> DataFrame:
    """Rows of ``split`` at each model's highest epoch in that split."""
    s = rows.filter(F.col("split") == F.lit(split))
    last = s.groupBy("model").agg(F.max("epoch").alias("epoch"))
    return s.join(last, ["model", "epoch"], "left_semi")
