"""Jobs that make datasets of visits: with unseen patients set apart, in plain text, with gaps filled.

Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import VISIT_FEATURES as FEATURES
from lacuna.functions.columns import clean, is_missing, missing_name
from lacuna.operators.regress import fit_joint_moments, impute_from_others
from lacuna.operators.scaling import fit_by_split
from lacuna.operators.series import hourly_levels_and_amounts
from lacuna.operators.spec import read_spec
from lacuna.operators.splits import entity_splits, patient_splits
from lacuna.plans import stays
from lacuna.session import materialize, shared_dir
from lacuna.sources.bundle import load_dataset, save_dataset, save_metadata
from lacuna.sources.exchange import model_ready, read_exchange, write_exchange
from lacuna.sources.tables import read_table

HOLDOUT_SPLITS = 3
#: Drugs whose running amounts are inputs of the hourly dataset.
DRUGS = ("norepinephrine", "propofol", "heparin", "insulin", "saline", "albuterol", "eye_lubricant")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    visits = read_table(spark, root, "visits").where("dementia IS NOT NULL")
    return visits.withColumns({f: clean(f) for f in FEATURES})


def build_holdout_dataset(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save a bundle whose test table has a fifth of the patients, and three
    stratified splits of the others; all visits of a patient go together."""
    path = path or f"{shared_dir(spark)}/datasets/{uuid.uuid4().hex}"
    marked = patient_splits(_labelled(spark, root), "patient_id", "dementia", ["visit_ts", "visit_id"], n_splits=HOLDOUT_SPLITS)
    splits = [f"train_split_{k}" for k in range(HOLDOUT_SPLITS)]
    rows = marked.select("visit_id", "patient_id", *FEATURES, "dementia", "is_test", *splits)
    spec = read_spec(read_table(spark, root, "variables"))
    metadata = {
        "variables": {f: spec[f].to_json() for f in [*FEATURES, "dementia"] if f in spec},
        "outputs": ["dementia"],
        "number_of_splits": HOLDOUT_SPLITS,
        "training_split": 0.8,
        "test_split": 0.2,
        "mean_std_normalization": fit_by_split(rows, FEATURES, splits),
    }
    save_dataset(rows.where("NOT is_test"), path, metadata, test=rows.where("is_test"))
    saved, _ = load_dataset(spark, path)
    return saved.unionByName(spark.read.parquet(f"{path}/test")).select("visit_id", "patient_id", "dementia", "is_test", *splits)


def exchange_bundle(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish labelled visits as CSV and JSON, and load them, standardised, from those files alone.

    Visits before June 2022 are for training."""
    path = path or f"{shared_dir(spark)}/exchange/{uuid.uuid4().hex}"
    train = F.col("visit_ts") < F.lit("2022-06-01 00:00:00").cast("timestamp")
    write_exchange(_labelled(spark, root).withColumn("train_split_0", train), path, "visit_id", FEATURES, "dementia")
    rows, metadata = read_exchange(spark, path)
    return model_ready(rows, metadata).select("visit_id", *FEATURES, F.col("dementia").cast("int").alias("dementia"), "train_split_0")


def impute_from_features(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Every visit with its missing features estimated from those it has.

    How many values were filled per feature is written to ``report``."""
    visits = read_table(spark, root, "visits").select("visit_id", *FEATURES)
    # Head size and its scaling factor are nearly inverse, so they are related by their logarithms.
    moments = fit_joint_moments(visits, FEATURES, logs=("etiv", "asf"))
    filled = visits.agg(*[F.count_if(is_missing(f)).alias(f) for f in FEATURES])
    filled.write.json(report or f"{shared_dir(spark)}/reports/filled-{uuid.uuid4().hex}")
    return impute_from_others(visits, moments)


def build_timeseries_dataset(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save one row per stay and hour with the vital signs as last known and the
    drugs given in that hour, for sequence models.

    The bundle also has a missing flag per vital sign, scaling from training rows,
    and one split in which four fifths of the patients train with all their stays."""
    path = path or f"{shared_dir(spark)}/datasets/{uuid.uuid4().hex}"
    levels, amounts = materialize(stays.hourly_vitals(spark, root)), materialize(stays.hourly_drug_amounts(spark, root))
    hours = hourly_levels_and_amounts(levels, amounts, stays.VITALS, DRUGS)
    # Patients are split by the few columns that tell whether a stay has rows, before any hour is filled.
    counting = levels.where("hour >= 0").select("stay_id").union(amounts.where(F.col("drug").isin(*DRUGS) & (F.col("hour") >= 0)).select("stay_id"))
    admitted = read_table(spark, root, "admissions").select("stay_id", "patient_id").join(counting, "stay_id", "left_semi")
    sides = entity_splits(materialize(admitted), "patient_id", 0.8, out="train_split_0")
    rows = hours.join(sides, "stay_id").select("stay_id", "patient_id", "hour", *stays.VITALS, *DRUGS, "train_split_0")
    spec = read_spec(read_table(spark, root, "variables"))
    metadata = {"variables": {n: spec[n].to_json() for n in [*stays.VITALS, *DRUGS] if n in spec}, "number_of_splits": 1, "training_split": 0.8}
    save_dataset(rows.withColumns({missing_name(v): is_missing(v) for v in stays.VITALS}), path, metadata)
    saved, metadata = load_dataset(spark, path)
    save_metadata(spark, path, metadata | {"mean_std_normalization": fit_by_split(saved, [*stays.VITALS, *DRUGS], ["train_split_0"])})
    return saved.select(*rows.columns)


EXCHANGE_BUNDLE_SQL = (
    "WITH v AS (SELECT visit_id, dementia, visit_ts < TIMESTAMP '2022-06-01' AS t, "
    + ", ".join(f"CASE WHEN NOT isnan({f}) THEN {f} END AS {f}" for f in FEATURES)
    + " FROM visits WHERE dementia IS NOT NULL), s AS (SELECT "
    + ", ".join(f"avg({f}) AS {f}_m, nullif(stddev_samp({f}), 0) AS {f}_s" for f in FEATURES)
    + " FROM v WHERE t) SELECT visit_id, "
    + ", ".join(f"({f} - {f}_m) / {f}_s AS {f}" for f in FEATURES)
    + ", dementia, t AS train_split_0 FROM v, s"
)

#: All columns of the hourly dataset but the split, which is drawn at random.
TIMESERIES_ROWS_SQL = (
    f"WITH v AS ({stays.HOURLY_STAY_GRID_SQL}), d AS (SELECT * FROM ({stays.HOURLY_DRUG_AMOUNTS_SQL}) WHERE hour >= 0 AND drug IN {DRUGS}), "
    "h AS (SELECT stay_id, CAST(unnest(range(max(hour) + 1)) AS INTEGER) AS hour "
    "FROM (SELECT stay_id, hour FROM v UNION ALL SELECT stay_id, hour FROM d) GROUP BY stay_id), "
    f"p AS (SELECT stay_id, hour, {', '.join(f'sum(CASE WHEN drug = {d!r} THEN amount END) AS {d}' for d in DRUGS)} FROM d GROUP BY ALL) "
    "SELECT h.stay_id, a.patient_id, h.hour, "
    + ", ".join(f"last_value(v.{v} IGNORE NULLS) OVER w AS {v}" for v in stays.VITALS)
    + ", "
    + ", ".join(f"coalesce(p.{d}, 0.0) AS {d}" for d in DRUGS)
    + " FROM h JOIN admissions a ON h.stay_id = a.stay_id LEFT JOIN v ON h.stay_id = v.stay_id AND h.hour = v.hour "
    "LEFT JOIN p ON h.stay_id = p.stay_id AND h.hour = p.hour WINDOW w AS (PARTITION BY h.stay_id ORDER BY h.hour ROWS UNBOUNDED PRECEDING)"
)
