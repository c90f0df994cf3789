"""Jobs over the storage layer: a table read by its file extension, the
prediction log written partitioned and read back, and one side of a split
read from a saved dataset bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.prepare import select_split as split_side
from lacuna.plans.experiments import _new_dir, build_visit_dataset
from lacuna.sources.bundle import load_dataset
from lacuna.sources.prediction_log import LOG_KEY, read_predictions, write_log
from lacuna.sources.tables import SCHEMAS, load_table as load_by_extension
from lacuna.sources.tables import table_path


def load_table(spark: SparkSession, root: str) -> DataFrame:
    """The visit table read through the extension-driven reader: its first
    column is the key and NaN cells come back as null."""
    return load_by_extension(spark, table_path(root, "visits"))


def log_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Log every model, split and epoch of the predictions table into a
    fresh partitioned log (repeated copies logged once), then read the whole
    log back."""
    preds = spark.read.schema(SCHEMAS["predictions"]).parquet(table_path(root, "predictions"))
    path = _new_dir(spark, "prediction-log")
    write_log(preds.dropDuplicates(LOG_KEY), path)
    return read_predictions(spark, path)


def select_split(spark: SparkSession, root: str) -> DataFrame:
    """The training side of split 0 of the saved visit bundle, read back
    from storage, with the side's size in rows on every row."""
    path = _new_dir(spark, "datasets")
    build_visit_dataset(spark, root, path)
    rows, _ = load_dataset(spark, path)
    side, size = split_side(rows, "training", "train_split_0")
    return side.drop("train_split_0").withColumn("side_rows", F.lit(size).cast("long"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_VISIT_DOUBLES = [f.name for f in SCHEMAS["visits"].fields if f.dataType.typeName() == "double"]

LOAD_TABLE_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}" if f.name in _VISIT_DOUBLES else f.name
        for f in SCHEMAS["visits"].fields
    )
    + " FROM visits"
)

LOG_PREDICTIONS_SQL = (
    "SELECT DISTINCT run_id, model, CAST(split AS INTEGER) AS split, CAST(epoch AS INTEGER) AS epoch, visit_id, "
    "prediction, target, log_probs, logged_ts FROM predictions"
)
