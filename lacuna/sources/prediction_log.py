"""The prediction log: predictions per model, split and epoch.

Partitioned by model, split and epoch so that one epoch's predictions are
read without scanning the rest. Writes overwrite only the partitions they
touch, so re-running an epoch after a failure never doubles its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_COLUMNS = ["run_id", "model", "split", "epoch", "visit_id", "prediction", "target", "log_probs", "logged_ts"]
LOG_KEY = ["model", "split", "epoch", "visit_id"]
PARTITIONS = ["model", "split", "epoch"]
# Declared on read so that partition values keep their types (a model named
# like a number stays a string).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("visit_id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("log_probs", T.ArrayType(T.DoubleType())),
        T.StructField("logged_ts", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("split", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
    ]
)


def log_predictions(preds: DataFrame, path: str, run_id: str, model: str, split: int, epoch: int) -> None:
    """Append one model/split/epoch slice (replacing that slice if present)."""
    cols = {
        "run_id": F.lit(run_id),
        "model": F.lit(model),
        "split": F.lit(int(split)).cast("int"),
        "epoch": F.lit(int(epoch)).cast("int"),
        "logged_ts": F.current_timestamp(),
    }
    if "log_probs" not in preds.columns:
        cols["log_probs"] = F.lit(None).cast("array<double>")
    write_log(preds.withColumns(cols), path)


def write_log(rows: DataFrame, path: str) -> None:
    """Write rows that carry every log column, replacing exactly the
    model/split/epoch slices they contain and leaving the others."""
    (
        rows.select(*LOG_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def read_predictions(spark: SparkSession, path: str, model: str | None = None, split: int | None = None, epoch: int | None = None) -> DataFrame:
    """Read the log, or one slice of it (pruned to the matching partitions)."""
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    if model is not None:
        df = df.filter(F.col("model") == F.lit(model))
    if split is not None:
        df = df.filter(F.col("split") == F.lit(int(split)))
    if epoch is not None:
        df = df.filter(F.col("epoch") == F.lit(int(epoch)))
    return df.select(*LOG_COLUMNS)
