"""Dataset bundles: a table plus JSON metadata, in a folder Spark can reach.

Layout: ``<path>/data`` (Parquet, or CSV with a header) holds the rows and
their ``train_split_<k>`` flags; ``<path>/test`` may hold rows that no split
uses; ``<path>/metadata`` holds one JSON
document with the variable specs, the split count and ratios, and the
per-split scaling parameters. Both are written and read through Spark, so
a bundle may live on any shared filesystem.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def save_dataset(
    df: DataFrame, path: str, metadata: dict, fmt: str = "parquet", mask: DataFrame | None = None, test: DataFrame | None = None
) -> None:
    """Write the rows (overwriting), an optional mask table, an optional table of test rows, and the metadata."""
    path = path.rstrip("/")
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(f"{path}/data")
    elif fmt == "csv":
        writer.option("header", True).csv(f"{path}/data")
    else:
        raise ValueError(f"unknown bundle format {fmt!r}")
    if mask is not None:
        mask.write.mode("overwrite").parquet(f"{path}/mask")
    if test is not None:
        test.write.mode("overwrite").parquet(f"{path}/test")
    save_metadata(df.sparkSession, path, {**metadata, "format": fmt})


def save_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a bundle's metadata, or replace it by what was learned from the saved rows."""
    doc = json.dumps(metadata)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path.rstrip('/')}/metadata")


def load_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path.rstrip('/')}/metadata").first()[0])


def load_dataset(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Read a bundle back: (rows, metadata)."""
    meta = load_metadata(spark, path)
    if meta.get("format", "parquet") == "csv":
        df = spark.read.option("header", True).option("inferSchema", True).csv(f"{path.rstrip('/')}/data")
    else:
        df = spark.read.parquet(f"{path.rstrip('/')}/data")
    return df, meta
