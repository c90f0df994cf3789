"""Dataset bundles in plain text, for exchange with programs that don't use Spark.

``training_validation_dataset.csv`` has a header, the key first, then the
features, the output and one ``train_split_<k>`` column for each split; missing
values are empty. ``metadata.json`` has the number of splits, the scaling of each
feature by split, and the variables. Spark writes the CSV as a folder of parts
with a header each, so that many tasks write and read it; joined, less the
repeated headers, they are one file.

Numbers are written with as many digits as it takes to read the same number back.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, col
from lacuna.operators.scaling import apply_scaling, fit_by_split

ROWS, METADATA = "training_validation_dataset.csv", "metadata.json"
SPLIT = "train_split_"


def write_exchange(df: DataFrame, path: str, key: str, features: Sequence[str], output: str, source: str = "csv") -> None:
    """Write a new bundle of ``df``, which has the key, features, output and split columns, to ``path``."""
    splits = sorted((c for c in df.columns if c.startswith(SPLIT)), key=lambda c: int(c[len(SPLIT) :]))
    metadata = {
        "number_of_splits": len(splits),
        "mean_std_normalization": fit_by_split(df, features, splits),
        "variables": {f: {"name": f, "source": source} for f in features},
        "outputs": [output],
    }
    rows = df.select(col(key), *[clean(col(f).cast("double")).alias(f) for f in features], col(output), *splits)
    rows.write.option("header", True).csv(f"{path}/{ROWS}")
    spark = df.sparkSession
    name = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{METADATA}")
    out = name.getFileSystem(spark._jsc.hadoopConfiguration()).create(name, False)
    try:
        out.write(json.dumps(metadata, indent=1).encode())
    finally:
        out.close()


def read_exchange(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Rows and metadata of a bundle: features as numbers, splits as booleans, the output and the key as whole numbers."""
    metadata = json.loads(spark.read.text(f"{path}/{METADATA}", wholetext=True).first()[0])
    text = spark.read.option("header", True).csv(f"{path}/{ROWS}")
    features, splits = set(metadata["variables"]), {f"{SPLIT}{k}" for k in range(metadata["number_of_splits"])}
    kinds = {c: "double" if c in features else "boolean" if c in splits else "bigint" for c in text.columns}
    return text.select(*[col(c).cast(t).alias(c) for c, t in kinds.items()]), metadata


def model_ready(rows: DataFrame, metadata: dict, split: int = 0) -> DataFrame:
    """The rows with every feature standardised by the scaling of one split; missing values stay null."""
    scaling = {f: tuple(p) for f, p in metadata["mean_std_normalization"][split].items()}
    return apply_scaling(rows, scaling, list(scaling), zero_missing=False)
