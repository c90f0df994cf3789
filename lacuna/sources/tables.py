"""Declared schemas for the clinical tables and a reader that applies them.

Reading with a declared schema skips schema inference, keeps types stable
when files are added, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("patient_id", _L), ("birth_date", _DATE), ("sex", _S), ("site", _S), ("enrolled_ts", _TS), ("weight_kg", _D)
    ),
    "admissions": _schema(("stay_id", _L), ("patient_id", _L), ("ward", _S), ("admit_ts", _TS), ("discharge_ts", _TS)),
    "observations": _schema(
        ("obs_id", _L), ("patient_id", _L), ("stay_id", _L), ("code", _S), ("value", _D), ("unit", _S),
        ("charted_ts", _TS), ("recorded_ts", _TS), ("source", _S),
    ),
    "readings": _schema(
        ("reading_id", _L), ("patient_id", _L), ("taken_date", _S), ("height_text", _S), ("weight_text", _S),
        ("pressure_text", _S), ("sex_text", _S), ("remark", _S),
    ),
    "doses": _schema(
        ("dose_id", _L), ("patient_id", _L), ("stay_id", _L), ("drug", _S), ("amount", _D), ("unit", _S),
        ("start_ts", _TS), ("end_ts", _TS),
    ),
    "visits": _schema(
        ("visit_id", _L), ("patient_id", _L), ("visit_ts", _TS), ("site", _S), ("scanner", _S), ("age", _D),
        ("educ", _D), ("ses", _D), ("mmse", _D), ("etiv", _D), ("nwbv", _D), ("asf", _D), ("cdr", _D), ("dementia", _I),
    ),
    "quality": _schema(("visit_id", _L), ("variable", _S), ("signal", _D), ("assessed_ts", _TS)),
    "predictions": _schema(
        ("run_id", _S), ("model", _S), ("split", _I), ("epoch", _I), ("visit_id", _L), ("prediction", _D),
        ("target", _D), ("log_probs", T.ArrayType(_D)), ("logged_ts", _TS),
    ),
    "variables": _schema(
        ("variable", _S), ("codes", T.ArrayType(_S)), ("category", _S), ("source_table", _S), ("acceptable_lo", _D),
        ("acceptable_hi", _D), ("non_null_lo", _D), ("non_null_hi", _D), ("impute_mode", _S), ("standard_unit", _S),
        ("operations", T.ArrayType(_S)),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def load_table(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Load a user table by file extension (Parquet, CSV with header, JSON lines).

    The first column is the key. For CSV every numeric-looking column is read
    as a number; in every format NaN cells come back as null. An unknown
    extension is an error.
    """
    from pyspark.sql import functions as F

    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet") or lower.endswith(".pq"):
        df = spark.read.parquet(path)
    elif lower.endswith(".csv"):
        df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    elif lower.endswith(".json") or lower.endswith(".jsonl"):
        df = spark.read.json(path)
        # Inference sorts fields by name; the first record gives the file's order.
        first = spark.read.text(path).filter(F.trim("value") != "").first()
        if first is not None:
            order = [k for k in json.loads(first[0], object_pairs_hook=lambda kv: dict(kv)) if k in df.columns]
            df = df.select(*order, *[c for c in df.columns if c not in order])
    else:
        raise ValueError(f"no reader for {path!r}; use .parquet, .csv or .json")
    nan_to_null = {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c, t in df.dtypes if t in ("double", "float")}
    return df.withColumns(nan_to_null)


def ingest_labelled_csv(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """A CSV whose first column is the key and last column the output.

    Returns the rows (numeric columns as double, NaN read as null) and a
    catalogue of variables: every column but the key and the last."""
    from pyspark.sql import functions as F

    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    key, *variables, output = df.columns
    exprs = {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c, t in df.dtypes if t in ("double", "float")}
    catalogue = {"key": key, "output": output, "variables": {v: {"name": v, "source": "csv"} for v in variables}}
    return df.withColumns(exprs), catalogue


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    columns: list[str],
    properties: dict | None = None,
    code_column: str | None = None,
    codes: list[str] | None = None,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """The key and chosen columns of a database table over JDBC.

    With ``bounds`` the read is split into ``num_partitions`` ranges of the
    (numeric) key; a code filter is pushed to the database as a predicate."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if bounds is not None:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", num_partitions)
        )
    from pyspark.sql import functions as F

    df = reader.load()
    if code_column and codes is not None:
        df = df.filter(F.col(code_column).isin(list(codes)))
    return df.select(key, *[c for c in columns if c != key])
