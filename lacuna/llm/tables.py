"""Tables written between the steps of a job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import shared_dir


#: Paths of the tables written inside the innermost ``working_tables``.
_WORKING: ContextVar[list[str] | None] = ContextVar("working tables", default=None)


def written(df: DataFrame, result: bool = False) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read again.

    Cuts the lineage, so that a lost executor costs a read and not a new
    run of all earlier steps, and lets later steps read single columns.
    Inside ``working_tables``, only a ``result`` outlives the block."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    working = _WORKING.get()
    if working is not None and not result:
        working.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that ``written`` made inside it."""
    made: list[str] = []
    token = _WORKING.set(made)
    try:
        yield
    finally:
        _WORKING.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def one_row_of_each(df: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``df`` for each ``__key`` of ``keys``, with the other columns of both.

    ``keys``, a written table, has the number ``__n`` of rows of each key. Only
    rows of repeated keys are gathered, and the smallest of them is taken. Up
    to ``BROADCAST_KEYS`` keys go to the rows, so that texts stay where they are."""
    found = df.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "__key")
    if keys.where("__n > 1").isEmpty():
        return found.drop("__key", "__n")
    rest = [c for c in found.columns if c not in ("__key", "__n")]
    smallest = found.where("__n > 1").groupBy("__key").agg(F.min(F.struct(*rest)).alias("__row")).select("__row.*")
    return found.where("__n = 1").select(*rest).union(smallest)


#: Keys that are sent to all tasks at once: 8 bytes each, some 30 MB in memory.
BROADCAST_KEYS = 1_000_000


def rows_of_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` (a long) is in ``keys``.

    Few keys go to the rows; if there are more than ``BROADCAST_KEYS``, both
    sides are shuffled."""
    keys = written(keys.select("key").distinct())
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "key", "left_semi")
