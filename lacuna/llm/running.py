"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, group: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are in order of ``chunk``, then of ``order``; neither ``group`` nor
    ``chunk`` may be null. A task sums one chunk; only one total per chunk is
    summed over the whole group."""
    totals = df.groupBy(group, chunk).agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, chunk, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, [group, chunk])
        .withColumn(name, F.col("__before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("__before")
    )
