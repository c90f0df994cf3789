"""Distributed ranks and running sums without one-task windows.

A window with no partition key, or one partitioned by a hot group, runs in
a single task. Both helpers here split each group into buckets of a
monotone function of the ordering value, total the buckets (a small table),
prefix-sum those totals, and run the window inside each bucket only. The
bucket-offset table is joined back by key; adaptive execution broadcasts it
when its measured size is small, which it is: groups x buckets rows.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1 << 16


def bucket_count(n_rows: int) -> int:
    return int(min(MAX_BUCKETS, max(1, math.ceil(n_rows / ROWS_PER_BUCKET))))


def rank_by_uniform(
    df: DataFrame,
    group_cols: list[str],
    u_col: str,
    tie_cols: list[str],
    n_rows: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a zero-based ``rank_col``: position of each row by ``u_col`` (then
    ``tie_cols``) within its group. ``u_col`` must be uniform on [0, 1), so
    equal-width buckets hold equal shares; ``n_rows`` sizes the buckets."""
    k = bucket_count(n_rows)
    b = "__bucket"
    with_b = df.withColumn(b, F.least(F.floor(F.col(u_col) * k), F.lit(k - 1)).cast("int"))
    totals = with_b.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("__n"))
    prefix = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, b, F.coalesce(F.sum("__n").over(prefix), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*group_cols, b).orderBy(u_col, *tie_cols)
    return (
        with_b.join(offsets, [*group_cols, b])
        .withColumn(rank_col, (F.col("__offset") + F.row_number().over(inside) - 1).cast("long"))
        .drop(b, "__offset")
    )


def rows_at_ranks(
    df: DataFrame, group_cols: list[str], u_col: str, tie_cols: list[str], ranks: dict[tuple, int], n_rows: int
) -> DataFrame:
    """Per group in ``ranks`` (a tuple of values), the row at that zero-based rank by ``u_col``, then ``tie_cols``.

    Counts per bucket tell which bucket of a group holds the row, so only the
    rows of that bucket are shuffled and sorted. ``u_col`` must be uniform on
    [0, 1)."""
    k = bucket_count(n_rows)
    bucketed = df.withColumn("__bucket", F.least(F.floor(F.col(u_col) * k), F.lit(k - 1)).cast("int"))

    def chosen(values: dict[tuple, int]) -> Column:
        """The value of the row's group; null for other groups."""
        found = F.lit(None).cast("long")
        for group, value in values.items():
            same = reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(group_cols, group, strict=True)])
            found = F.when(same, F.lit(value)).otherwise(found)
        return found

    totals = bucketed.groupBy(*group_cols, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    upto = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per group: the bucket in which its rank falls.
    holding = (
        totals.withColumn("__end", F.sum("__n").over(upto))
        .withColumn("__rank", chosen(ranks))
        .where((F.col("__rank") < F.col("__end")) & (F.col("__rank") >= F.col("__end") - F.col("__n")))
        .select(*group_cols, "__bucket", (F.col("__rank") - F.col("__end") + F.col("__n")).alias("__inside"))
        .collect()
    )
    buckets = {tuple(r[c] for c in group_cols): r["__bucket"] for r in holding}
    places = {tuple(r[c] for c in group_cols): r["__inside"] for r in holding}
    inside = Window.partitionBy(*group_cols).orderBy(u_col, *tie_cols)
    return (
        bucketed.where(F.col("__bucket") == chosen(buckets))
        .withColumn("__at", F.row_number().over(inside) - 1)
        .where(F.col("__at") == chosen(places))
        .drop("__bucket", "__at")
    )


SCORE_BUCKETS = 4096


def _score_bucket(score: str):
    # atan maps every real monotonically into (-pi/2, pi/2), so one rule
    # buckets probabilities, margins and log-odds alike.
    return F.least(
        F.floor((F.atan(F.col(score)) / F.lit(math.pi) + F.lit(0.5)) * SCORE_BUCKETS),
        F.lit(SCORE_BUCKETS - 1),
    ).cast("int")


# Groups known to hold at most this many distinct scores are summed by one
# window per group: a task sorts that many rows easily, and the bucket
# totals, offsets and join are skipped.
SINGLE_TASK_ROWS = 1_000_000


def descending_running_counts(
    counts: DataFrame,
    group_cols: list[str],
    score: str,
    pos: str = "pos",
    neg: str = "neg",
    cut: bool = True,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Cumulative positives and negatives at or above each distinct score.

    ``counts`` holds one row per group and distinct score with the positive
    and negative weight at that score. Adds ``tp``, ``fp`` (sums over scores
    >= this one) and the group totals ``P``, ``N``. The bucketed counts feed
    both the bucket offsets and the in-bucket window, so with ``cut`` they
    are checkpointed once instead of being recomputed from the scan.
    ``max_group_rows``, when the caller knows it, bounds the rows of any
    group; at most ``SINGLE_TASK_ROWS`` selects the plain per-group window.
    """
    if max_group_rows is not None and max_group_rows <= SINGLE_TASK_ROWS:
        run = Window.partitionBy(*group_cols).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*group_cols)
        return counts.select(
            "*",
            F.sum(pos).over(whole).alias("P"),
            F.sum(neg).over(whole).alias("N"),
            F.sum(pos).over(run).alias("tp"),
            F.sum(neg).over(run).alias("fp"),
        )
    b = "__sb"
    with_b = counts.withColumn(b, _score_bucket(score))
    if cut:
        from lacuna.session import materialize

        with_b = materialize(with_b)
    totals = with_b.groupBy(*group_cols, b).agg(F.sum(pos).alias("__bp"), F.sum(neg).alias("__bn"))
    higher = Window.partitionBy(*group_cols).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        b,
        F.coalesce(F.sum("__bp").over(higher), F.lit(0)).alias("__op"),
        F.coalesce(F.sum("__bn").over(higher), F.lit(0)).alias("__on"),
        F.sum("__bp").over(whole).alias("P"),
        F.sum("__bn").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*group_cols, b).orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_b.join(offsets, [*group_cols, b])
        .withColumn("tp", F.col("__op") + F.sum(pos).over(inside))
        .withColumn("fp", F.col("__on") + F.sum(neg).over(inside))
        .drop(b, "__op", "__on")
    )
