"""Whether gaps in a column go along with the values of other columns.

Rows are counted once, by which of the columns they have: each such pattern
has a mean and a variance per column. Every comparison of rows with and
without a feature follows by merging patterns, so the table is read once and
a few numbers per pattern are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, col, is_missing

#: There may be a pattern for every subset of the columns.
MOST_COLUMNS = 16


def explain_gaps(df: DataFrame, features: Sequence[str], others: Sequence[str] = ()) -> DataFrame:
    """One row per feature and other column (the other features, then ``others``).

    Among rows that have the other column, ``difference`` is how far its mean
    lies apart between rows without and with the feature, in standard
    deviations. It is null where a group has fewer than two rows or neither
    has any spread. Null and NaN are missing; an empty table gives counts of 0."""
    names = [*features, *others]
    if len(names) > MOST_COLUMNS:
        raise ValueError(f"patterns of gaps need at most {MOST_COLUMNS} columns")
    cells = df.select(*[clean(col(c).cast("double")).alias(f"x{i}") for i, c in enumerate(names)])
    k = range(len(names))
    lacks = F.array(*[is_missing(f"x{i}") for i in k])
    stats = [F.struct(*[f(f"x{i}").alias(n) for n, f in (("mean", F.avg), ("var", F.var_samp), ("low", F.min), ("high", F.max))]) for i in k]
    patterns = cells.groupBy(lacks.alias("lacks")).agg(F.count(F.lit(1)).alias("n"), *[s.alias(f"s{i}") for i, s in enumerate(stats)])

    pairs = [(i, j) for i in range(len(features)) for j in k if i != j]
    wanted = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("lacks")[i].alias("gone"), F.col("lacks")[j].alias("void"), F.col(f"s{j}").alias("s"))
            for i, j in pairs
        ]
    )
    rows = patterns.select("n", F.explode(wanted).alias("p")).select("n", "p.i", "p.j", "p.gone", "p.void", "p.s.*")
    # Deviations are taken from the merged mean, not from sums of squares, which would lose digits.
    group = Window.partitionBy("i", "j", "gone", "void")
    mean = F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group)
    spread = F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0)) + F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2)
    groups = (
        rows.withColumn("centre", mean)
        .groupBy("i", "j", "gone", "void")
        .agg(
            F.sum("n").alias("n"),
            F.first("centre").alias("mean"),
            # Equal values have no variance, whatever the rounding of their means.
            F.when(F.min("low") == F.max("high"), 0.0).otherwise(F.sum(spread)).alias("squares"),
        )
        .withColumn("var", F.when(F.col("n") > 1, F.col("squares") / (F.col("n") - 1)))
    )
    without, having = F.col("gone") & ~F.col("void"), ~F.col("gone") & ~F.col("void")
    found = groups.groupBy("i", "j").agg(
        F.sum(F.when(F.col("gone") & F.col("void"), F.col("n"))).alias("both"),
        *[F.max(F.when(side, F.col(c))).alias(f"{c}_{name}") for name, side in (("missing", without), ("present", having)) for c in ("n", "mean", "var")],
    )
    frame = df.sparkSession.createDataFrame([(i, j, names[i], names[j]) for i, j in pairs], "i int, j int, feature string, other string")
    deviation = F.sqrt((F.col("var_missing") + F.col("var_present")) / 2)
    return frame.join(found, ["i", "j"], "left").select(
        "feature",
        "other",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in (("both", "n_both_missing"), ("n_missing", "n_missing"), ("n_present", "n_present"))],
        "mean_missing",
        "mean_present",
        F.try_divide(F.col("mean_missing") - F.col("mean_present"), deviation).alias("difference"),
    )
