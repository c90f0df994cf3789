"""Row and value cleaning by the variable spec, and small recodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import any_of, clean, col, is_missing, outside
from lacuna.operators.spec import VariableSpec

OUTLIER_SUFFIX = "_outlier_flag"


def outlier_flag(c: Column, spec: VariableSpec) -> Column:
    """True when the value lies strictly outside the acceptable range; a
    null or NaN value is never an outlier."""
    return outside(clean(c), spec.acceptable_lo, spec.acceptable_hi)


def flag_outliers(df: DataFrame, spec: dict[str, VariableSpec], features: Sequence[str]) -> DataFrame:
    """Add ``<f>_outlier_flag`` per feature; values are left as stored."""
    return df.withColumns({f + OUTLIER_SUFFIX: outlier_flag(col(f), spec[f]) for f in features})


def filter_invalid(df: DataFrame, spec: dict[str, VariableSpec], features: Sequence[str]) -> DataFrame:
    """Drop rows flagged as outliers in any listed feature, then drop the flags.

    Features without a spec row carry no flag and are skipped."""
    flagged = flag_outliers(df, spec, [f for f in features if f in spec])
    flags = [f + OUTLIER_SUFFIX for f in features if f in spec]
    return flagged.filter(~any_of(col(x) for x in flags)).drop(*flags)


def null_out_of_range(df: DataFrame, spec: dict[str, VariableSpec], features: Sequence[str]) -> DataFrame:
    """Values strictly outside [non_null_lo, non_null_hi] (and NaN) become null."""
    exprs = {}
    for f in features:
        s = spec[f]
        v = clean(col(f))
        exprs[f] = F.when(~outside(v, s.non_null_lo, s.non_null_hi), v)
    return df.withColumns(exprs)


def remove_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null (or NaN, for floating columns) in any listed column."""
    types = dict(df.dtypes)
    conds = [is_missing(c) if types[c] in ("double", "float") else col(c).isNull() for c in columns]
    return df.filter(~any_of(conds))


def column_distinct_report(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: the number of distinct values, null (and NaN) counted as one
    value, and whether the column would be kept (at least two values).

    The table is unpivoted to (column, value text) so that one distinct
    aggregation, combined map-side, covers all columns; no per-column
    distinct expansion of the data.
    """
    types = dict(df.dtypes)
    names = [c for c in df.columns if c not in set(exclude)]

    def as_text(c: str) -> Column:
        if types[c] in ("double", "float"):
            v = clean(col(c))
            # -0.0 equals 0.0 but prints differently
            v = F.when(v == F.lit(0.0), F.lit(0.0)).otherwise(v)
        else:
            v = col(c)
        return v.cast("string")

    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in names])).alias("cell")
    ).select("cell.column_name", "cell.value")
    distinct = long.distinct()
    return (
        distinct.groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .withColumn("kept", F.col("distinct_values") >= 2)
    )


def drop_constant_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Drop columns holding fewer than two distinct values (null counts as one)."""
    report = column_distinct_report(df, exclude)
    dropped = [r["column_name"] for r in report.filter(~F.col("kept")).collect()]
    return df.drop(*dropped)


def compose_pairs(pairs: Sequence[tuple]) -> dict:
    """Resolve ordered (from, to) pairs into one mapping from each starting
    value to its final value, as if the pairs were applied one after another."""
    starts = {a for a, _ in pairs}
    out = {}
    for start in starts:
        v = start
        for a, b in pairs:
            if v == a:
                v = b
        out[start] = v
    return out


def recode_values(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple]) -> DataFrame:
    """Apply ``(from, to)`` pairs in order to the listed columns; either side may be None."""
    mapping = compose_pairs(pairs)

    def recode(c: Column) -> Column:
        expr = None
        for start, final in mapping.items():
            test = c.isNull() if start is None else c.eqNullSafe(F.lit(start))
            value = F.lit(final).cast("string")
            expr = F.when(test, value) if expr is None else expr.when(test, value)
        return c if expr is None else expr.otherwise(c)

    return df.withColumns({c: recode(col(c)) for c in columns})


def binarize_category(df: DataFrame, column: str, positives: Sequence[str], out: str) -> DataFrame:
    """1.0 if the value is one of ``positives``, 0.0 for other values, null for null."""
    c = col(column)
    return df.withColumn(out, F.when(c.isNotNull(), c.isin(list(positives)).cast("double")))


def restrict_cohort(df: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``cohort`` (a semi join: no fan-out)."""
    return df.join(cohort.select(key), on=key, how="left_semi")
