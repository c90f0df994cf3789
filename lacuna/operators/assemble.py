"""Entity tables assembled from coded sources by the variable spec."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, is_missing, lit_double, normal_key
from lacuna.operators.series import whole_minutes
from lacuna.operators.spec import VariableSpec

# Named value operations a spec may list, applied in order.
OPERATIONS: dict[str, Callable[[Column], Column]] = {
    "log": lambda c: F.when(c > F.lit(0.0), F.ln(c)),
    "exp": lambda c: F.exp(c),
    "abs": lambda c: F.abs(c),
    "negate": lambda c: -c,
}


def coded_rows(source: DataFrame, codes, code_col: str = "code") -> DataFrame:
    """Rows whose code, trimmed and upper-cased, is one of ``codes``."""
    return source.filter(normal_key(F.col(code_col)).isin([c.strip().upper() for c in codes]))


def assemble_variables(keys: DataFrame, source: DataFrame, key: str, codes, value_cols=("obs_id", "value")) -> DataFrame:
    """Left-join every key to its coded source rows; keys without any keep
    one row of nulls. The code filter applies to the source before the join,
    so it reaches the scan and unmatched keys survive.

    A left join can't split a key with very many source rows. So matches come
    from an inner join, which can, and the keys without any are added."""
    rows = coded_rows(source, codes).select(key, *value_cols)
    if "value" in value_cols:
        rows = rows.withColumn("value", clean(F.col("value")))
    keys = keys.select(key)
    unmatched = keys.join(rows.select(key).distinct(), key, "left_anti")
    return keys.join(rows, key).unionByName(unmatched, allowMissingColumns=True)


def apply_operations(c: Column, operations) -> Column:
    for op in operations:
        if op not in OPERATIONS:
            raise ValueError(f"unknown operation {op!r}; known: {sorted(OPERATIONS)}")
        c = OPERATIONS[op](c)
    return c


def _by_variable(var: Column, values: dict[str, Column], default: Column) -> Column:
    expr = None
    for name, v in values.items():
        expr = F.when(var == F.lit(name), v) if expr is None else expr.when(var == F.lit(name), v)
    return default if expr is None else expr.otherwise(default)


def apply_variable_spec(observations: DataFrame, admissions: DataFrame, spec: dict[str, VariableSpec]) -> DataFrame:
    """Every observation-sourced variable in one long table.

    Per variable: its coded rows (null stay or null/NaN value dropped); a
    series variable (``interop``) gets its minute since admission (negative
    or unknown stays dropped), others a null minute; then its operations,
    its outlier flag (acceptable range) and null outside the non-null range.
    The code-to-variable map is a literal array, so one pass handles every
    variable and a code shared by two variables yields a row for each."""
    obs_vars = {n: s for n, s in spec.items() if s.source_table == "observations"}
    code_map = F.create_map(
        *[
            x
            for code in sorted({c.strip().upper() for s in obs_vars.values() for c in s.codes})
            for x in (F.lit(code), F.array(*[F.lit(n) for n, s in obs_vars.items() if code in {c.strip().upper() for c in s.codes}]))
        ]
    )
    rows = observations.filter(F.col("stay_id").isNotNull() & ~is_missing(F.col("value")))
    rows = rows.select("stay_id", "obs_id", "charted_ts", "value", F.element_at(code_map, normal_key(F.col("code"))).alias("vars"))
    rows = rows.filter(F.col("vars").isNotNull()).select(
        "stay_id", "obs_id", "charted_ts", "value", F.explode("vars").alias("variable")
    )
    series = [n for n, s in obs_vars.items() if s.category == "interop"]
    adm = admissions.select("stay_id", "admit_ts")
    rows = rows.join(adm, "stay_id", "left")
    minute = whole_minutes(F.col("admit_ts"), F.col("charted_ts"))
    is_series = F.col("variable").isin(series)
    rows = rows.filter(~is_series | (F.col("admit_ts").isNotNull() & (minute >= 0))).withColumn(
        "minute", F.when(is_series, minute).cast("int")
    )
    var = F.col("variable")
    value = _by_variable(var, {n: apply_operations(F.col("value"), s.operations) for n, s in obs_vars.items() if s.operations}, F.col("value"))
    rows = rows.withColumn("value", value)
    flag = _by_variable(
        var,
        {
            n: F.coalesce(
                (F.col("value") < lit_double(s.acceptable_lo) if s.acceptable_lo is not None else F.lit(False))
                | (F.col("value") > lit_double(s.acceptable_hi) if s.acceptable_hi is not None else F.lit(False)),
                F.lit(False),
            )
            for n, s in obs_vars.items()
        },
        F.lit(False),
    )
    keep = _by_variable(
        var,
        {
            n: (F.col("value") >= lit_double(s.non_null_lo) if s.non_null_lo is not None else F.lit(True))
            & (F.col("value") <= lit_double(s.non_null_hi) if s.non_null_hi is not None else F.lit(True))
            for n, s in obs_vars.items()
        },
        F.lit(True),
    )
    return rows.select(
        "stay_id", "obs_id", "variable", "minute",
        F.when(F.coalesce(keep, F.lit(False)), F.col("value")).alias("value"),
        flag.alias("outlier_flag"),
    )
