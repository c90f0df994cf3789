"""The variable spec: per-variable ranges, imputation mode, units and codes.

The spec is a small fixed table (one row per variable), so it is read to
the driver once and turned into column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


def _bound(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(x)


@dataclass(frozen=True)
class VariableSpec:
    variable: str
    codes: tuple = ()
    category: str = "static"
    source_table: str | None = None
    acceptable_lo: float | None = None
    acceptable_hi: float | None = None
    non_null_lo: float | None = None
    non_null_hi: float | None = None
    impute_mode: str | None = None
    standard_unit: str | None = None
    operations: tuple = field(default_factory=tuple)

    def to_json(self) -> dict:
        return {
            "name": self.variable,
            "source": self.source_table,
            "codes": list(self.codes),
            "category": self.category,
            "acceptable_range": [self.acceptable_lo, self.acceptable_hi],
            "non_null_range": [self.non_null_lo, self.non_null_hi],
            "impute_mode": self.impute_mode,
            "standard_unit": self.standard_unit,
            "operations": list(self.operations),
        }


def read_spec(variables: DataFrame) -> dict[str, VariableSpec]:
    """Collect the variable spec table into ``{variable: VariableSpec}``."""
    out = {}
    for r in variables.collect():
        out[r["variable"]] = VariableSpec(
            variable=r["variable"],
            codes=tuple(r["codes"] or ()),
            category=r["category"],
            source_table=r["source_table"],
            acceptable_lo=_bound(r["acceptable_lo"]),
            acceptable_hi=_bound(r["acceptable_hi"]),
            non_null_lo=_bound(r["non_null_lo"]),
            non_null_hi=_bound(r["non_null_hi"]),
            impute_mode=r["impute_mode"],
            standard_unit=r["standard_unit"],
            operations=tuple(r["operations"] or ()),
        )
    return out
