"""Jobs that clean, flag, impute, scale, encode, split and degrade the
research-visit table. Each takes (spark, root) where ``root`` is the
folder holding the tables, and returns a lazy DataFrame (small statistics
may be computed first)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import VISIT_FEATURES as FEATURES
from lacuna.functions.columns import col, is_missing, missing_name
from lacuna.operators import clean as cleaning
from lacuna.operators import degrade, encoding, gaps, missing, scaling, splits
from lacuna.operators.quality import SIGNAL_SUFFIX, attach_quality as attach
from lacuna.operators.spec import read_spec
from lacuna.sources.tables import read_table

SEED = 0
# Harmonised spellings of patient sex, applied in this order.
SEX_PAIRS = [(" Male", "Male"), ("male", "Male"), ("MALE", "Male"), ("M", "Male"), ("female", "Female"), ("F", "Female"), ("Unknown", None)]
# Values read as male by the binary indicator.
MALE_VALUES = ["Male", "male", "MALE", "M"]


def _visits(spark, root) -> DataFrame:
    return read_table(spark, root, "visits")


def _spec(spark, root):
    return read_spec(read_table(spark, root, "variables"))


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per visit, whether each feature lies outside its acceptable range."""
    v = _visits(spark, root)
    out = cleaning.flag_outliers(v, _spec(spark, root), FEATURES)
    return out.select("visit_id", *[f + cleaning.OUTLIER_SUFFIX for f in FEATURES])


def filter_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Visits whose mmse, etiv and nwbv are all within range (or missing)."""
    v = _visits(spark, root).select("visit_id", "patient_id", *FEATURES, "dementia")
    return cleaning.filter_invalid(v, _spec(spark, root), ["mmse", "etiv", "nwbv"])


def null_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return cleaning.null_out_of_range(v, _spec(spark, root), FEATURES)


def remove_nulls(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", "patient_id", "mmse", "dementia")
    return cleaning.remove_nulls(v, ["dementia", "mmse"])


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which visit columns hold fewer than two distinct values (null counts)."""
    return cleaning.column_distinct_report(_visits(spark, root), exclude=["visit_id"])


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "patients").select("patient_id", "sex")
    return cleaning.recode_values(p, ["sex"], SEX_PAIRS)


def binarize_category(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "patients").select("patient_id", "sex")
    return cleaning.binarize_category(p, "sex", MALE_VALUES, "sex_male").select("patient_id", "sex_male")


def restrict_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Visits of the patients enrolled at the north site."""
    cohort = read_table(spark, root, "patients").filter(F.col("site") == F.lit("north"))
    v = _visits(spark, root).select("visit_id", "patient_id", "visit_ts")
    return cleaning.restrict_cohort(v, cohort, "patient_id").select("visit_id", "patient_id", "visit_ts")


def attach_quality(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id")
    q = read_table(spark, root, "quality")
    return attach(v, q, "visit_id", FEATURES)


def flag_missing(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return missing.flag_missing(v, FEATURES)


def flag_and_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return missing.flag_and_zero_fill(v, FEATURES)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return missing.impute_mean(v, FEATURES)


def impute_by_spec(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return missing.impute_by_spec(v, _spec(spark, root), FEATURES)


def impute_masked(spark: SparkSession, root: str) -> DataFrame:
    """Impute cells that are missing or whose quality signal exceeds 0.5."""
    v = attach(_visits(spark, root).select("visit_id", *FEATURES), read_table(spark, root, "quality"), "visit_id", FEATURES)
    masks = {f: is_missing(col(f)) | F.coalesce(col(f + SIGNAL_SUFFIX) > F.lit(0.5), F.lit(False)) for f in FEATURES}
    out = missing.impute_masked(v, _spec(spark, root), FEATURES, masks)
    return out.select("visit_id", *FEATURES)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return scaling.histogram(_visits(spark, root), FEATURES, bins=10)


def fit_mean_std(spark: SparkSession, root: str) -> DataFrame:
    return scaling.fit_mean_std(_visits(spark, root), FEATURES)


def fit_min_max(spark: SparkSession, root: str) -> DataFrame:
    return scaling.fit_min_max(_visits(spark, root), FEATURES)


def apply_scaling(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    params = scaling.params_dict(scaling.fit_mean_std(v, FEATURES))
    return scaling.apply_scaling(v, params, FEATURES, zero_missing=True)


def explain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per feature and other column, whether visits that lack the feature differ in that column."""
    return gaps.explain_gaps(_visits(spark, root), FEATURES, ["dementia"])


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", "site")
    return encoding.one_hot_encode(v, "site", include_null=True)


def one_hot_with_flags(spark: SparkSession, root: str) -> DataFrame:
    return encoding.one_hot_with_flags_long(_visits(spark, root), "visit_id", "scanner")


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", "scanner")
    return encoding.ordinal_encode(v, "scanner", "scanner_code").select("visit_id", "scanner_code")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-input rows: numeric, categorical and signal vectors and the label."""
    v = _visits(spark, root).filter(F.col("dementia").isNotNull())
    v = encoding.ordinal_encode(v, "scanner", "scanner_code", among=_visits(spark, root))
    v = attach(v, read_table(spark, root, "quality"), "visit_id", FEATURES)
    return encoding.assemble_vectors(
        v, "visit_id", FEATURES, ["scanner_code"], [f + SIGNAL_SUFFIX for f in FEATURES], "dementia"
    )


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id")
    return splits.holdout_split(v, "visit_id", 0.2, SEED)


def shuffle_splits(spark: SparkSession, root: str) -> DataFrame:
    return splits.shuffle_splits(_visits(spark, root).select("visit_id"), "visit_id", 0.8, 5, SEED)


def stratified_splits(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", "dementia")
    return splits.stratified_splits(v, "visit_id", "dementia", 0.8, 5, SEED).select("visit_id", "split", "is_train")


def entity_splits(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", "patient_id")
    return splits.entity_splits(v, "patient_id", 0.8, SEED)


def sample_subset(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", "dementia")
    return splits.sample_subset(v, "visit_id", "dementia", 0.1, SEED)


def mask_random(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    out = degrade.mask_random(v, "visit_id", FEATURES, 0.2, SEED)
    return out.select("visit_id", *FEATURES, *[missing_name(f) for f in FEATURES])


def removed_cells(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return degrade.removed_cells(v, "visit_id", FEATURES, 0.2, SEED)


def random_damage_sweep(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return degrade.random_damage_sweep(v, "visit_id", FEATURES, [0.0, 0.2, 0.4, 0.6, 0.8], SEED)


def censor_quantile(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return degrade.censor_quantile(v, FEATURES, 0.75, "bigger")


def censor_quantile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based thresholds and removal counts, for tables too large for exact quantiles."""
    v = _visits(spark, root).select(*FEATURES)
    out = degrade.quantile_removals(v, FEATURES, [0.75], "bigger", method="approx", accuracy=10000)
    return out.select("variable", "threshold", "removed")


def quantile_damage_sweep(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select(*FEATURES)
    return degrade.quantile_removals(v, FEATURES, [0.2, 0.4, 0.6, 0.8], "bigger")


def mask_quantile(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    out = degrade.mask_quantile(v, FEATURES, 0.2, "smaller")
    return out.select("visit_id", *FEATURES, *[missing_name(f) for f in FEATURES])


def mask_features(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    out = degrade.mask_features(v, FEATURES, 2)
    return out.select("visit_id", *FEATURES, *[missing_name(f) for f in FEATURES])


def add_noise(spark: SparkSession, root: str) -> DataFrame:
    v = _visits(spark, root).select("visit_id", *FEATURES)
    return degrade.add_noise_long(v, "visit_id", FEATURES, 0.0, 1.0, SEED)


def resample_unreliable(spark: SparkSession, root: str) -> DataFrame:
    v = attach(_visits(spark, root).select("visit_id", *FEATURES), read_table(spark, root, "quality"), "visit_id", FEATURES)
    return degrade.resample_unreliable_long(v, "visit_id", FEATURES, {f: col(f + SIGNAL_SUFFIX) for f in FEATURES}, 0.5, SEED)


def missingness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and missing counts per visit feature and per observation code."""
    v = _visits(spark, root)
    visit_cells = v.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("variable"), is_missing(col(f)).alias("m")) for f in FEATURES])).alias("c")
    ).select(F.lit("visits").alias("table_name"), "c.variable", "c.m")
    obs = read_table(spark, root, "observations").select(
        F.lit("observations").alias("table_name"), F.upper(F.trim("code")).alias("variable"), is_missing(F.col("value")).alias("m")
    )
    return (
        visit_cells.unionByName(obs)
        .groupBy("table_name", "variable")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("m").alias("missing"))
        .withColumn("missing_fraction", F.col("missing") / F.col("rows"))
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the exact jobs above return; the tests compare the two.

def _nn(x: str) -> str:
    return f"(CASE WHEN (NOT isfinite({x}) AND abs({x}) <> 'inf'::DOUBLE) THEN NULL ELSE {x} END)"


def _miss(x: str) -> str:
    return f"({x} IS NULL OR (NOT isfinite({x}) AND abs({x}) <> 'inf'::DOUBLE))"


def _bounds(kind: str) -> str:
    return ", ".join(
        f"(SELECT {kind}_lo FROM variables WHERE variable = '{f}') AS {f}_lo, "
        f"(SELECT {kind}_hi FROM variables WHERE variable = '{f}') AS {f}_hi"
        for f in FEATURES
    )


def _outside(f: str) -> str:
    v = _nn(f"v.{f}")
    return (
        f"coalesce(({v} < b.{f}_lo AND b.{f}_lo IS NOT NULL AND NOT (NOT isfinite(b.{f}_lo) AND abs(b.{f}_lo) <> 'inf'::DOUBLE)) "
        f"OR ({v} > b.{f}_hi AND b.{f}_hi IS NOT NULL AND NOT (NOT isfinite(b.{f}_hi) AND abs(b.{f}_hi) <> 'inf'::DOUBLE)), false)"
    )


def _mean(f: str) -> str:
    return f"(SELECT avg({_nn(f)}) FROM visits)"


def _unpivot(select_cell: str, source: str = "visits") -> str:
    return " UNION ALL ".join(select_cell.format(f=f, nn=_nn(f), miss=_miss(f)) for f in FEATURES).replace("__SRC__", source)


FLAG_OUTLIERS_SQL = (
    f"SELECT v.visit_id, {', '.join(_outside(f) + f' AS {f}_outlier_flag' for f in FEATURES)} "
    f"FROM visits v, (SELECT {_bounds('acceptable')}) b"
)

FILTER_INVALID_SQL = (
    f"SELECT v.visit_id, v.patient_id, {', '.join('v.' + f for f in FEATURES)}, v.dementia "
    f"FROM visits v, (SELECT {_bounds('acceptable')}) b "
    f"WHERE NOT ({' OR '.join(_outside(f) for f in ('mmse', 'etiv', 'nwbv'))})"
)

NULL_OUT_OF_RANGE_SQL = (
    f"SELECT v.visit_id, "
    + ", ".join(f"CASE WHEN {_outside(f)} THEN NULL ELSE {_nn('v.' + f)} END AS {f}" for f in FEATURES)
    + f" FROM visits v, (SELECT {_bounds('non_null')}) b"
)

REMOVE_NULLS_SQL = (
    "SELECT visit_id, patient_id, mmse, dementia FROM visits WHERE dementia IS NOT NULL AND mmse IS NOT NULL AND NOT (NOT isfinite(mmse) AND abs(mmse) <> 'inf'::DOUBLE)"
)

_VISIT_COLUMNS = ["patient_id", "visit_ts", "site", "scanner", *FEATURES, "cdr", "dementia"]
DROP_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    (
        f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {_nn(c)}) + max(CASE WHEN {_miss(c)} THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, "
        f"count(DISTINCT {_nn(c)}) + max(CASE WHEN {_miss(c)} THEN 1 ELSE 0 END) >= 2 AS kept FROM visits"
    )
    if c in (*FEATURES, "cdr")
    else (
        f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, "
        f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) >= 2 AS kept FROM visits"
    )
    for c in _VISIT_COLUMNS
)

RECODE_VALUES_SQL = (
    "SELECT patient_id, CASE WHEN sex IN (' Male', 'male', 'MALE', 'M') THEN 'Male' "
    "WHEN sex IN ('female', 'F') THEN 'Female' WHEN sex = 'Unknown' THEN NULL ELSE sex END AS sex FROM patients"
)

BINARIZE_CATEGORY_SQL = (
    "SELECT patient_id, CASE WHEN sex IS NULL THEN NULL WHEN sex IN ('Male', 'male', 'MALE', 'M') THEN 1.0 ELSE 0.0 END AS sex_male FROM patients"
)

RESTRICT_COHORT_SQL = (
    "SELECT visit_id, patient_id, visit_ts FROM visits WHERE patient_id IN (SELECT patient_id FROM patients WHERE site = 'north')"
)

_LATEST_SIGNAL = (
    "(SELECT visit_id, lower(trim(variable)) AS var, arg_max(signal, (assessed_ts, signal)) AS signal "
    "FROM quality WHERE signal IS NOT NULL GROUP BY ALL)"
)

ATTACH_QUALITY_SQL = (
    "SELECT v.visit_id, "
    + ", ".join(f"max(CASE WHEN q.var = '{f}' THEN q.signal END) AS {f}_signal" for f in FEATURES)
    + f" FROM visits v LEFT JOIN {_LATEST_SIGNAL} q ON v.visit_id = q.visit_id GROUP BY v.visit_id"
)

FLAG_MISSING_SQL = (
    "SELECT visit_id, " + ", ".join(f"{_nn(f)} AS {f}" for f in FEATURES) + ", "
    + ", ".join(f"{_miss(f)} AS {f}__missing" for f in FEATURES) + " FROM visits"
)

FLAG_AND_ZERO_FILL_SQL = (
    "SELECT visit_id, " + ", ".join(f"CASE WHEN {_miss(f)} THEN 0.0 ELSE {f} END AS {f}" for f in FEATURES) + ", "
    + ", ".join(f"{_miss(f)} AS {f}__missing" for f in FEATURES) + " FROM visits"
)

IMPUTE_MEAN_SQL = "SELECT visit_id, " + ", ".join(f"coalesce({_nn(f)}, {_mean(f)}) AS {f}" for f in FEATURES) + " FROM visits"


def _spec_stat(f: str, where: str = "") -> str:
    return (
        f"(SELECT CASE (SELECT impute_mode FROM variables WHERE variable = '{f}') "
        f"WHEN 'mean' THEN avg({_nn(f)}) WHEN 'median' THEN quantile_cont({_nn(f)}, 0.5) END FROM __SRC__ {where})"
    )


IMPUTE_BY_SPEC_SQL = (
    "SELECT visit_id, " + ", ".join(f"coalesce({_nn(f)}, {_spec_stat(f).replace('__SRC__', 'visits')}) AS {f}" for f in FEATURES) + " FROM visits"
)

_MASKED = (
    "(SELECT v.*, "
    + ", ".join(f"({_miss('v.' + f)} OR coalesce(q.{f}_signal > 0.5, false)) AS {f}__m" for f in FEATURES)
    + f" FROM visits v LEFT JOIN ({ATTACH_QUALITY_SQL}) q ON v.visit_id = q.visit_id)"
)

IMPUTE_MASKED_SQL = (
    f"WITH m AS {_MASKED} SELECT visit_id, "
    + ", ".join(
        f"CASE WHEN {f}__m THEN (SELECT CASE (SELECT impute_mode FROM variables WHERE variable = '{f}') "
        f"WHEN 'mean' THEN avg({f}) WHEN 'median' THEN quantile_cont({f}, 0.5) END FROM m WHERE NOT {f}__m) ELSE {_nn(f)} END AS {f}"
        for f in FEATURES
    )
    + " FROM m"
)

HISTOGRAM_SQL = (
    "WITH cells AS ("
    + _unpivot("SELECT '{f}' AS variable, {nn} AS x FROM __SRC__")
    + "), r AS (SELECT variable, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
    "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM cells WHERE x IS NOT NULL GROUP BY variable), "
    "b AS (SELECT r.variable, CAST(i AS INTEGER) AS bin, r.lo + i * (r.hi - r.lo) / 10 AS lo, "
    "CASE WHEN i < 9 THEN r.lo + (i + 1) * (r.hi - r.lo) / 10 ELSE r.hi END AS hi FROM r, range(10) t(i)), "
    "c AS (SELECT b.variable, b.bin, count(*) AS n FROM cells JOIN b ON cells.variable = b.variable "
    "AND x >= b.lo AND (x < b.hi OR b.bin = 9) GROUP BY ALL) "
    "SELECT b.variable, b.bin, b.lo, b.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM b LEFT JOIN c ON b.variable = c.variable AND b.bin = c.bin"
)

FIT_MEAN_STD_SQL = _unpivot(
    "SELECT '{f}' AS variable, avg({nn}) AS offset, stddev_samp({nn}) AS scale, count({nn}) AS n FROM __SRC__"
)

FIT_MIN_MAX_SQL = _unpivot("SELECT '{f}' AS variable, min({nn}) AS offset, max({nn}) - min({nn}) AS scale FROM __SRC__")

APPLY_SCALING_SQL = (
    "SELECT visit_id, "
    + ", ".join(
        f"CASE WHEN {_miss(f)} THEN 0.0 ELSE ({f} - (SELECT avg({_nn(f)}) FROM visits)) / "
        f"nullif((SELECT stddev_samp({_nn(f)}) FROM visits), 0) END AS {f}"
        for f in FEATURES
    )
    + " FROM visits"
)

MISSINGNESS_PROFILE_SQL = (
    "WITH c AS ("
    + _unpivot("SELECT 'visits' AS table_name, '{f}' AS variable, {miss} AS m FROM __SRC__")
    + " UNION ALL SELECT 'observations', upper(trim(code)), (value IS NULL OR (NOT isfinite(value) AND abs(value) <> 'inf'::DOUBLE)) FROM observations) "
    "SELECT table_name, variable, count(*) AS rows, CAST(sum(CASE WHEN m THEN 1 ELSE 0 END) AS BIGINT) AS missing, "
    "sum(CASE WHEN m THEN 1 ELSE 0 END) / count(*) AS missing_fraction FROM c GROUP BY ALL"
)

ONE_HOT_ENCODE_SQL = (
    "SELECT visit_id, "
    + ", ".join(f"CAST(coalesce(site = '{lv}', false) AS INTEGER) AS site_{lv}" for lv in ("central", "east", "north", "south", "west"))
    + ", CAST(site IS NULL AS INTEGER) AS site_nan FROM visits"
)

ONE_HOT_WITH_FLAGS_SQL = (
    "SELECT v.visit_id, l.level, CAST(coalesce(v.scanner = l.level, false) AS INTEGER) AS indicator, v.scanner IS NULL AS missing "
    "FROM visits v, (SELECT DISTINCT scanner AS level FROM visits WHERE scanner IS NOT NULL) l"
)

ORDINAL_ENCODE_SQL = (
    "SELECT v.visit_id, CAST(coalesce(l.code, -1) AS INTEGER) AS scanner_code FROM visits v LEFT JOIN "
    "(SELECT scanner, row_number() OVER (ORDER BY scanner) - 1 AS code FROM (SELECT DISTINCT scanner FROM visits WHERE scanner IS NOT NULL)) l "
    "ON v.scanner = l.scanner"
)

ASSEMBLE_FEATURES_SQL = (
    f"WITH q AS ({ATTACH_QUALITY_SQL}), o AS ({ORDINAL_ENCODE_SQL}) "
    "SELECT v.visit_id, [" + ", ".join(_nn("v." + f) for f in FEATURES) + "] AS numeric, "
    "[CAST(o.scanner_code AS DOUBLE)] AS categorical, [" + ", ".join(f"q.{f}_signal" for f in FEATURES) + ", 1.0] AS signal, "
    "CAST(v.dementia AS DOUBLE) AS label FROM visits v JOIN q ON v.visit_id = q.visit_id JOIN o ON v.visit_id = o.visit_id "
    "WHERE v.dementia IS NOT NULL"
)


def _threshold(f: str, q: float, source: str = "visits") -> str:
    return f"(SELECT quantile_cont({_nn(f)}, {q}) FROM {source})"


CENSOR_QUANTILE_SQL = (
    "SELECT visit_id, " + ", ".join(f"CASE WHEN {_nn(f)} > {_threshold(f, 0.75)} THEN NULL ELSE {_nn(f)} END AS {f}" for f in FEATURES) + " FROM visits"
)

QUANTILE_DAMAGE_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT CAST({q} AS DOUBLE) AS quantile, '{f}' AS variable, {_threshold(f, q)} AS threshold, count({_nn(f)}) AS present, "
    f"count(CASE WHEN {_nn(f)} > {_threshold(f, q)} THEN 1 END) AS removed, "
    f"(count({_nn(f)}) - count(CASE WHEN {_nn(f)} > {_threshold(f, q)} THEN 1 END)) / count({_nn(f)}) AS remaining_fraction FROM visits"
    for q in (0.2, 0.4, 0.6, 0.8)
    for f in FEATURES
)

MASK_QUANTILE_SQL = (
    "WITH z AS (SELECT visit_id, "
    + ", ".join(f"CASE WHEN {_miss(f)} THEN 0.0 ELSE {f} END AS {f}, {_miss(f)} AS {f}__missing" for f in FEATURES)
    + " FROM visits) SELECT visit_id, "
    + ", ".join(f"CASE WHEN {f} < (SELECT quantile_cont({f}, 0.2) FROM z) THEN 0.0 ELSE {f} END AS {f}" for f in FEATURES)
    + ", "
    + ", ".join(f"({f}__missing OR {f} < (SELECT quantile_cont({f}, 0.2) FROM z)) AS {f}__missing" for f in FEATURES)
    + " FROM z"
)

MASK_FEATURES_SQL = (
    "SELECT visit_id, "
    + ", ".join(("0.0" if i < 2 else f"CASE WHEN {_miss(f)} THEN 0.0 ELSE {f} END") + f" AS {f}" for i, f in enumerate(FEATURES))
    + ", "
    + ", ".join(("true" if i < 2 else _miss(f)) + f" AS {f}__missing" for i, f in enumerate(FEATURES))
    + " FROM visits"
)


def _gap_sql(feature: str, other: str) -> str:
    """Visits with and without ``feature``, compared by ``other``."""
    f, o = (f"(CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END)" for c in (feature, other))
    gone, here = f"FILTER ({f} IS NULL AND {o} IS NOT NULL)", f"FILTER ({f} IS NOT NULL AND {o} IS NOT NULL)"
    return (
        f"SELECT '{feature}' AS feature, '{other}' AS other, count(*) FILTER ({f} IS NULL AND {o} IS NULL) AS n_both_missing, "
        f"count(*) {gone} AS n_missing, count(*) {here} AS n_present, avg({o}) {gone} AS mean_missing, avg({o}) {here} AS mean_present, "
        f"(avg({o}) {gone} - avg({o}) {here}) / nullif(sqrt((var_samp({o}) {gone} + var_samp({o}) {here}) / 2), 0) AS difference FROM visits"
    )


EXPLAIN_GAPS_SQL = " UNION ALL ".join(_gap_sql(f, o) for f in FEATURES for o in [*FEATURES, "dementia"] if f != o)
