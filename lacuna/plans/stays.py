"""Jobs over stays: observations, minute series, sequences, bedside
readings and drug doses. Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import assemble, clean, history, measures, observations, series
from lacuna.operators.spec import read_spec
from lacuna.plans.visits import RECODE_VALUES_SQL, SEX_PAIRS
from lacuna.sources.tables import read_table


def _spec(spark, root):
    return read_spec(read_table(spark, root, "variables"))


def index_by_minute(spark: SparkSession, root: str) -> DataFrame:
    return series.index_by_minute(read_table(spark, root, "observations"), read_table(spark, root, "admissions"))


def expand_minute_grid(spark: SparkSession, root: str) -> DataFrame:
    return series.expand_minute_grid(read_table(spark, root, "admissions"))


def assemble_sequences(spark: SparkSession, root: str) -> DataFrame:
    return series.assemble_sequences(index_by_minute(spark, root))


def daily_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per stay and whole day since admission, that day's observation rows
    in time order: the bounded form of a stay's sequence, whose rows do not
    grow with the length of the stay."""
    pieces = series.sequence_pieces(index_by_minute(spark, root), series.MINUTES_PER_DAY)
    return pieces.select("stay_id", F.col("piece").alias("day"), "n_rows", series.sequence_items(F.col("rows")).alias("sequence"))


def assemble_variables(spark: SparkSession, root: str) -> DataFrame:
    """Every stay left-joined to its lactate observations."""
    codes = _spec(spark, root)["lactate"].codes
    return assemble.assemble_variables(
        read_table(spark, root, "admissions"), read_table(spark, root, "observations"), "stay_id", codes
    )


def apply_variable_spec(spark: SparkSession, root: str) -> DataFrame:
    return assemble.apply_variable_spec(
        read_table(spark, root, "observations"), read_table(spark, root, "admissions"), _spec(spark, root)
    )


def _readings(spark, root) -> DataFrame:
    return read_table(spark, root, "readings").dropDuplicates(["reading_id"])


def standardize_measurements(spark: SparkSession, root: str) -> DataFrame:
    return measures.standardize_measurements(_readings(spark, root))


def derive_body_measures(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root).withColumn("taken", measures.parse_reading_date(F.col("taken_date")))
    m = measures.standardize_measurements(r, keep=("taken", "sex_text"))
    return measures.derive_body_measures(m, read_table(spark, root, "patients"))


def _drug_units(spark, root) -> dict[str, str]:
    return {
        c.lower(): s.standard_unit
        for s in _spec(spark, root).values()
        if s.category == "medication"
        for c in s.codes
    }


def standardize_doses(spark: SparkSession, root: str) -> DataFrame:
    return measures.standardize_doses(
        read_table(spark, root, "doses"), read_table(spark, root, "patients"), _drug_units(spark, root)
    )


def dose_totals_per_stay(spark: SparkSession, root: str) -> DataFrame:
    return measures.dose_totals(standardize_doses(spark, root))


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated, normalised observation table (not written)."""
    return observations.current_observations(read_table(spark, root, "observations"))


def visit_history(spark: SparkSession, root: str) -> DataFrame:
    """Per visit and observed variable, the latest value on record by then and its age."""
    spec = read_table(spark, root, "variables").where("source_table = 'observations'")
    found = history.visit_history(read_table(spark, root, "visits"), read_table(spark, root, "observations"), spec)
    return found.select("visit_id", "variable", "value", "age_hours", "n_known")


VITALS = ("heart_rate", "systolic_bp", "diastolic_bp", "resp_rate", "spo2", "temperature")


def hourly_vitals(spark: SparkSession, root: str) -> DataFrame:
    """The mean of each vital sign per stay and hour that has any."""
    current = observations.current_observations(read_table(spark, root, "observations"), observations.STAY_COLUMNS)
    indexed = series.index_by_minute(current, read_table(spark, root, "admissions"))
    spec = read_table(spark, root, "variables").where(F.col("variable").isin(*VITALS))
    return series.hourly_means(history.of_variables(indexed, spec), VITALS)


def hourly_stay_grid(spark: SparkSession, root: str) -> DataFrame:
    """One row per stay and hour with the last known value of each vital sign and its age in hours."""
    return series.hourly_grid(hourly_vitals(spark, root), VITALS)


def hourly_drug_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per stay, drug and hour since admission, the amount given in that hour."""
    doses = measures.standardize_doses(
        read_table(spark, root, "doses"), read_table(spark, root, "patients"), _drug_units(spark, root), keep=("start_ts", "end_ts")
    )
    found = measures.hourly_amounts(doses, read_table(spark, root, "admissions"))
    return found.select("stay_id", "drug", "hour", "amount", "standard_unit", "n_doses")


def patient_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per patient from the registry and the latest bedside readings."""
    readings = _readings(spark, root).withColumn("taken", measures.parse_reading_date(F.col("taken_date")))
    return measures.patient_profile(clean.recode_values(read_table(spark, root, "patients"), ["sex"], SEX_PAIRS), readings)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above; the tests compare the two.

def _nan(x: str) -> str:
    return f"(NOT isfinite({x}) AND abs({x}) <> 'inf'::DOUBLE)"


def _minutes(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 60000000.0) AS INTEGER)"


INDEX_BY_MINUTE_SQL = (
    f"SELECT obs_id, stay_id, code, minute, value FROM (SELECT o.obs_id, o.stay_id, o.code, {_minutes('a.admit_ts', 'o.charted_ts')} AS minute, "
    f"o.value FROM observations o JOIN admissions a ON o.stay_id = a.stay_id WHERE o.value IS NOT NULL AND NOT {_nan('o.value')}) "
    "WHERE minute >= 0"
)

EXPAND_MINUTE_GRID_SQL = (
    f"SELECT stay_id, CAST(unnest(range(d)) AS INTEGER) AS minute FROM (SELECT stay_id, {_minutes('admit_ts', 'discharge_ts')} AS d "
    "FROM admissions WHERE discharge_ts IS NOT NULL) WHERE d >= 1"
)

ASSEMBLE_SEQUENCES_SQL = (
    "SELECT stay_id, count(*) AS n_rows, list({'minute': minute, 'code': code, 'value': value} ORDER BY minute, obs_id, value, code) "
    f"AS sequence FROM ({INDEX_BY_MINUTE_SQL}) GROUP BY stay_id"
)

DAILY_SEQUENCES_SQL = (
    "SELECT stay_id, CAST(minute // 1440 AS BIGINT) AS day, count(*) AS n_rows, "
    "list({'minute': minute, 'code': code, 'value': value} ORDER BY minute, obs_id, value, code) "
    f"AS sequence FROM ({INDEX_BY_MINUTE_SQL}) GROUP BY stay_id, day"
)

ASSEMBLE_VARIABLES_SQL = (
    f"SELECT a.stay_id, o.obs_id, CASE WHEN {_nan('o.value')} THEN NULL ELSE o.value END AS value FROM admissions a LEFT JOIN "
    "(SELECT * FROM observations WHERE upper(trim(code)) IN (SELECT upper(trim(unnest(codes))) FROM variables WHERE variable = 'lactate')) o "
    "ON a.stay_id = o.stay_id"
)

_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _number(x: str) -> str:
    return f"CASE WHEN regexp_matches(trim({x}), {_NUMBER}) THEN CAST(trim({x}) AS DOUBLE) END"


def _before(text: str, unit: str) -> str:
    return _number(f"regexp_split_to_array(trim(split_part({text}, '{unit}', 1)), '\\s+')[-1]")


_READINGS = "(SELECT DISTINCT ON (reading_id) * FROM readings)"

STANDARDIZE_MEASUREMENTS_SQL = (
    f"SELECT reading_id, patient_id, {_before('height_text', 'cm')} AS height_cm, {_before('weight_text', 'kg')} AS weight_kg, "
    f"{_number('string_split(pressure_text, chr(47))[1]')} AS systolic, {_number('string_split(pressure_text, chr(47))[-1]')} AS diastolic "
    f"FROM {_READINGS}"
)

_TAKEN = (
    "CASE WHEN regexp_matches(taken_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(taken_date, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_matches(taken_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "THEN CAST(try_strptime(substr(taken_date, 1, 10), '%Y-%m-%d') AS DATE) "
    "WHEN regexp_matches(taken_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(taken_date, '%d/%m/%Y') AS DATE) END"
)

DERIVE_BODY_MEASURES_SQL = (
    f"WITH m AS (SELECT r.reading_id, r.patient_id, r.sex_text, {_TAKEN} AS taken, s.height_cm, s.weight_kg FROM {_READINGS} r "
    f"JOIN ({STANDARDIZE_MEASUREMENTS_SQL}) s ON r.reading_id = s.reading_id) "
    "SELECT m.reading_id, date_diff('day', p.birth_date, m.taken) / 365.2425 AS age_years, "
    "m.weight_kg / power(m.height_cm / 100.0, 2) AS bmi, "
    "2.3 / 2.54 * (m.height_cm - 152.4) + CASE WHEN m.sex_text = 'Male' THEN 50.0 ELSE 45.5 END AS ideal_weight "
    "FROM m LEFT JOIN patients p ON m.patient_id = p.patient_id"
)


def _pairs_values() -> str:
    from lacuna.operators.measures import conversion_pairs

    return ", ".join(f"('{a}', '{b}', {f!r})" for (a, b), f in conversion_pairs().items())


_MASS = "('mg', 'g', 'mcg', 'ng', 'lbs')"
_KNOWN = "('ml', 'cc', 'mcl', 'fl', '10 ml', 'mg', 'g', 'mcg', 'ng', 'lbs', 'u', 'iu', 'miu')"

STANDARDIZE_DOSES_SQL = (
    "WITH std AS (SELECT DISTINCT lower(unnest(codes)) AS drug, standard_unit FROM variables WHERE category = 'medication'), "
    f"pairs(src, dst, f) AS (VALUES {_pairs_values()}), "
    "d AS (SELECT d.dose_id, d.stay_id, lower(d.drug) AS drug, d.amount, d.unit, s.standard_unit, p.weight_kg, "
    "string_split(lower(d.unit), '/') AS parts, (epoch_us(d.end_ts) - epoch_us(d.start_ts)) / 60000000.0 AS minutes "
    "FROM doses d JOIN std s ON lower(d.drug) = s.drug LEFT JOIN patients p ON d.patient_id = p.patient_id), "
    f"t AS (SELECT d.*, CASE WHEN parts[1] IN {_MASS} AND lower(standard_unit) = 'puffs' THEN 'mg' ELSE lower(standard_unit) END AS target FROM d) "
    "SELECT t.dose_id, t.stay_id, t.drug, CASE WHEN t.unit IS NULL THEN NULL ELSE t.amount "
    "* (CASE WHEN list_contains(t.parts, 'kg') THEN t.weight_kg ELSE 1.0 END) "
    f"* (CASE WHEN t.parts[1] IN {_KNOWN} THEN pairs.f WHEN t.parts[1] IN ('pack', 'drop') THEN 0.0 ELSE 1.0 END) "
    "* (CASE t.parts[-1] WHEN 'min' THEN t.minutes / 1.0 WHEN 'h' THEN t.minutes / 60.0 WHEN 'day' THEN t.minutes / 1440.0 "
    "WHEN 'week' THEN t.minutes / 10080.0 ELSE 1.0 END) END AS amount_std, "
    "t.standard_unit, CASE WHEN t.unit LIKE '%/%' THEN 1.0 ELSE 0.0 END AS periodic "
    "FROM t LEFT JOIN pairs ON pairs.src = t.parts[1] AND pairs.dst = t.target"
)

DOSE_TOTALS_PER_STAY_SQL = (
    "SELECT stay_id, drug, count(*) AS n_doses, sum(amount_std) AS total_std, any_value(standard_unit) AS standard_unit, "
    f"count(CASE WHEN periodic = 1.0 THEN 1 END) AS periodic_doses FROM ({STANDARDIZE_DOSES_SQL}) GROUP BY ALL"
)


def _no_bound(b: str) -> str:
    return f"({b} IS NULL OR {_nan(b)})"


APPLY_VARIABLE_SPEC_SQL = (
    "WITH spec AS (SELECT DISTINCT variable, upper(trim(unnest(codes))) AS code, category, acceptable_lo, acceptable_hi, "
    "non_null_lo, non_null_hi, operations FROM variables WHERE source_table = 'observations'), "
    "o AS (SELECT o.stay_id, o.obs_id, o.charted_ts, o.value, s.* EXCLUDE (code) FROM observations o JOIN spec s "
    f"ON upper(trim(o.code)) = s.code WHERE o.stay_id IS NOT NULL AND o.value IS NOT NULL AND NOT {_nan('o.value')}), "
    f"m AS (SELECT o.*, a.admit_ts, {_minutes('a.admit_ts', 'o.charted_ts')} AS m FROM o LEFT JOIN admissions a ON o.stay_id = a.stay_id), "
    "k AS (SELECT *, CASE WHEN category = 'interop' THEN m END AS minute, "
    "CASE WHEN list_contains(operations, 'log') THEN (CASE WHEN value > 0 THEN ln(value) END) ELSE value END AS v "
    "FROM m WHERE category <> 'interop' OR (admit_ts IS NOT NULL AND m >= 0)) "
    "SELECT stay_id, obs_id, variable, minute, "
    f"CASE WHEN ({_no_bound('non_null_lo')} OR v >= non_null_lo) AND ({_no_bound('non_null_hi')} OR v <= non_null_hi) THEN v END AS value, "
    f"coalesce((NOT {_no_bound('acceptable_lo')} AND v < acceptable_lo) OR (NOT {_no_bound('acceptable_hi')} AND v > acceptable_hi), false) "
    "AS outlier_flag FROM k"
)

_RANGED = (
    "(SELECT DISTINCT variable, upper(trim(unnest(codes))) AS code, CASE WHEN NOT isnan(non_null_lo) THEN non_null_lo END AS lo, "
    "CASE WHEN NOT isnan(non_null_hi) THEN non_null_hi END AS hi, source_table FROM variables)"
)

VISIT_HISTORY_SQL = (
    "WITH o AS (SELECT DISTINCT ON (obs_id, recorded_ts) * FROM observations), "
    "known AS (SELECT v.visit_id, v.visit_ts, o.* FROM visits v JOIN o ON o.patient_id = v.patient_id AND o.recorded_ts <= v.visit_ts "
    "AND o.charted_ts <= v.visit_ts WHERE NOT EXISTS (SELECT 1 FROM o n WHERE n.obs_id = o.obs_id AND n.recorded_ts > o.recorded_ts "
    "AND n.recorded_ts <= v.visit_ts)), "
    f"counted AS (SELECT k.*, s.variable FROM known k JOIN {_RANGED} s ON upper(trim(k.code)) = s.code AND s.source_table = 'observations' "
    "WHERE k.value IS NOT NULL AND NOT isnan(k.value) AND (s.lo IS NULL OR k.value >= s.lo) AND (s.hi IS NULL OR k.value <= s.hi)), "
    "latest AS (SELECT visit_id, variable, count(*) AS n, max({'t': charted_ts, 'i': obs_id, 'v': value}) AS r, any_value(visit_ts) AS at "
    "FROM counted GROUP BY ALL) "
    "SELECT v.visit_id, s.variable, l.r.v AS value, (epoch_us(l.at) - epoch_us(l.r.t)) / 3600000000.0 AS age_hours, coalesce(l.n, 0) AS n_known "
    "FROM visits v CROSS JOIN (SELECT variable FROM variables WHERE source_table = 'observations') s "
    "LEFT JOIN latest l ON l.visit_id = v.visit_id AND l.variable = s.variable"
)

_CURRENT = "(SELECT DISTINCT ON (obs_id) * FROM observations ORDER BY obs_id, recorded_ts DESC)"
_FILLED = ", ".join(
    f"last_value({v} IGNORE NULLS) OVER w AS {v}, CAST(g.hour - last_value(CASE WHEN {v} IS NOT NULL THEN g.hour END IGNORE NULLS) OVER w AS INTEGER) AS {v}_age"
    for v in VITALS
)

HOURLY_STAY_GRID_SQL = (
    f"WITH m AS (SELECT o.stay_id, s.variable, o.value, {_minutes('a.admit_ts', 'o.charted_ts')} AS minute FROM {_CURRENT} o "
    f"JOIN admissions a ON o.stay_id = a.stay_id JOIN {_RANGED} s ON upper(trim(o.code)) = s.code "
    "WHERE o.value IS NOT NULL AND NOT isnan(o.value) AND (s.lo IS NULL OR o.value >= s.lo) AND (s.hi IS NULL OR o.value <= s.hi)), "
    "h AS (SELECT stay_id, CAST(minute // 60 AS INTEGER) AS hour, "
    + ", ".join(f"avg(CASE WHEN variable = '{v}' THEN value END) AS {v}" for v in VITALS)
    + f" FROM m WHERE minute >= 0 AND variable IN {VITALS} GROUP BY ALL), "
    "g AS (SELECT stay_id, CAST(unnest(range(max(hour) + 1)) AS INTEGER) AS hour FROM h GROUP BY stay_id) "
    f"SELECT g.stay_id, g.hour, {_FILLED} FROM g LEFT JOIN h ON g.stay_id = h.stay_id AND g.hour = h.hour "
    "WINDOW w AS (PARTITION BY g.stay_id ORDER BY g.hour ROWS UNBOUNDED PRECEDING)"
)

HOURLY_DRUG_AMOUNTS_SQL = (
    f"WITH d AS (SELECT s.*, (epoch_us(d.start_ts) - epoch_us(a.admit_ts)) AS low, epoch_us(coalesce(d.end_ts, d.start_ts)) - epoch_us(a.admit_ts) AS high "
    f"FROM ({STANDARDIZE_DOSES_SQL}) s JOIN doses d ON s.dose_id = d.dose_id JOIN admissions a ON s.stay_id = a.stay_id "
    "WHERE s.amount_std >= 0 AND (d.end_ts IS NULL OR d.end_ts >= d.start_ts)), "
    "r AS (SELECT *, unnest(range(CAST(floor(low / 3600000000.0) AS BIGINT), greatest(CAST(floor(low / 3600000000.0) AS BIGINT) + 1, "
    "CAST(ceil(high / 3600000000.0) AS BIGINT)))) AS hour FROM d) "
    "SELECT stay_id, drug, CAST(hour AS INTEGER) AS hour, sum(CASE WHEN high > low THEN amount_std * (least(high, (hour + 1) * 3600000000) "
    "- greatest(low, hour * 3600000000)) / (high - low) ELSE amount_std END) AS amount, any_value(standard_unit) AS standard_unit, "
    "count(*) AS n_doses FROM r GROUP BY stay_id, drug, hour"
)

_HEIGHT = _number(r"regexp_split_to_array(trim(x), '\s+')[-1]")
_HEIGHTS = (
    "list_max(list_transform(CASE WHEN contains(height_text, 'cm') THEN string_split(height_text, 'cm')[:-2] ELSE [height_text] END, "
    f"lambda x: {_HEIGHT}))"
)


def _latest(measure: str) -> str:
    return f"max(CASE WHEN {measure} IS NOT NULL THEN {{'t': taken, 'v': {measure}}} END).v AS {measure}"


PATIENT_PROFILE_SQL = (
    f"WITH r AS (SELECT s.patient_id, s.weight_kg, s.systolic, s.diastolic, {_TAKEN} AS taken, {_HEIGHTS} AS height_cm "
    f"FROM {_READINGS} r JOIN ({STANDARDIZE_MEASUREMENTS_SQL}) s ON r.reading_id = s.reading_id), "
    f"l AS (SELECT patient_id, {', '.join(map(_latest, ['height_cm', 'weight_kg', 'systolic', 'diastolic']))} FROM r WHERE taken IS NOT NULL GROUP BY patient_id), "
    "p AS (SELECT p.patient_id, x.sex, date_diff('day', p.birth_date, CAST(p.enrolled_ts AS DATE)) / 365.2425 AS age_years, l.height_cm, "
    f"coalesce(l.weight_kg, p.weight_kg) AS weight_kg, l.systolic, l.diastolic FROM patients p JOIN ({RECODE_VALUES_SQL}) x ON p.patient_id = x.patient_id "
    "LEFT JOIN l ON p.patient_id = l.patient_id) "
    "SELECT patient_id, sex, age_years, height_cm, weight_kg, CASE WHEN height_cm <> 0 THEN weight_kg / power(height_cm / 100.0, 2) END AS bmi, "
    "2.3 / 2.54 * (height_cm - 152.4) + CASE WHEN sex = 'Male' THEN 50.0 ELSE 45.5 END AS ideal_weight, systolic, diastolic FROM p"
)
