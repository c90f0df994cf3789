"""Free-text bedside readings and drug doses turned into numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.operators.series import MICROS_PER_MINUTE

# A plain decimal number of ASCII digits with optional sign and point.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def quantity_before(text: Column, unit: str) -> Column:
    """The last white-space token before the first occurrence of ``unit``
    (the whole text if absent), read as a number; else null."""
    head = F.trim(F.substring_index(text, unit, 1))
    token = F.element_at(F.split(head, r"\s+"), -1)
    return parse_number(token)


def pressure_side(text: Column, first: bool) -> Column:
    fields = F.split(text, "/")
    return parse_number(F.element_at(fields, 1 if first else -1))


def standardize_measurements(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Height (cm), weight (kg), systolic and diastolic pressure per reading,
    next to the columns in ``keep``."""
    return readings.select(
        *keep,
        "reading_id",
        "patient_id",
        quantity_before(F.col("height_text"), "cm").alias("height_cm"),
        quantity_before(F.col("weight_text"), "kg").alias("weight_kg"),
        pressure_side(F.col("pressure_text"), True).alias("systolic"),
        pressure_side(F.col("pressure_text"), False).alias("diastolic"),
    )


def parse_reading_date(text: Column) -> Column:
    """YYYY-MM-DD, the date part of YYYY-MM-DDTHH:MM:SS, or DD/MM/YYYY; else null."""
    t = text
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    iso_time = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    dmy = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return (
        F.when(iso, F.try_to_date(t, "yyyy-MM-dd"))
        .when(iso_time, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
        .when(dmy, F.try_to_date(t, "dd/MM/yyyy"))
    )


DAYS_PER_YEAR = 365.2425


def derive_body_measures(measures: DataFrame, birth_dates: DataFrame) -> DataFrame:
    """Age at reading (years), body mass index and ideal body weight.

    ``measures`` has reading_id, patient_id, taken (date), height_cm,
    weight_kg and sex_text; ``birth_dates`` has patient_id and birth_date."""
    m = measures.join(birth_dates.select("patient_id", "birth_date"), "patient_id", "left")
    h, w = F.col("height_cm"), F.col("weight_kg")
    sex_bonus = F.when(F.col("sex_text").eqNullSafe(F.lit("Male")), F.lit(50.0)).otherwise(F.lit(45.5))
    return m.select(
        "reading_id",
        (F.datediff(F.col("taken"), F.col("birth_date")) / F.lit(DAYS_PER_YEAR)).alias("age_years"),
        F.try_divide(w, F.pow(h / F.lit(100.0), 2)).alias("bmi"),
        (F.lit(2.3 / 2.54) * (h - F.lit(152.4)) + sex_bonus).alias("ideal_weight"),
    )


# One unit of each source unit expressed in the family's reference unit
# (ml, g, u). '10 ml' counts as 1 ml.
VOLUME_UNITS = {"ml": 1.0, "cc": 1.0, "mcl": 1e-3, "10 ml": 1.0, "fl": 1e-12}
MASS_UNITS = {"mg": 1e-3, "g": 1.0, "mcg": 1e-6, "ng": 1e-9}
ACTIVITY_UNITS = {"u": 1.0, "iu": 1.0, "miu": 1e-3}
# Pounds are not on the gram scale both ways: lbs to g is 450, g to lbs 2.2e-3.
LBS_TO_G = 450.0
G_TO_LBS = 2.2e-3
# Divisors of a per-time unit, in minutes.
TIME_UNITS = {"min": 1.0, "h": 60.0, "day": 1440.0, "week": 10080.0}
# Source units whose amounts are not measurable; they convert to 0.
IGNORED_UNITS = ("pack", "drop")


def _clean(x: float) -> float:
    return float(f"{x:.12g}")


def conversion_pairs() -> dict[tuple[str, str], float]:
    """Factor from each source unit to each standard unit of the same family."""
    pairs = {}
    for fam in (VOLUME_UNITS, ACTIVITY_UNITS):
        for a, fa in fam.items():
            for b, fb in fam.items():
                pairs[(a, b)] = _clean(fa / fb)
    for a, fa in MASS_UNITS.items():
        for b, fb in MASS_UNITS.items():
            pairs[(a, b)] = _clean(fa / fb)
        pairs[(a, "lbs")] = _clean(fa * G_TO_LBS)
        pairs[("lbs", a)] = _clean(LBS_TO_G / fa)
    pairs[("lbs", "lbs")] = 1.0
    return pairs


def unit_factor(unit: Column, standard: Column, weight: Column, minutes: Column) -> Column:
    """The multiplier taking an amount in ``unit`` to ``standard``.

    Elements of the lower-cased unit split on '/': a 'kg' element scales by
    body weight; the first element picks the conversion (standard 'puffs'
    means mg for a mass unit); a last element of min, h, day or week turns
    a rate into an amount over ``minutes``. Unknown units leave the factor
    unchanged; a unit of another family than the standard gives null."""
    u = F.lower(unit)
    std = F.lower(standard)
    parts = F.split(u, "/")
    first = F.element_at(parts, 1)
    last = F.element_at(parts, -1)
    per_kg = F.when(F.array_contains(parts, "kg"), weight).otherwise(F.lit(1.0))
    target = F.when(first.isin(list(MASS_UNITS) + ["lbs"]) & (std == F.lit("puffs")), F.lit("mg")).otherwise(std)
    pairs = conversion_pairs()
    lookup = F.create_map(*[x for (a, b), f in pairs.items() for x in (F.lit(a + "|" + b), F.lit(f))])
    known = list(VOLUME_UNITS) + list(MASS_UNITS) + ["lbs"] + list(ACTIVITY_UNITS)
    convert = (
        F.when(first.isin(known), F.element_at(lookup, F.concat_ws("|", first, target)))
        .when(first.isin(list(IGNORED_UNITS)), F.lit(0.0))
        .otherwise(F.lit(1.0))
    )
    tmap = F.create_map(*[x for k, v in TIME_UNITS.items() for x in (F.lit(k), F.lit(v))])
    rate = F.when(last.isin(list(TIME_UNITS)), minutes / F.element_at(tmap, last)).otherwise(F.lit(1.0))
    return F.when(unit.isNotNull(), per_kg * convert * rate)


def standardize_doses(doses: DataFrame, weights: DataFrame, drug_units: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Each dose of a known drug in its standard unit, and a periodic flag, next to the columns in ``keep``.

    ``drug_units`` maps lower-case drug names to standard units (a small
    spec, used as a literal map); ``weights`` has patient_id, weight_kg."""
    drug = F.lower(F.col("drug"))
    umap = F.create_map(*[x for k, v in drug_units.items() for x in (F.lit(k), F.lit(v))])
    d = doses.filter(drug.isin(list(drug_units))).withColumn("drug", drug)
    d = d.join(weights.select("patient_id", "weight_kg"), "patient_id", "left")
    std = F.element_at(umap, F.col("drug"))
    minutes = (F.unix_micros(F.col("end_ts")) - F.unix_micros(F.col("start_ts"))).cast("double") / F.lit(float(MICROS_PER_MINUTE))
    factor = unit_factor(F.col("unit"), std, F.col("weight_kg"), minutes)
    return d.select(
        "dose_id",
        "stay_id",
        "drug",
        (F.col("amount") * factor).alias("amount_std"),
        std.alias("standard_unit"),
        F.when(F.col("unit").contains("/"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("periodic"),
        *keep,
    )


def dose_totals(std_doses: DataFrame) -> DataFrame:
    """Per stay and drug: dose count, total standardised amount, unit and periodic count."""
    return std_doses.groupBy("stay_id", "drug").agg(
        F.count(F.lit(1)).alias("n_doses"),
        F.sum("amount_std").alias("total_std"),
        F.first("standard_unit").alias("standard_unit"),
        F.count_if(F.col("periodic") == F.lit(1.0)).alias("periodic_doses"),
    )



HOURS_AT_ONCE = 1000


def hourly_amounts(std_doses: DataFrame, admissions: DataFrame, hours_at_once: int = HOURS_AT_ONCE) -> DataFrame:
    """Per stay, drug and hour since admission, the amount that ran in it and the number of doses.

    ``std_doses`` also has start_ts and end_ts. A dose runs evenly from its
    start to its end; without a length, all of it falls on the start. Doses
    without an amount, below 0, that end before they start, or of an unknown
    stay are left out. Long doses are cut into stretches of
    ``hours_at_once`` hours, which are dealt to many tasks and expanded there."""
    hour = 60 * MICROS_PER_MINUTE
    timed = std_doses.where("amount_std >= 0 AND (end_ts IS NULL OR end_ts >= start_ts)").join(admissions.select("stay_id", "admit_ts"), "stay_id")
    start = F.unix_micros("start_ts") - F.unix_micros("admit_ts")
    runs = timed.select(
        "stay_id", "drug", "standard_unit", "amount_std", start.alias("low"), F.coalesce(F.unix_micros("end_ts") - F.unix_micros("admit_ts"), start).alias("high")
    )
    first = F.floor(F.col("low") / hour)
    # A dose that ends on the hour doesn't run in the next one.
    last = F.greatest(first, F.ceil(F.col("high") / hour) - 1)
    hours = runs.withColumns({"first": first, "last": last})
    short, long = hours.where(F.col("last") - F.col("first") < hours_at_once), hours.where(F.col("last") - F.col("first") >= hours_at_once)
    cut = long.withColumn("first", F.explode(F.expr(f"sequence(first, last, {hours_at_once})")))
    cut = cut.withColumn("last", F.least("last", F.col("first") + hours_at_once - 1)).repartition("stay_id", "drug", "first")
    each = short.unionByName(cut).withColumn("hour", F.explode(F.sequence("first", "last")))
    ran = F.least("high", (F.col("hour") + 1) * hour) - F.greatest("low", F.col("hour") * hour)
    share = F.when(F.col("high") > F.col("low"), ran / (F.col("high") - F.col("low"))).otherwise(F.lit(1.0))
    return each.groupBy("stay_id", "drug", F.col("hour").cast("int").alias("hour")).agg(
        F.sum(F.col("amount_std") * share).alias("amount"), F.first("standard_unit").alias("standard_unit"), F.count(F.lit(1)).alias("n_doses")
    )


def highest_before(text: Column, unit: str) -> Column:
    """The highest of several quantities in one text, each read as by ``quantity_before``."""
    pieces = F.split(text, unit)
    # What follows the last unit is no quantity.
    named = F.when(F.size(pieces) > 1, F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(1)))).otherwise(pieces)
    return F.array_max(F.transform(named, lambda p: parse_number(F.element_at(F.split(F.trim(p), r"\s+"), -1))))


def latest_measures(readings: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per patient, each measure from the latest day that has one, the highest of that day.

    ``readings`` has patient_id, ``taken`` (date) and the measures. One aggregate
    serves all of them, so a patient with very many readings is no burden."""
    dated = readings.where("taken IS NOT NULL")
    latest = [F.max(F.when(F.col(n).isNotNull(), F.struct("taken", n)))[n].alias(n) for n in names]
    return dated.groupBy("patient_id").agg(*latest)


def patient_profile(patients: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per patient: sex as given, age at enrolment, latest body measures, and what follows from them.

    ``readings`` has one row per reading with the raw texts and ``taken``. The
    registry's weight stands in where no reading has one."""
    texts = standardize_measurements(readings, keep=("taken", "height_text")).withColumn("height_cm", highest_before(F.col("height_text"), "cm"))
    latest = latest_measures(texts, ("height_cm", "weight_kg", "systolic", "diastolic")).withColumnRenamed("weight_kg", "read_kg")
    p = patients.join(latest, "patient_id", "left").withColumn("weight_kg", F.coalesce("read_kg", "weight_kg"))
    base = F.when(F.col("sex").eqNullSafe("Male"), F.lit(50.0)).otherwise(F.lit(45.5))
    return p.select(
        "patient_id",
        "sex",
        (F.datediff(F.to_date("enrolled_ts"), F.col("birth_date")) / F.lit(DAYS_PER_YEAR)).alias("age_years"),
        "height_cm",
        "weight_kg",
        F.try_divide(F.col("weight_kg"), F.pow(F.col("height_cm") / F.lit(100.0), 2)).alias("bmi"),
        (F.lit(2.3 / 2.54) * (F.col("height_cm") - F.lit(152.4)) + base).alias("ideal_weight"),
        "systolic",
        "diastolic",
    )
