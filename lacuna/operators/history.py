"""What was on record about an entity at a given moment.

An observation is known from the moment it was both charted and recorded,
and until a correction of it is recorded. So each version of an observation
holds for an interval, and a question asks for the versions whose intervals
hold its moment.

Questions are never paired with all observations of their entity. An
interval that never ends counts for every later day, so such versions are
first summed up by day, and a running total over days, in which questions
and totals take turns, answers for all days before. What is left are the
versions that began on the day of the question, and the few corrected ones;
these meet questions of the same entity and day only. An entity with a large
share of all rows is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.columns import clean, normal_key

MICROS_PER_HOUR = 3_600_000_000.0


def versions(observations: DataFrame) -> DataFrame:
    """Every version of an observation with ``since`` and ``until`` (null: still
    valid), the moments between which it is what is known of the observation.

    Exact repeats count once. Versions corrected before they were charted are
    left out."""
    columns = ["obs_id", "recorded_ts", "patient_id", "code", "value", "charted_ts"]
    once = observations.select(*columns).repartition("obs_id").dropDuplicates(["obs_id", "recorded_ts"])
    corrected = F.lead("recorded_ts").over(Window.partitionBy("obs_id").orderBy("recorded_ts"))
    return (
        once.withColumns({"until": corrected, "since": F.greatest("recorded_ts", "charted_ts"), "value": clean(F.col("value"))})
        .where(F.col("until").isNull() | (F.col("since") < F.col("until")))
        .drop("recorded_ts")
    )


def of_variables(rows: DataFrame, variables: DataFrame) -> DataFrame:
    """Rows with a value in range, once for each ``variable`` that has their code.

    ``variables`` is the spec, one row per variable."""
    codes = variables.select("variable", clean("non_null_lo").alias("lo"), clean("non_null_hi").alias("hi"), F.explode("codes").alias("__code"))
    codes = codes.withColumn("__code", normal_key("__code")).distinct()
    inside = (F.coalesce(F.col("value") >= F.col("lo"), F.lit(True))) & (F.coalesce(F.col("value") <= F.col("hi"), F.lit(True)))
    return rows.where("value IS NOT NULL").join(F.broadcast(codes), normal_key("code") == F.col("__code")).where(inside).drop("__code", "lo", "hi")


def _summed(n: Column, latest: Column) -> list[Column]:
    return [F.sum(n).alias("n"), F.max(latest).alias("latest")]


def known_at(questions: DataFrame, known: DataFrame, variables: DataFrame, key: str, at: str) -> DataFrame:
    """Per question (``key``, patient_id and its moment ``at``) and variable: how
    many ``known`` versions of it there are, and the latest by charted_ts, then obs_id.

    ``known`` has ``variable`` and the columns of ``versions``. Questions of a
    variable without any have ``n_known`` 0."""
    asked = questions.select(key, "patient_id", F.col(at).alias("__at"), F.to_date(at).alias("day"))
    rows = known.select(
        "patient_id", "variable", "since", "until", F.to_date("since").alias("day"), F.struct("charted_ts", "obs_id", "value").alias("latest")
    )

    # On the day itself, moments decide. Corrected versions are there on every day they hold.
    last = F.when(F.col("until").isNull(), F.col("day")).otherwise(F.to_date("until"))
    near = rows.withColumn("day", F.explode(F.sequence("day", last))).join(asked, ["patient_id", "day"])
    near = near.where((F.col("since") <= F.col("__at")) & (F.col("until").isNull() | (F.col("__at") < F.col("until"))))
    near = near.groupBy(key, "variable").agg(*_summed(F.lit(1), F.col("latest")))

    # Before that day, versions never corrected count by day.
    daily = rows.where("until IS NULL").groupBy("patient_id", "variable", "day").agg(*_summed(F.lit(1), F.col("latest")))
    names = variables.select("variable")
    days = asked.select("patient_id", "day").distinct().join(F.broadcast(names))
    line = daily.withColumn("asked", F.lit(False)).unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # One row per day at most, of totals and of questions.
    earlier = Window.partitionBy("patient_id", "variable").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    before = line.select("patient_id", "variable", "day", "asked", F.sum("n").over(earlier).alias("n"), F.max("latest").over(earlier).alias("latest"))
    far = asked.join(before.where("asked"), ["patient_id", "day"]).select(key, "variable", "n", "latest")

    both = far.unionByName(near).groupBy(key, "variable").agg(*_summed(F.col("n"), F.col("latest")))
    return both.select(key, "variable", F.coalesce("n", F.lit(0)).alias("n_known"), "latest")


def visit_history(visits: DataFrame, observations: DataFrame, variables: DataFrame) -> DataFrame:
    """Per visit and variable, the latest value on record by then, its age in hours, and how many there are."""
    known = of_variables(versions(observations), variables)
    found = known_at(visits, known, variables, "visit_id", "visit_ts").join(visits.select("visit_id", "visit_ts"), "visit_id")
    age = (F.unix_micros("visit_ts") - F.unix_micros("latest.charted_ts")) / F.lit(MICROS_PER_HOUR)
    return found.select("visit_id", "variable", F.col("latest.value").alias("value"), age.alias("age_hours"), "n_known")
