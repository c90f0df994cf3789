"""Daily data-quality counts, kept current as observation rows arrive in any order.

Each batch writes two things under a version of its own: the messages that no
earlier batch had, and the counts so far plus theirs. A message is told from a
repeat by what is stored, not by a time limit, so no row is too late. Stored
messages lie in folders by the month they were charted in, and a batch reads
only the months it has rows of.

A batch that is run again after a failure reads the versions before its own and
writes its own anew, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import any_of, clean, is_missing, normal_key, outside
from lacuna.operators.spec import VariableSpec
from lacuna.streaming.observations import VERSION_PREFIX, committed_versions

GROUP = ["day", "source", "code"]
COUNTS = ["messages", "observations", "missing", "outliers", "late"]
_COUNTS_SCHEMA = "day date, source string, code string, " + ", ".join(f"{c} bigint" for c in COUNTS)
_SEEN_SCHEMA = "obs_id bigint, recorded_ts timestamp, day date, source string, code string, missing boolean, outlier boolean, late boolean, month int"
MICROS_PER_DAY = 86_400_000_000


def is_outlier(code: Column, value: Column, specs: list[VariableSpec]) -> Column:
    """Whether a value is outside the acceptable range of a variable that has its code."""
    return any_of(
        code.isin([c.strip().upper() for c in s.codes]) & outside(clean(value), s.acceptable_lo, s.acceptable_hi) for s in specs if s.codes
    )


def month_of(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def messages(rows: DataFrame, specs: list[VariableSpec]) -> DataFrame:
    """One row per message (obs_id and recorded_ts) with its group and its faults."""
    code, day = normal_key("code"), F.to_date("charted_ts")
    return rows.select(
        "obs_id",
        "recorded_ts",
        day.alias("day"),
        "source",
        code.alias("code"),
        is_missing("value").alias("missing"),
        is_outlier(code, F.col("value"), specs).alias("outlier"),
        (F.unix_micros("recorded_ts") - F.unix_micros("charted_ts") > MICROS_PER_DAY).alias("late"),
        month_of(day).alias("month"),
    ).dropDuplicates(["obs_id", "recorded_ts"])


def _read(spark: SparkSession, table: str, before: int | None, schema: str, newest: bool = False) -> DataFrame:
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    paths = [f"{table}/{VERSION_PREFIX}{v}" for v in (versions[-1:] if newest else versions)]
    if not paths:
        # The limit tells the optimiser that there are no rows to join with.
        return spark.createDataFrame([], schema).limit(0)
    # Each version is a table of its own, so that its month folders are read as a column.
    parts = [spark.read.schema(schema).parquet(p) for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_batch(rows: DataFrame, batch: int, store: str, specs: list[VariableSpec]) -> None:
    """Add the new messages among ``rows`` to the stored counts, as version ``batch``."""
    spark = rows.sparkSession
    months = [r[0] for r in rows.select(month_of(F.to_date("charted_ts"))).distinct().collect()]
    if not months:
        return
    seen = _read(spark, f"{store}/seen", batch, _SEEN_SCHEMA).where(F.col("month").isin(months))
    new = messages(rows, specs).join(seen.select("obs_id", "recorded_ts"), ["obs_id", "recorded_ts"], "left_anti")
    here = f"{store}/seen/{VERSION_PREFIX}{batch}"
    new.repartition("month", F.pmod("obs_id", F.lit(8))).write.mode("overwrite").partitionBy("month").parquet(here)
    new = spark.read.schema(_SEEN_SCHEMA).parquet(here)
    known = seen.select("obs_id", *GROUP).distinct().withColumn("known", F.lit(True))
    # An observation counts once in its group, whichever batches its messages come in.
    by_observation = new.groupBy("obs_id", *GROUP).agg(
        F.count(F.lit(1)).alias("messages"), *[F.count_if(c).alias(n) for c, n in (("missing", "missing"), ("outlier", "outliers"), ("late", "late"))]
    )
    added = by_observation.join(known, ["obs_id", *GROUP], "left").withColumn("observations", F.when(F.col("known"), 0).otherwise(1))
    before = _read(spark, f"{store}/counts", batch, _COUNTS_SCHEMA, newest=True)
    total = before.unionByName(added.select(*GROUP, *COUNTS)).groupBy(*GROUP).agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
    total.write.mode("overwrite").parquet(f"{store}/counts/{VERSION_PREFIX}{batch}")


def count_stream(stream: DataFrame, store: str, checkpoint: str, specs: list[VariableSpec]):
    """Start counting the rows of ``stream`` into ``store``; returns the running query."""
    return (
        stream.writeStream.foreachBatch(lambda rows, batch: count_batch(rows, batch, store, specs))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """The counts after the last finished batch."""
    return _read(spark, f"{store}/counts", None, _COUNTS_SCHEMA, newest=True).select(*GROUP, *COUNTS)
