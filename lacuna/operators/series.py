"""Minute-indexed time series, minute grids and per-stay sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.columns import is_missing

MICROS_PER_MINUTE = 60_000_000
GRID_CHUNK = 10_000
MINUTES_PER_DAY = 1440
# Time span of one sorted piece of a stay's sequence (one day).
SEQUENCE_PIECE_MINUTES = MINUTES_PER_DAY


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (32 bits)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros.cast("double") / F.lit(float(MICROS_PER_MINUTE))).cast("long").cast("int")


def index_by_minute(observations: DataFrame, admissions: DataFrame) -> DataFrame:
    """Observation rows with their minute since the stay's admission.

    Rows with no stay, a null or NaN value, no admission or a negative
    minute are dropped; rows sharing a minute all stay. The join is on the
    stay key; adaptive execution splits the partition of a very hot stay."""
    obs = observations.filter(F.col("stay_id").isNotNull() & ~is_missing(F.col("value")))
    adm = admissions.select("stay_id", "admit_ts")
    return (
        obs.join(adm, "stay_id")
        .withColumn("minute", whole_minutes(F.col("admit_ts"), F.col("charted_ts")))
        .filter(F.col("minute") >= 0)
        .select("obs_id", "stay_id", "code", "minute", "value")
    )


def expand_minute_grid(admissions: DataFrame, chunk: int = GRID_CHUNK) -> DataFrame:
    """One row per stay and whole minute 0 .. d-1 of its duration.

    Long stays are first cut into chunks of ``chunk`` minutes and the chunk
    rows are spread over partitions, so a stay spanning years is expanded by
    many tasks, not one."""
    d = whole_minutes(F.col("admit_ts"), F.col("discharge_ts"))
    stays = admissions.select("stay_id", d.alias("d")).filter(F.col("d") >= 1)
    chunks = stays.select(
        "stay_id", "d", F.explode(F.sequence(F.lit(0), F.floor((F.col("d") - 1) / F.lit(chunk)).cast("int"))).alias("c")
    ).repartition("stay_id", "c")
    lo = F.col("c") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk), F.col("d")) - F.lit(1)
    return chunks.select("stay_id", F.explode(F.sequence(lo, hi)).alias("minute"))


def sequence_pieces(indexed: DataFrame, piece_minutes: int = SEQUENCE_PIECE_MINUTES) -> DataFrame:
    """Per stay and span of ``piece_minutes`` minutes: its row count and its
    rows as (minute, obs_id, value, code), sorted.

    This is the bounded form of a stay's sequence: a stay holding a large
    share of all rows is cut by time, so its rows are sorted by many tasks
    and no single row grows with the whole stay. The rows are dealt by stay
    and piece first: a join on the stay before this would otherwise leave
    all of a stay's pieces in one task."""
    item = F.struct("minute", "obs_id", "value", "code")
    piece = F.floor(F.col("minute") / F.lit(piece_minutes)).cast("long")
    return indexed.withColumn("piece", piece).repartition("stay_id", "piece").groupBy("stay_id", "piece").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list(item)).alias("rows")
    )


def assemble_sequences(indexed: DataFrame, piece_minutes: int = SEQUENCE_PIECE_MINUTES) -> DataFrame:
    """One row per stay: its row count and all rows as (minute, code, value),
    ordered by minute, then obs_id, then value; repeats kept.

    Rows are first sorted within (stay, time piece) groups; the second step
    only orders each stay's pieces by their start and concatenates them, so
    the sort of a very large stay is spread over many tasks."""
    pieces = sequence_pieces(indexed, piece_minutes)
    ordered = F.array_sort(F.collect_list(F.struct("piece", "rows")))
    return pieces.groupBy("stay_id").agg(
        F.sum("n_rows").alias("n_rows"),
        sequence_items(F.flatten(F.transform(ordered, lambda p: p["rows"]))).alias("sequence"),
    )


def sequence_items(rows: Column) -> Column:
    """Sorted (minute, obs_id, value, code) rows as (minute, code, value) items."""
    return F.transform(rows, lambda s: F.struct(s["minute"].alias("minute"), s["code"].alias("code"), s["value"].alias("value")))


HOURS_PER_PIECE = 720


def hourly_grid(hourly: DataFrame, names: Sequence[str], piece_hours: int = HOURS_PER_PIECE) -> DataFrame:
    """One row per stay and hour from 0 to its last in ``hourly``, each of ``names``
    carried forward, with ``<name>_age``, the hours since it was measured.

    ``hourly`` has one row per stay and hour with a value. A stay's hours are
    filled piece by piece: each piece needs from the others only the last
    values before it and the hour in which the next one begins, so a long
    stay fills many tasks. Rows are made for gaps only, from the row before."""
    piece = F.floor(F.col("hour") / piece_hours)
    cells = hourly.select("stay_id", "hour", piece.alias("piece"), *[F.when(F.col(n).isNotNull(), F.struct("hour", n)).alias(n) for n in names])
    ends = cells.groupBy("stay_id", "piece").agg(F.min("hour").alias("first"), *[F.max(n).alias(n) for n in names])
    stay = Window.partitionBy("stay_id").orderBy("piece")
    before = stay.rowsBetween(Window.unboundedPreceding, -1)
    around = ends.select(
        "stay_id",
        "piece",
        F.lead("first").over(stay).alias("__next"),
        F.lag("first").over(stay).isNull().alias("__begins"),
        *[F.last(n, ignorenulls=True).over(before).alias(f"__{n}") for n in names],
    )
    inside = Window.partitionBy("stay_id", "piece").orderBy("hour")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = cells.join(around, ["stay_id", "piece"]).select(
        "stay_id",
        F.col("hour").alias("measured"),
        F.when(F.col("__begins") & F.lag("hour").over(inside).isNull(), F.lit(0)).otherwise(F.col("hour")).alias("low"),
        F.coalesce(F.lead("hour").over(inside), "__next", F.col("hour") + 1).alias("high"),
        *[F.coalesce(F.last(n, ignorenulls=True).over(upto), f"__{n}").alias(n) for n in names],
    )
    # Hours before a stay's first value come from its first row, and have none yet.
    rows = filled.withColumn("hour", F.explode(F.sequence("low", F.col("high") - 1)))
    known = F.col("hour") >= F.col("measured")
    out = []
    for n in names:
        out += [F.when(known, F.col(f"{n}.{n}")).alias(n), F.when(known, F.col("hour") - F.col(f"{n}.hour")).cast("int").alias(f"{n}_age")]
    return rows.select("stay_id", F.col("hour").cast("int").alias("hour"), *out)


def hourly_means(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per stay and hour, the mean of each variable in ``names``; ``values`` has stay_id, minute, variable and value.

    The rows are dealt by stay and hour first: a join on the stay before this
    would otherwise leave all rows of a stay in one task."""
    means = [F.avg(F.when(F.col("variable") == n, F.col("value"))).alias(n) for n in names]
    hourly = values.where(F.col("variable").isin(*names)).select("stay_id", F.floor(F.col("minute") / 60).cast("int").alias("hour"), "variable", "value")
    return hourly.repartition("stay_id", "hour").groupBy("stay_id", "hour").agg(*means)


def hourly_levels_and_amounts(levels: DataFrame, amounts: DataFrame, vitals: Sequence[str], drugs: Sequence[str]) -> DataFrame:
    """One row per stay and hour from 0 to its last in either table: each of
    ``vitals`` as last known, null before its first value, and the amount of each of
    ``drugs`` in that very hour, 0.0 if none.

    ``levels`` has a row per stay and hour with means of ``vitals``, ``amounts``
    one per stay, drug and hour. Hours before 0 are left out. A stay's gaps are
    filled in pieces, as ``hourly_grid`` does."""
    given = amounts.where(F.col("drug").isin(*drugs)).select("stay_id", "hour", *[F.when(F.col("drug") == d, F.col("amount")).alias(d) for d in drugs])
    events = levels.select("stay_id", "hour", *vitals).unionByName(given, allowMissingColumns=True).where("hour >= 0")
    names = [*vitals, *drugs]
    filled = hourly_grid(events.groupBy("stay_id", "hour").agg(*[F.max(n).alias(n) for n in names]), names)
    # What was given in an earlier hour has an age; only the hour's own amount counts.
    now = [F.when(F.col(f"{d}_age") == 0, F.col(d)).otherwise(F.lit(0.0)).alias(d) for d in drugs]
    return filled.select("stay_id", "hour", *vitals, *now)
