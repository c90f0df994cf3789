"""Streamed quality counts: late rows, repeats across batches, and restarts. All rows are made up for these tests."""

from datetime import datetime, timedelta

from lacuna.operators.spec import VariableSpec
from lacuna.sources.tables import SCHEMAS
from lacuna.streaming import quality_counts
from lacuna.streaming.observations import committed_versions, observation_stream
from tests.compare import assert_rows

T0 = datetime(2021, 1, 31, 23)
SPECS = [VariableSpec("rate", codes=("HR",), acceptable_lo=40.0, acceptable_hi=120.0), VariableSpec("all", codes=("hr ", "K"), acceptable_hi=200.0)]


def row(obs_id: int, code: str, value, charted: float, recorded: float, source: str = "a") -> tuple:
    return (obs_id, 1, 1, code, value, "u", T0 + timedelta(hours=charted), T0 + timedelta(hours=recorded), source)


BATCHES = [
    [row(1, "HR", 60.0, 0, 0), row(1, "HR", 60.0, 0, 0), row(2, " hr", 30.0, 0, 25), row(3, "K", None, 2, 2)],
    [row(1, "HR", 60.0, 0, 0), row(1, "HR", float("nan"), 0, 600), row(4, "K", 300.0, 2, 2), row(5, "X", 9e9, 2, 2, "b")],
    [row(2, "HR", 130.0, 0, 24), row(3, "K", 4.0, 2, 3)],  # sent before what came first
]
WANT = [
    (T0.date(), "a", "HR", 4, 2, 1, 2, 2),
    (T0.date() + timedelta(days=1), "a", "K", 3, 2, 1, 1, 0),
    (T0.date() + timedelta(days=1), "b", "X", 1, 1, 0, 0, 0),
]


def test_counts_survive_late_rows_repeats_and_restarts(spark, scratch):
    def land(k: int) -> None:
        spark.createDataFrame(BATCHES[k], SCHEMAS["observations"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def run() -> None:
        quality_counts.count_stream(observation_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/checkpoint", SPECS).awaitTermination()

    land(0)
    run()
    land(1)
    land(2)
    run()
    assert_rows(quality_counts.read_counts(spark, f"{scratch}/store"), WANT)
    run()  # nothing new
    assert_rows(quality_counts.read_counts(spark, f"{scratch}/store"), WANT)


def test_a_batch_run_again_counts_once(spark, scratch):
    for k in (0, 1, 1, 2, 2):
        quality_counts.count_batch(spark.createDataFrame(BATCHES[k], SCHEMAS["observations"]), k, f"{scratch}/store", SPECS)
    assert_rows(quality_counts.read_counts(spark, f"{scratch}/store"), WANT)


def test_files_that_wait_are_counted_in_one_batch(spark, scratch):
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMAS["observations"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    quality_counts.count_stream(observation_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/checkpoint", SPECS).awaitTermination()
    assert committed_versions(spark, f"{scratch}/store/counts") == [0]
    assert_rows(quality_counts.read_counts(spark, f"{scratch}/store"), WANT)
