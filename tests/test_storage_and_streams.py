"""Bundles, the prediction log and the streaming jobs survive restarts."""

import glob
import json
import shutil

import pytest
from pyspark.sql import functions as F

from lacuna.plans import experiments, storage

from lacuna.sources.bundle import load_dataset, save_dataset
from lacuna.sources.prediction_log import log_predictions, read_predictions
from lacuna.sources.tables import load_table, read_table
from lacuna.streaming import observations as streams


def test_bundle_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 2.5, True), (2, None, False)], "visit_id long, age double, train_split_0 boolean")
    meta = {"number_of_splits": 1, "mean_std_normalization": [{"age": [2.5, None]}]}
    for fmt in ("parquet", "csv"):
        save_dataset(df, f"{scratch}/{fmt}", meta, fmt=fmt)
        back, m = load_dataset(spark, f"{scratch}/{fmt}")
        assert m["number_of_splits"] == 1 and m["format"] == fmt
        assert sorted(map(tuple, back.orderBy("visit_id").collect())) == sorted(map(tuple, df.orderBy("visit_id").collect()))


def test_prediction_log_rewrites_a_slice_without_doubling(spark, scratch):
    preds = spark.createDataFrame([(1, 0.2, 0.0), (2, 0.9, 1.0)], "visit_id long, prediction double, target double")
    log_predictions(preds, scratch, "r", "m", 0, 0)
    log_predictions(preds, scratch, "r", "m", 0, 1)
    log_predictions(preds, scratch, "r", "m", 0, 1)
    assert read_predictions(spark, scratch).count() == 4
    assert read_predictions(spark, scratch, "m", 0, 1).count() == 2


def _arrive(spark, data_dir, folder, parts):
    """Split the observation table into files that land in ``folder``."""
    src = read_table(spark, f"{data_dir}/sf0.001", "observations")
    chunks = src.withColumn("part", F.pmod(F.xxhash64("obs_id", "recorded_ts"), F.lit(parts)))
    staged = folder + "-staged"
    chunks.write.partitionBy("part").parquet(staged)
    return [sorted(glob.glob(f"{staged}/part={k}/*.parquet")) for k in range(parts)]


def test_minute_series_stream_restarts_exactly_once(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    files = _arrive(spark, data_dir, landing, 2)
    import os

    os.makedirs(landing)
    adm = read_table(spark, f"{data_dir}/sf0.001", "admissions")
    sink, ckpt = f"{scratch}/series", f"{scratch}/ckpt"
    for i, f in enumerate(files[0]):
        shutil.copy(f, f"{landing}/a{i}.parquet")
    streams.minute_series_stream(streams.observation_stream(spark, landing), adm, sink, ckpt).awaitTermination()
    for i, f in enumerate(files[1]):
        shutil.copy(f, f"{landing}/b{i}.parquet")
    streams.minute_series_stream(streams.observation_stream(spark, landing), adm, sink, ckpt).awaitTermination()
    streams.minute_series_stream(streams.observation_stream(spark, landing), adm, sink, ckpt).awaitTermination()
    from lacuna.operators.series import index_by_minute

    want = index_by_minute(read_table(spark, f"{data_dir}/sf0.001", "observations"), adm)
    got = spark.read.parquet(sink)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_waiting_files_join_the_admissions_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    read_table(spark, root, "observations").repartition(4).write.parquet(f"{scratch}/in")
    stream = streams.observation_stream(spark, f"{scratch}/in")
    query = streams.minute_series_stream(stream, read_table(spark, root, "admissions"), f"{scratch}/series", f"{scratch}/ckpt")
    query.awaitTermination()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]


def test_minute_series_shuffles_the_admissions(spark, data_dir):
    # A broadcast would take all of them through the Spark driver.
    observations, admissions = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("observations", "admissions"))
    plan = streams.minute_series(observations, admissions)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_load_table_reads_by_extension_with_nan_as_null(spark, scratch):
    # Made-up rows: a NaN cell, a null cell and a key written as text in JSON.
    df = spark.createDataFrame(
        [(1, float("nan"), "a"), (2, None, None), (3, 4.5, "c")], "visit_id long, age double, site string"
    )
    df.write.parquet(f"{scratch}/t.parquet")
    df.write.option("header", True).csv(f"{scratch}/t.csv")
    # JSON lines as Python writes them: NaN as a bare token, fields in key-first order.
    with open(f"{scratch}/t.json", "w") as fh:
        for r in df.collect():
            fh.write(json.dumps({"visit_id": r["visit_id"], "age": r["age"], "site": r["site"]}) + "\n")
    for name in ("t.parquet", "t.csv", "t.json"):
        back = load_table(spark, f"{scratch}/{name}")
        assert back.columns[0] == "visit_id"
        got = {r["visit_id"]: r["age"] for r in back.collect()}
        assert got[1] is None and got[2] is None and got[3] == 4.5, name
    with pytest.raises(ValueError):
        load_table(spark, f"{scratch}/t.xlsx")


def test_prediction_log_job_round_trips_and_prunes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    back = storage.log_predictions(spark, root)
    preds = read_table(spark, root, "predictions")
    assert back.count() == preds.dropDuplicates(["model", "split", "epoch", "visit_id"]).count()
    model = preds.select("model").first()[0]
    path = back.inputFiles()[0].split("/model=")[0]
    one = read_predictions(spark, path, model, 0, 0)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(model" in plan
    assert one.count() == preds.filter((F.col("model") == model) & (F.col("split") == 0) & (F.col("epoch") == 0)).dropDuplicates(
        ["visit_id"]
    ).count()


def test_select_split_reads_the_training_side_of_the_bundle(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    side = storage.select_split(spark, root).cache()
    full = experiments.build_visit_dataset(spark, root)
    expected = full.filter("train_split_0").drop("train_split_0")
    assert side.drop("side_rows").exceptAll(expected).count() == 0
    assert expected.exceptAll(side.drop("side_rows")).count() == 0
    assert {r[0] for r in side.select("side_rows").distinct().collect()} == {expected.count()}
    side.unpersist()


def test_upsert_batch_rewrites_only_touched_buckets(spark, scratch):
    # Made-up observations: two arrivals, the second a late correction of one obs_id.
    cols = "obs_id long, patient_id long, stay_id long, code string, value double, unit string, charted_ts timestamp, recorded_ts timestamp, source string"
    first = [(i, 1, 1, " hr ", float(i), "bpm", None, None, "m") for i in range(40)]
    import datetime as dt

    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 5)
    first = [r[:6] + (t0, t0, r[8]) for r in first]
    late = [(7, 1, 1, "hr", float("nan"), "bpm", t0, t1, "m")]
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/t", f"{scratch}/c"
    import os

    os.makedirs(landing)

    def deliver(rows, name):
        spark.createDataFrame(rows, cols).coalesce(1).write.parquet(f"{scratch}/stage-{name}")
        for i, f in enumerate(sorted(glob.glob(f"{scratch}/stage-{name}/*.parquet"))):
            shutil.copy(f, f"{landing}/{name}-{i}.parquet")

    deliver(first, "a")
    streams.upsert_stream(streams.observation_stream(spark, landing), target, ckpt, buckets=8).awaitTermination()
    deliver(late, "b")
    streams.upsert_stream(streams.observation_stream(spark, landing), target, ckpt, buckets=8).awaitTermination()
    versions = streams.committed_versions(spark, target)
    assert len(versions) == 2
    last = glob.glob(f"{target}/version={versions[-1]}/bucket=*")
    assert len(last) == 1
    got = {r["obs_id"]: r for r in streams.read_current(spark, target).collect()}
    assert len(got) == 40 and got[7]["value"] is None and got[7]["recorded_ts"] == t1
    assert got[3]["code"] == "HR" and got[3]["value"] == 3.0
