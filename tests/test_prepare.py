"""The preparation pipeline and the readers of user tables."""

import math

from pyspark.sql import functions as F

from lacuna.operators.prepare import degrade_validation, preprocess, select_split
from lacuna.operators.spec import VariableSpec
from lacuna.sources.tables import ingest_labelled_csv
from tests.compare import assert_rows


def _rows(spark):
    # Made-up rows: x has a gap, c a null category.
    return spark.createDataFrame(
        [(1, 1.0, "a", 0, True), (2, 3.0, "b", 1, True), (3, 5.0, None, 1, True), (4, None, "a", 0, True), (5, 7.0, "b", 0, False)],
        "id long, x double, c string, y int, t boolean",
    )


def test_flag_strategy_scales_the_zero_fill(spark):
    out = preprocess(_rows(spark), "id", ["x"], ["c"], "y", "t", strategy="flag")
    assert out.columns == ["id", "x", "x__missing", "c_a", "c_a__missing", "c_b", "c_b__missing", "y", "is_train"]
    got = {r["id"]: r for r in out.collect()}
    # Training values 1, 3, 5: mean 3, sample std 2; the gap becomes (0 - 3) / 2.
    assert [got[i]["x"] for i in (1, 2, 3, 4, 5)] == [-1.0, 0.0, 1.0, -1.5, 2.0]
    assert got[4]["x__missing"] and got[3]["c_a__missing"] and got[3]["c_a"] == 0


def test_other_strategies(spark):
    spec = {"x": VariableSpec("x", impute_mode="median")}
    d = {r["id"]: r["x"] for r in preprocess(_rows(spark), "id", ["x"], ["c"], "y", "t", strategy="default", spec=spec).collect()}
    assert d[4] == 0.5  # median of 1, 3, 5, 7 is 4; scaled (4 - 3) / 2
    m = preprocess(_rows(spark), "id", ["x"], ["c"], "y", "t", strategy="mean")
    assert "c_nan" in m.columns and "x__missing" not in m.columns
    assert math.isclose({r["id"]: r["x"] for r in m.collect()}[4], 0.5)
    keep = preprocess(_rows(spark), "id", ["x"], ["c"], "y", "t", strategy="none")
    assert {r["id"]: r["x"] for r in keep.collect()}[4] is None and "c_nan" not in keep.columns
    scaled = preprocess(_rows(spark), "id", ["x"], [], "y", "t", strategy="flag", fill_space="scaled")
    assert {r["id"]: r["x"] for r in scaled.collect()}[4] == 0.0


def test_select_split(spark):
    rows, n = select_split(_rows(spark), "validation", "t")
    assert n == 1 and rows.first()["id"] == 5
    _, m = select_split(_rows(spark), "training", "t", entity="y")
    assert m == 2


def test_labelled_csv_round_trip(spark, data_dir, scratch):
    v = spark.read.parquet(f"{data_dir}/sf0.001/visits.parquet").select("visit_id", "age", "mmse", "nwbv", "dementia")
    v.write.option("header", True).csv(f"{scratch}/v.csv")
    back, cat = ingest_labelled_csv(spark, f"{scratch}/v.csv")
    assert cat["key"] == "visit_id" and cat["output"] == "dementia" and list(cat["variables"]) == ["age", "mmse", "nwbv"]
    clean = v.withColumn("nwbv", F.when(~F.isnan("nwbv"), F.col("nwbv")))
    assert_rows(back.select(*v.columns), [tuple(r) for r in clean.collect()])


def test_validation_damage_keeps_training_rows_and_old_masks(spark):
    prepared = preprocess(_rows(spark), "id", ["x"], [], "y", "t", strategy="flag")
    out = degrade_validation(prepared, "id", ["x"], n_features=1)
    got = {r["id"]: r for r in out.collect()}
    assert got[5]["x"] == 0.0 and got[5]["x__missing"]
    assert got[1]["x"] == -1.0 and not got[1]["x__missing"] and got[4]["x__missing"]
    kept = degrade_validation(prepared, "id", ["x"], random_p=0.0)
    assert kept.count() == 5
