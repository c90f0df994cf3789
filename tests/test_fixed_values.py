"""Exact quantiles by selection, histogram bounds, dates, and scoring of all visits."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.functions import stats
from lacuna.operators.measures import parse_reading_date
from lacuna.operators.scaling import histogram
from lacuna.plans import models


def test_selected_quantiles_equal_exact_percentiles(spark, monkeypatch):
    monkeypatch.setattr(stats, "LEAF_DISTINCT", 20)
    rng = np.random.default_rng(4)
    rows = [tuple(float(x) for x in np.round(r, 1)) for r in rng.normal(0, 30, (4000, 3))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    found = stats.selected_quantiles(df, ["a", "b", "c"], qs)
    for i, c in enumerate("abc"):
        assert found[c] == pytest.approx(np.quantile([r[i] for r in rows], qs), abs=1e-9)


def test_histogram_counts_by_its_own_bounds(spark):
    values = [float(x) for x in np.round(np.random.default_rng(2).uniform(0.6, 0.9, 500), 3)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    for r in histogram(df, ["x"]).collect():
        assert r["count"] == sum(r["lo"] <= v < r["hi"] or r["bin"] == 9 and v == r["hi"] for v in values)


def test_text_after_a_time_is_no_date(spark):
    df = spark.createDataFrame([("2021-02-03T04:05:06",), ("2021-02-03T04:05:06 or so",)], "t string")
    assert [r[0] is None for r in df.select(parse_reading_date(F.col("t"))).collect()] == [False, True]


@pytest.mark.parametrize("job", [models.score_baseline, models.score_modulated])
def test_every_visit_is_scored(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scored = job(spark, root)
    assert scored.select("visit_id").distinct().count() == spark.read.parquet(f"{root}/visits.parquet").select("visit_id").distinct().count()
    assert scored.where("prediction BETWEEN 0 AND 1").count() == scored.count()
