"""Jobs whose exact rows are open: their sizes, shares and bounds."""

import math

import pytest
from pyspark.sql import functions as F

from lacuna.functions.columns import VISIT_FEATURES as FEATURES
from lacuna.operators.splits import floor_share, largest_remainder, round_share
from lacuna.plans import experiments, visits
from lacuna.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def _visits(spark, root):
    return read_table(spark, root, "visits")


def test_split_sizes(spark, root):
    v = _visits(spark, root)
    n = v.count()
    assert visits.holdout_split(spark, root).filter("is_test").count() == round_share(0.2, n)
    per = visits.shuffle_splits(spark, root).filter("is_train").groupBy("split").count().collect()
    assert sorted(r["split"] for r in per) == [0, 1, 2, 3, 4] and {r["count"] for r in per} == {floor_share(0.8, n)}
    labelled = v.filter("dementia IS NOT NULL")
    counts = {r[0]: r[1] for r in labelled.groupBy("dementia").count().collect()}
    quotas = largest_remainder(counts, 0.8)
    st = visits.stratified_splits(spark, root).join(labelled.select("visit_id", "dementia"), "visit_id")
    got = {(r["split"], r["dementia"]): r["count"] for r in st.filter("is_train").groupBy("split", "dementia").count().collect()}
    assert all(got[(s, c)] == q for s in range(5) for c, q in quotas.items())
    sub = visits.sample_subset(spark, root)
    sub_counts = {r[0]: r[1] for r in sub.groupBy("dementia").count().collect()}
    assert sub_counts == largest_remainder(counts, 0.1)
    ent = visits.entity_splits(spark, root)
    m = v.select("patient_id").distinct().count()
    assert ent.filter("is_train").select("patient_id").distinct().count() == floor_share(0.8, m)
    assert ent.groupBy("patient_id").agg(F.countDistinct("is_train").alias("k")).filter("k > 1").count() == 0


def test_random_removal_share(spark, root):
    cells = visits.removed_cells(spark, root)
    r = cells.agg(F.avg(F.col("removed").cast("double")).alias("share"), F.count(F.lit(1)).alias("n")).first()
    assert abs(r["share"] - 0.2) < 0.01
    assert cells.filter("removed AND degraded <> 0.0").count() == 0
    assert cells.filter("NOT removed AND NOT (degraded <=> original)").count() == 0
    sweep = {r["level"]: r for r in visits.random_damage_sweep(spark, root).collect()}
    n = _visits(spark, root).count()
    for p, r in sweep.items():
        assert r["cells"] == 7 * n and abs(r["drawn"] / r["cells"] - p) < 0.01
    assert sweep[0.0]["drawn"] == 0
    any_present = _visits(spark, root).filter(F.greatest(*[~(F.col(f).isNull() | F.isnan(f)) for f in FEATURES])).count()
    assert sweep[0.0]["kept_visits"] == any_present
    assert visits.mask_random(spark, root).count() == sweep[0.2]["kept_visits"]


def test_noise_and_resampling(spark, root):
    noise = visits.add_noise(spark, root)
    r = noise.agg(F.min("signal"), F.max("signal"), F.avg("signal")).first()
    assert r[0] >= 0.0 and r[1] == 1.0
    for f, row in {x["variable"]: x for x in noise.groupBy("variable").agg(
        F.avg(F.col("noisy") - F.col("value")).alias("d"), F.stddev_samp("value").alias("s"), F.count(F.lit(1)).alias("n")
    ).collect()}.items():
        assert abs(row["d"]) <= 4 * row["s"] / math.sqrt(row["n"])
    res = visits.resample_unreliable(spark, root).filter("resampled")
    r = res.agg(F.avg("value"), F.var_samp("value"), F.count(F.lit(1))).first()
    assert abs(r[0]) <= 4 / math.sqrt(r[2]) and abs(r[1] - 1) < 0.1


def test_approximate_thresholds(spark, root):
    approx = {r["variable"]: r for r in visits.censor_quantile_approx(spark, root).collect()}
    exact = {r["variable"]: r for r in visits.quantile_damage_sweep(spark, root).filter("quantile = 0.8").collect()}
    assert set(approx) == set(FEATURES) and set(exact) == set(FEATURES)
    v = _visits(spark, root)
    for f, r in approx.items():
        vals = v.select(F.col(f)).filter(~(F.col(f).isNull() | F.isnan(f)))
        n = vals.count()
        below = vals.filter(F.col(f) < r["threshold"]).count()
        at = vals.filter(F.col(f) == r["threshold"]).count()
        assert below - 0.001 * n <= 0.75 * n <= below + at + 0.001 * n + 1
        assert r["removed"] == vals.filter(F.col(f) > r["threshold"]).count()


def test_build_visit_dataset(spark, root):
    out = experiments.build_visit_dataset(spark, root)
    assert out.columns == ["visit_id", *FEATURES, "dementia", "train_split_0"]
    assert out.filter("mmse > 30").count() == 0
    n = out.count()
    assert out.filter("train_split_0").count() == floor_share(0.8, n)
