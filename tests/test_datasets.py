"""Datasets of visits: patients set apart, text bundles, and gaps filled from other features."""

import json
import os
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from lacuna.operators.regress import fit_joint_moments, impute_from_others
from lacuna.operators.series import hourly_levels_and_amounts
from lacuna.operators.splits import largest_remainder, round_share
from lacuna.plans import datasets
from lacuna.sources.exchange import model_ready, read_exchange, write_exchange
from tests.compare import assert_rows, assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patients_stay_whole_and_classes_are_shared(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    found = datasets.build_holdout_dataset(spark, root, f"{scratch}/bundle").toPandas()
    visits = spark.read.parquet(f"{root}/visits.parquet").where("dementia IS NOT NULL").select("visit_id", "patient_id", "visit_ts", "dementia").toPandas()
    assert sorted(found.visit_id) == sorted(visits.visit_id)
    splits = ["train_split_0", "train_split_1", "train_split_2"]
    by_patient = found.groupby("patient_id")[["is_test", *splits]].agg(lambda x: x.astype(str).nunique())
    assert (by_patient == 1).all().all()
    classes = visits.sort_values(["visit_ts", "visit_id"]).groupby("patient_id").dementia.first()
    sides = found.drop_duplicates("patient_id").set_index("patient_id")
    assert sides.is_test.sum() == round_share(0.2, len(classes))
    others = sides[~sides.is_test]
    quotas = largest_remainder(classes[others.index].value_counts().to_dict(), 0.8)
    for s in splits:
        assert sides[sides.is_test][s].isna().all()
        trained = others.index[others[s].astype(bool)]
        assert classes[trained].value_counts().to_dict() == quotas
    assert not others[splits[0]].equals(others[splits[1]])

    saved = spark.read.parquet(f"{scratch}/bundle/data").select("visit_id", "age", *splits).toPandas()
    metadata = json.loads(spark.read.text(f"{scratch}/bundle/metadata").first()[0])
    assert metadata["number_of_splits"] == 3 and spark.read.parquet(f"{scratch}/bundle/test").count() == found.is_test.sum()
    for s, scaling in zip(splits, metadata["mean_std_normalization"]):
        ages = saved.age[saved[s].astype(bool)]
        assert scaling["age"] == pytest.approx([ages.mean(), ages.std()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_bundle_equals_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(datasets.exchange_bundle(spark, root), duck(root), datasets.EXCHANGE_BUNDLE_SQL)


def test_text_changes_no_value(spark, scratch):
    rng = random.Random(1)
    values = [0.1, 1 / 3, -0.0, 1e-310, 1.7976931348623157e308, 5e-324, 123456789.12345679, None, float("nan")]
    values += [rng.random() * 10 ** rng.randint(-300, 300) for _ in range(300)]
    made = [(i, v, 1.0, i % 2, i % 3 > 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(made, "id long, a double, same double, out int, train_split_0 boolean")
    write_exchange(df, f"{scratch}/b", "id", ["a", "same"], "out")
    rows, metadata = read_exchange(spark, f"{scratch}/b")
    read = {r["id"]: r for r in rows.collect()}
    assert all(repr(read[i]["a"]) == repr(None if v != v else v) for i, v, *_ in made) and rows.columns == df.columns
    assert all((read[i]["out"], read[i]["train_split_0"]) == (o, t) for i, _, _, o, t in made)
    # The metadata is one plain file; a column without spread has no standardised value.
    assert json.load(open(os.path.join(scratch, "b", "metadata.json"))) == metadata
    assert model_ready(rows, metadata).where("same IS NOT NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_follow_the_other_features(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    before = {r["visit_id"]: r for r in spark.read.parquet(f"{root}/visits.parquet").collect()}
    after = datasets.impute_from_features(spark, root, f"{scratch}/filled").collect()
    names = datasets.FEATURES

    def there(v) -> bool:
        return v is not None and v == v

    assert len(after) == spark.read.parquet(f"{root}/visits.parquet").count()
    assert all(there(r[f]) and abs(r[f]) != float("inf") for r in after for f in names)
    if folder == "odd":
        return
    assert all(r[f] == before[r["visit_id"]][f] for r in after for f in names if there(before[r["visit_id"]][f]))
    filled = spark.read.json(f"{scratch}/filled").first()
    assert all(filled[f] == sum(not there(v[f]) for v in before.values()) for f in names)
    product = median(v["etiv"] * v["asf"] for v in before.values() if there(v["etiv"]) and there(v["asf"]))
    one = [r["etiv"] * r["asf"] for r in after if there(before[r["visit_id"]]["etiv"]) != there(before[r["visit_id"]]["asf"])]
    assert sum(abs(p / product - 1) <= 0.05 for p in one) >= 0.8 * len(one) > 0


def test_estimates_of_exact_relations(spark):
    rows = [(float(i), 2.0 * i + 1, None if i % 5 == 0 else 3.0 * i) for i in range(1, 60)] + [(None, None, None), (7.0, None, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    moments = fit_joint_moments(df, ["a", "b", "c"])
    found = impute_from_others(df, moments).collect()
    assert all(r["c"] == pytest.approx(3 * r["a"], rel=0.03, abs=1) for r in found[:-2])
    assert found[-1]["b"] == pytest.approx(15, rel=0.1) and found[-2]["a"] == pytest.approx(df.agg(F.avg("a")).first()[0])
    empty = df.where("a > 1000")
    assert impute_from_others(empty, fit_joint_moments(empty, ["a", "b", "c"])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hours_of_stays(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    found = datasets.build_timeseries_dataset(spark, root, f"{scratch}/hours")
    assert_same(found.drop("train_split_0"), duck(root), datasets.TIMESERIES_ROWS_SQL)
    sides = found.select("patient_id", "train_split_0").distinct().toPandas()
    assert sides.patient_id.is_unique and sides.train_split_0.sum() == len(sides) * 4 // 5

    saved = spark.read.parquet(f"{scratch}/hours/data")
    assert saved.where("spo2__missing <> (spo2 IS NULL)").count() == 0
    metadata = json.loads(spark.read.text(f"{scratch}/hours/metadata").first()[0])
    assert metadata["number_of_splits"] == 1 and metadata["variables"]["spo2"]["codes"] == ["SPO2"]
    trained = saved.where("train_split_0").agg(F.avg("spo2"), F.stddev("spo2"), F.avg("heparin"), F.stddev("heparin")).first()
    scaling = metadata["mean_std_normalization"][0]
    assert [*scaling["spo2"], *scaling["heparin"]] == pytest.approx(list(trained))


def test_hours_between_and_after_events(spark):
    levels = spark.createDataFrame([(1, 2, 80.0), (3, 0, 60.0)], "stay_id long, hour int, pulse double")
    amounts = spark.createDataFrame([(1, "x", 4, 5.0), (1, "x", -1, 9.0), (2, "x", -3, 1.0), (3, "y", 7, 1.0)], "stay_id long, drug string, hour int, amount double")
    found = hourly_levels_and_amounts(levels, amounts, ["pulse"], ["x"])
    expected = [(1, 0, None, 0.0), (1, 1, None, 0.0), (1, 2, 80.0, 0.0), (1, 3, 80.0, 0.0), (1, 4, 80.0, 5.0), (3, 0, 60.0, 0.0)]
    assert_rows(found, expected)
    assert hourly_levels_and_amounts(levels.limit(0), amounts.limit(0), ["pulse"], ["x"]).count() == 0
