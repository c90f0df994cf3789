"""Experiments whose output is open: structure, bounds and consistency."""

import os

import pytest
from pyspark.sql import functions as F

from lacuna.plans import experiments, models
from lacuna.session import materialize, shared_dir


def test_training_run_writes_logs_checkpoints_and_summaries(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = experiments.train_modulated_and_validate(spark, root, max_epochs=6, patience=1)
    split = models.labelled_split(spark, root)
    valid = split.filter(~F.col("is_train")).select("visit_id")
    assert out.count() == valid.count() and out.join(valid, "visit_id", "left_anti").count() == 0
    runs = spark.read.parquet(f"{shared_dir(spark)}/runs/*/epoch_summary")
    assert runs.filter("model = 'modulated'").count() >= 1


class Trained(Exception):
    """Ends a job where its training begins."""


def _files_read_by_training(monkeypatch, place, name, job, *args) -> list[str]:
    def fit(train, *rest, **options):
        raise Trained(train.inputFiles())

    monkeypatch.setattr(place, name, fit)
    with pytest.raises(Trained) as begun:
        job(*args)
    return begun.value.args[0]


@pytest.mark.parametrize("job", [experiments.train_modulated_and_validate, models.fit_modulated, models.score_modulated])
def test_training_reads_stored_rows(spark, data_dir, monkeypatch, job):
    # Read from the tables, they would be joined and scaled again for each pass.
    assert _files_read_by_training(monkeypatch, experiments.modulated, "fit_network", job, spark, f"{data_dir}/sf0.001") == []


def test_visits_are_noised_once(spark, data_dir, monkeypatch):
    job = experiments.noise_robustness_evaluation
    assert _files_read_by_training(monkeypatch, experiments, "_fit_both", job, spark, f"{data_dir}/sf0.001") == []


def test_stay_dataset_has_one_row_per_stay(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = experiments.build_stay_dataset(spark, root)
    stays = spark.read.parquet(f"{root}/admissions.parquet")
    assert out.count() == stays.count() and out.select("stay_id").distinct().count() == stays.count()
    assert {"heart_rate", "heart_rate__missing", "saline_total"} <= set(out.columns)


def test_stays_are_assembled_once(spark, data_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(experiments, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    fitted = []
    fill = experiments.missing.impute_by_spec
    monkeypatch.setattr(experiments.missing, "impute_by_spec", lambda df, *rest: fitted.append(df) or fill(df, *rest))
    experiments.build_stay_dataset(spark, f"{data_dir}/sf0.001")
    assert len(stored) == 1 and fitted == stored


def test_the_best_saved_epoch_scores_unseen_patients(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    found = experiments.select_and_test_modulated(spark, root, max_epochs=12, path=scratch).toPandas()
    epochs = spark.read.parquet(f"{scratch}/epochs").toPandas().sort_values("epoch")
    assert list(epochs.epoch) == list(range(len(epochs))) and set(found.epoch) == {int(epochs.epoch[epochs.auroc.idxmax()])}
    assert len(os.listdir(f"{scratch}/networks")) == len(epochs)
    visits = spark.read.parquet(f"{root}/visits.parquet").where("dementia IS NOT NULL").select("visit_id", "patient_id", "dementia").toPandas()
    assert found.patient_id.nunique() == round(0.2 * visits.patient_id.nunique())
    own = visits[visits.patient_id.isin(found.patient_id)]
    assert sorted(own.visit_id) == sorted(found.visit_id) and found.prediction.between(0, 1).all()
    ranks, ill = found.prediction.rank(), found.dementia == 1
    assert (ranks[ill].sum() - ill.sum() * (ill.sum() + 1) / 2) / (ill.sum() * (~ill).sum()) >= 0.70


def test_equal_epochs_go_to_the_earliest(spark):
    epochs = spark.createDataFrame([(0, 0.5), (1, None), (3, 0.8), (2, 0.8)], "epoch int, auroc double")
    assert experiments.best_epoch(epochs) == 2
