"""Small tables made up for the tests, one per documented boundary."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from lacuna.functions import ranking
from lacuna.functions.keyed import uniform
from lacuna.operators import assemble, bootstrap, clean, comparison, gaps, measures, metrics, series, splits
from tests.compare import assert_rows


def _scores(spark):
    # Made-up scores and labels with ties.
    rows = [(0, 0.9, 1.0), (1, 0.8, 1.0), (2, 0.8, 0.0), (3, 0.6, 0.0), (4, 0.4, 1.0), (5, 0.4, 0.0), (6, 0.1, 0.0)]
    return spark.createDataFrame(rows, "visit_id long, prediction double, target double").withColumn("g", F.lit(1))


def test_per_group_window_equals_bucketed_running_counts(spark):
    # Made-up scores in three groups: ties, one class only, and spread values.
    rows = [(g, float(i % 7) / 7 if g != 2 else i / 50.0, float((i * g) % 3 == 0)) for g in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, prediction double, target double")
    counts = metrics.score_counts(df, ["g"])
    a = metrics.ranking_metrics(counts, ["g"], cut=False)
    b = metrics.ranking_metrics(counts, ["g"], cut=False, max_group_rows=40)
    assert_rows(b, [tuple(r) for r in a.collect()])


def test_few_rows_a_score_are_drawn_row_by_row():
    class NoCounts:
        """Draws rows, and fails when asked for a count per score."""

        integers = np.random.default_rng(1).integers

    weights = np.array([1.0, 0.0, 3.0, 2.0])
    deal = bootstrap._dealer(weights, many=1)
    drawn = np.array([deal(NoCounts, 6) for _ in range(4000)])
    assert (drawn.sum(axis=1) == 6).all() and (drawn[:, 1] == 0).all()
    assert np.allclose(drawn.mean(axis=0), weights, atol=0.1)
    assert deal(NoCounts, 0).tolist() == [0.0] * 4


def test_bootstrap_skips_resamples_of_one_class(spark):
    df = spark.createDataFrame([("a", 0.1, 0.0), ("a", 0.2, 1.0), ("b", 0.5, 1.0)], "g string, prediction double, target double")
    reps = bootstrap.bootstrap_metrics(df, ["g"], replicates=64).toPandas()
    assert set(reps.g) == {"a"} and 10 < len(reps) < 54 and (reps.auroc == 1).all() and (reps.auprc == 1).all()
    assert bootstrap.bootstrap_metrics(df.where("g = 'c'"), ["g"]).count() == 0


def test_curves(spark):
    roc = metrics.roc_curve(_scores(spark), ["g"])
    assert_rows(
        roc.select("threshold", "fpr", "tpr"),
        [(None, 0.0, 0.0), (0.9, 0, 1 / 3), (0.8, 0.25, 2 / 3), (0.6, 0.5, 2 / 3), (0.4, 0.75, 1.0), (0.1, 1.0, 1.0)],
    )
    pr = metrics.pr_curve(_scores(spark), ["g"])
    assert_rows(pr.select("threshold", "precision", "recall"), [(None, 1.0, 0.0), (0.9, 1.0, 1 / 3), (0.8, 2 / 3, 2 / 3), (0.6, 0.5, 2 / 3), (0.4, 0.5, 1.0)])


def test_minutes_truncate_toward_zero(spark):
    # Made-up charting times around an admission.
    adm = spark.createDataFrame([(1, "2020-01-01 00:00:00")], "stay_id long, admit_ts string").withColumn("admit_ts", F.to_timestamp("admit_ts"))
    obs = spark.createDataFrame(
        [(10, 1, "HR", 70.0, "2019-12-31 23:59:01"), (11, 1, "HR", 71.0, "2019-12-31 23:58:59"), (12, 1, "HR", 72.0, "2020-01-01 00:01:59"),
         (13, None, "HR", 73.0, "2020-01-01 00:05:00"), (14, 1, "HR", float("nan"), "2020-01-01 00:05:00"), (15, 2, "HR", 1.0, "2020-01-01 00:05:00")],
        "obs_id long, stay_id long, code string, value double, charted_ts string",
    ).withColumn("charted_ts", F.to_timestamp("charted_ts"))
    assert_rows(series.index_by_minute(obs, adm).select("obs_id", "minute"), [(10, 0), (12, 1)])


def test_minute_grid_edges(spark):
    adm = spark.createDataFrame(
        [(1, "2020-01-01 00:00:00", "2020-01-01 00:03:30"), (2, "2020-01-01 00:00:00", "2020-01-01 00:00:30"),
         (3, "2020-01-01 00:00:00", None), (4, "2020-01-01 00:10:00", "2020-01-01 00:00:00")],
        "stay_id long, admit_ts string, discharge_ts string",
    ).select("stay_id", F.to_timestamp("admit_ts").alias("admit_ts"), F.to_timestamp("discharge_ts").alias("discharge_ts"))
    assert_rows(series.expand_minute_grid(adm, chunk=2), [(1, 0), (1, 1), (1, 2)])


def test_exact_split_sizes_and_rounding(spark):
    assert splits.round_share(0.5, 5) == 2 and splits.round_share(0.5, 7) == 4
    assert splits.largest_remainder({0: 206, 1: 167}, 0.8) == {0: 165, 1: 133}
    # Made-up tie: both classes have the same remainder, the lower class wins.
    assert splits.largest_remainder({0: 3, 1: 3}, 0.5) == {0: 2, 1: 1}
    df = spark.range(0, 103).select(F.col("id").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    h = splits.holdout_split(df, "k", 0.2)
    assert h.filter("is_test").count() == round(0.2 * 103)
    s = splits.shuffle_splits(df, "k", 0.8, 3)
    assert [r[1] for r in s.filter("is_train").groupBy("split").count().orderBy("split").collect()] == [82, 82, 82]
    st = splits.stratified_splits(df, "k", "y", 0.8, 2)
    counts = {(r["split"], r["y"]): r["count"] for r in st.filter("is_train").groupBy("split", "y").count().collect()}
    quotas = splits.largest_remainder({0: 68, 1: 35}, 0.8)
    assert all(counts[(s_, c)] == q for s_ in (0, 1) for c, q in quotas.items())


def test_splits_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"))
    a = {r["k"] for r in splits.holdout_split(df, "k", 0.3).filter("is_test").collect()}
    b = {r["k"] for r in splits.holdout_split(df.repartition(7), "k", 0.3).filter("is_test").collect()}
    assert a == b and len(a) == 150


def test_entity_split_keeps_entities_whole(spark):
    df = spark.range(0, 300).select(F.col("id").alias("visit_id"), (F.col("id") % 37).alias("patient_id"))
    out = splits.entity_splits(df, "patient_id", 0.8)
    sides = out.groupBy("patient_id").agg(F.countDistinct("is_train").alias("n"), F.max("is_train").alias("t"))
    assert sides.filter("n > 1").count() == 0
    assert sides.filter("t").count() == math.floor(0.8 * 37)


def test_distinct_report_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, None), (2, None, 1.0, None)], "id long, a double, b double, c double")
    assert_rows(clean.column_distinct_report(df, ["id"]), [("a", 2, True), ("b", 1, False), ("c", 1, False)])


def test_recode_pairs_apply_in_order(spark):
    assert clean.compose_pairs([("a", "b"), ("b", "c")]) == {"a": "c", "b": "c"}
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "z")], "id long, s string")
    assert_rows(clean.recode_values(df, ["s"], [("a", "b"), ("b", "c"), (None, "n")]), [(1, "c"), (2, "c"), (3, "n"), (4, "z")])


def test_dose_units(spark):
    # Made-up doses covering each conversion rule.
    doses = spark.createDataFrame(
        [(1, 1, 1, "Norepinephrine", 5.0, "mcg/kg/min", 0, 30), (2, 1, 1, "saline", 1.0, "lbs", 0, 10),
         (3, 1, 1, "albuterol", 3.0, "pack", 0, 10), (4, 1, 1, "heparin", 2.0, "mg", 0, 10),
         (5, 1, 1, "saline", 2.0, "spoon", 0, 10), (6, 1, 1, "saline", 4.0, None, 0, 10),
         (7, 1, 1, "albuterol", 2.0, "mcg", 0, 10), (8, 1, 1, "saline", 20.0, "10 ml/h", 0, 120)],
        "dose_id long, patient_id long, stay_id long, drug string, amount double, unit string, s int, e int",
    ).select("*", F.timestamp_seconds(F.col("s") * 60).alias("start_ts"), F.timestamp_seconds(F.col("e") * 60).alias("end_ts"))
    weights = spark.createDataFrame([(1, 80.0)], "patient_id long, weight_kg double")
    units = {"norepinephrine": "mg", "saline": "g", "albuterol": "puffs", "heparin": "u"}
    out = measures.standardize_doses(doses, weights, units)
    got = {r["dose_id"]: r["amount_std"] for r in out.collect()}
    assert math.isclose(got[1], 12.0)
    assert math.isclose(got[2], 450.0)
    assert got[3] == 0.0
    assert got[4] is None
    assert got[5] == 2.0
    assert got[6] is None
    assert math.isclose(got[7], 0.002)
    periodic = {r["dose_id"]: r["periodic"] for r in out.collect()}
    assert periodic[1] == 1.0 and periodic[6] == 0.0


def test_free_text_readings(spark):
    # Made-up bedside text, including full-width digits.
    rows = [(1, 1, "170cm", "78.5 kg", "120/80"), (2, 1, "1.70m", "78.5KG", "120/"), (3, 1, " 170 cm ", "172 lbs", "120/80/75"),
            (4, 1, "n/a", "kg", "refused"), (5, 1, "１７０cm", None, None), (6, 1, "165 170cm", "70kg", " 118 / 79 ")]
    df = spark.createDataFrame(rows, "reading_id long, patient_id long, height_text string, weight_text string, pressure_text string")
    out = measures.standardize_measurements(df)
    assert_rows(
        out.select("reading_id", "height_cm", "weight_kg", "systolic", "diastolic"),
        [(1, 170.0, 78.5, 120.0, 80.0), (2, None, None, 120.0, None), (3, 170.0, None, 120.0, 75.0),
         (4, None, None, None, None), (5, None, None, None, None), (6, 170.0, 70.0, 118.0, 79.0)],
    )


def test_keyed_uniform_matches_its_definition(spark):
    u = spark.range(1).select(uniform(0, "split", 0, F.lit(42), mode="md5").alias("u")).first()["u"]
    assert math.isclose(u, 0.15782766952842042)
    xs = spark.range(0, 20000).select(uniform(3, "t", F.col("id")).alias("u"))
    r = xs.agg(F.avg("u"), F.min("u"), F.max("u")).first()
    assert abs(r[0] - 0.5) < 0.01 and r[1] >= 0.0 and r[2] < 1.0


def test_distributed_selection_equals_exact_percentile(spark, monkeypatch):
    from lacuna.functions import stats
    from lacuna.functions.columns import clean as nan_to_null

    # Made-up values: many distinct, a large tie, a long tail, a null and a NaN.
    rng = np.random.default_rng(0)
    vals = np.concatenate([rng.normal(size=4000), np.full(600, 2.5), rng.exponential(size=1000) * 1e6])
    rows = [(float(v), float(round(v, 1))) for v in vals] + [(None, None), (float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    monkeypatch.setattr(stats, "LEAF_DISTINCT", 50)
    monkeypatch.setattr(stats, "SELECTION_BUCKETS", 16)
    qs = [0.0, 0.1, 0.5, 0.75, 0.999, 1.0]
    got = stats.selected_quantiles(df, ["a", "b"], qs)
    ref = df.agg(*[F.percentile(nan_to_null(F.col(c)), qs).alias(c) for c in ["a", "b"]]).first()
    for c in ["a", "b"]:
        assert np.allclose(got[c], ref[c], rtol=1e-12, atol=0)
    monkeypatch.setattr(stats, "MAX_MAP_DISTINCT", 10)
    routed = stats.quantiles(df, ["a"], [0.5])
    assert math.isclose(routed["a"][0], ref["a"][2])


def test_rows_at_ranks_equal_sorted_rows(spark, monkeypatch):
    # Made-up draws: two groups, one of them null, and repeated rows.
    rng = np.random.default_rng(3)
    rows = [(g, float(u), i // 2) for g in ("a", None) for i, u in enumerate(np.repeat(rng.random(300), 2))]
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 40)
    df = spark.createDataFrame(rows, "g string, u double, k long")
    for rank in (0, 1, 250, 599):
        found = ranking.rows_at_ranks(df, ["g"], "u", ["k"], {("a",): rank, (None,): 599 - rank}, len(rows))
        by_group = {g: sorted(r[1:] for r in rows if r[0] == g) for g in ("a", None)}
        assert_rows(found, [("a", *by_group["a"][rank]), (None, *by_group[None][599 - rank])])


def test_sequences_cross_pieces_in_order(spark):
    # Made-up indexed rows: minutes on both sides of piece edges, ties on
    # minute broken by obs_id then value, and a repeated row.
    rows = [
        (1, 5, "HR", 0, 70.0), (1, 4, "SBP", 2, 120.0), (1, 3, "HR", 2, 71.0), (1, 3, "HR", 2, 69.0),
        (1, 9, "RR", 3, 12.0), (1, 9, "RR", 3, 12.0), (1, 1, "HR", 7, 80.0), (1, 2, "LAC", 3, 1.5),
        (2, 7, "HR", 6, 60.0), (2, 6, "HR", 1, 61.0),
    ]
    df = spark.createDataFrame(rows, "stay_id long, obs_id long, code string, minute int, value double")
    out = {r["stay_id"]: r for r in series.assemble_sequences(df, piece_minutes=3).collect()}
    for stay in (1, 2):
        mine = sorted((m, o, v, c) for s, o, c, m, v in rows if s == stay)
        assert out[stay]["n_rows"] == len(mine)
        assert [(e["minute"], e["code"], e["value"]) for e in out[stay]["sequence"]] == [(m, c, v) for m, _, v, c in mine]


def test_pieces_of_a_stay_are_dealt_to_many_tasks_after_a_join(spark):
    # Made-up rows of three stays, joined by stay without a broadcast.
    rows = spark.range(4000).select(
        (F.col("id") % 3).alias("stay_id"), F.col("id").alias("obs_id"), F.lit("HR").alias("code"), F.col("id").cast("int").alias("minute"), F.lit(1.0).alias("value")
    )
    joined = rows.join(spark.createDataFrame([(0,), (1,), (2,)], "stay_id long").hint("merge"), "stay_id")
    pieces = series.sequence_pieces(joined, piece_minutes=10)
    # Spark merges small partitions, so look at the plan, not at the tasks of this small table.
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(stay_id#\d+L?, piece#\d+L?", plan)
    assert pieces.agg(F.sum("n_rows"), F.count("*")).first()[:] == (4000, 1200)


def test_hours_of_a_stay_are_dealt_to_many_tasks_after_a_join(spark):
    # Made-up rows of three stays, joined by stay without a broadcast.
    rows = spark.range(3600).select((F.col("id") % 3).alias("stay_id"), F.col("id").cast("int").alias("minute"), F.lit("hr").alias("variable"), F.lit(1.0).alias("value"))
    joined = rows.join(spark.createDataFrame([(0,), (1,), (2,)], "stay_id long").hint("merge"), "stay_id")
    hourly = series.hourly_means(joined, ["hr"])
    plan = hourly._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(stay_id#\d+L?, hour#\d+", plan)
    assert hourly.agg(F.sum("hr"), F.count("*")).first()[:] == (180.0, 180)


def test_keys_without_source_rows_stay_once_each(spark):
    # Made-up keys: matched, unmatched, repeated and null.
    keys = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "stay_id long")
    source = spark.createDataFrame([(1, 10, "lac", 1.5), (1, 11, " LAC ", float("nan")), (3, 12, "HR", 70.0), (None, 13, "LAC", 2.0)], "stay_id long, obs_id long, code string, value double")
    out = assemble.assemble_variables(keys, source, "stay_id", ["LAC"])
    assert out.columns == ["stay_id", "obs_id", "value"]
    assert_rows(out, [(1, 10, 1.5), (1, 11, None), (2, None, None), (2, None, None), (3, None, None), (None, None, None)])


def _predicted(spark, rows):
    return spark.createDataFrame(rows, "model string, split int, visit_id long, prediction double, target double")


def test_models_are_compared_on_common_rows(spark):
    # Made-up scores. The models differ in row 2, row 5 has one prediction only, and row 6 two targets.
    a = [("a", 0, i, s, t) for i, s, t in [(1, 0.9, 1.0), (2, 0.3, 1.0), (3, 0.5, 0.0), (4, 0.1, 0.0), (5, 0.2, 1.0), (6, 0.2, 1.0)]]
    b = [("B", 0, i, s, t) for i, s, t in [(1, 0.8, 1.0), (2, 0.7, 1.0), (3, 0.5, 0.0), (4, 0.1, 0.0), (6, 0.2, 0.0)]]
    r = comparison.compare_models(_predicted(spark, a + b), ["split"], "visit_id").collect()
    # Shares of a: 1, 0.5 and 0.5, 1; all shares of B are 1.
    error = math.sqrt(0.125 / 2 + 0.125 / 2)
    assert len(r) == 1 and r[0]["model_a"] == "B" and r[0]["n_rows"] == 4
    assert np.allclose(r[0][4:], (1.0, 0.75, 0.25, error, math.erfc(0.25 / error / math.sqrt(2))))


def test_no_test_without_both_classes_or_difference(spark):
    one = _predicted(spark, [(m, 0, i, 0.1 * i, 1.0) for m in "ab" for i in range(3)])
    r = comparison.compare_models(one, ["split"], "visit_id").first()
    assert r["n_rows"] == 3 and r[4:] == (None,) * 5
    alike = _predicted(spark, [(m, 0, i, 0.1 * i, float(i % 2)) for m in "ab" for i in range(6)])
    r = comparison.compare_models(alike, ["split"], "visit_id").first()
    assert r["difference"] == r["std_error"] == 0 and r["p_value"] is None
    assert comparison.compare_models(one.where("model = 'a'"), ["split"], "visit_id").count() == 0
    assert comparison.compare_models(one.where("split > 0"), ["split"], "visit_id").count() == 0


def test_gaps_against_other_columns(spark):
    rows = [(None, 0.712, 1), (None, 0.712, None), (2.0, 0.712, 0), (3.0, float("nan"), 1), (4.0, 0.712, 1), (float("nan"), None, 0)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    found = {(r["feature"], r["other"]): tuple(r[2:]) for r in gaps.explain_gaps(df, ["a", "b"], ["y"]).collect()}
    # Equal values have no spread, so there is no difference to scale.
    assert found["a", "b"] == (1, 2, 2, 0.712, 0.712, None)
    assert found["b", "a"] == (1, 1, 2, 3.0, 3.0, None)
    expected = (0.5 - 2 / 3) / math.sqrt((0.5 + 1 / 3) / 2)
    assert found["a", "y"][:3] == (1, 2, 3) and math.isclose(found["a", "y"][5], expected)
    empty = gaps.explain_gaps(df.where("y > 5"), ["a", "b"], ["y"]).collect()
    assert len(empty) == 4 and all(r[2:] == (0, 0, 0, None, None, None) for r in empty)
