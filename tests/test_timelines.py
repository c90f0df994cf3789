"""Histories, hourly grids, doses by hour and patient profiles on small rows made up for these tests."""

from datetime import datetime, timedelta

import pytest

from lacuna.operators import history, measures, series
from tests.compare import assert_rows

T0 = datetime(2021, 3, 1, 10)


def at(hours: float) -> datetime:
    return T0 + timedelta(hours=hours)


def test_only_what_was_on_record_counts(spark):
    seen = [
        # obs_id, patient, code, value, charted, recorded
        (1, 7, " hr", 60.0, at(0), at(0)),
        (2, 7, "HR", 70.0, at(2), at(3)),
        (2, 7, "HR", 70.0, at(2), at(3)),  # an exact repeat
        (2, 7, "HR", 75.0, at(2), at(100)),  # corrected days later
        (3, 7, "HR", 80.0, at(4), at(5)),
        (3, 7, "HR", float("nan"), at(4), at(50)),  # taken back
        (4, 7, "PULSE", 90.0, at(6), at(90)),  # charted early, known late
        (5, 7, "HR", 999.0, at(6), at(6)),  # out of range
        (6, 8, "HR", 10.0, at(0), at(0)),  # someone else's
        (7, 7, "HR", 65.0, at(4), at(200)),
        (8, 7, "HR", 66.0, at(4), at(200)),  # charted with the one before
    ]
    observations = spark.createDataFrame(seen, "obs_id long, patient_id long, code string, value double, charted_ts timestamp, recorded_ts timestamp")
    visits = [(k, 7, at(h)) for k, h in enumerate([-1, 0, 2.5, 3, 5, 49.9, 50, 95, 100, 300])] + [(99, 9, at(5))]
    spec = spark.createDataFrame([("rate", ["hr", "PULSE", "Pulse"], 0.0, 300.0), ("none", ["X"], None, None)], "variable string, codes array<string>, non_null_lo double, non_null_hi double")
    found = history.visit_history(spark.createDataFrame(visits, "visit_id long, patient_id long, visit_ts timestamp"), observations, spec)
    want = [
        (0, None, None, 0), (1, 60.0, 0.0, 1), (2, 60.0, 2.5, 1), (3, 70.0, 1.0, 2), (4, 80.0, 1.0, 3), (5, 80.0, 45.9, 3),
        (6, 70.0, 48.0, 2), (7, 90.0, 89.0, 3), (8, 90.0, 94.0, 3), (9, 90.0, 294.0, 5), (99, None, None, 0),
    ]
    assert_rows(found.where("variable = 'rate'").select("visit_id", "value", "age_hours", "n_known"), want)
    assert_rows(found.where("variable = 'none'").select("visit_id", "value", "n_known"), [(k, None, 0) for k, *_ in want])


@pytest.mark.parametrize("piece", [3, 720])
def test_values_are_carried_over_pieces_of_a_stay(spark, piece):
    hourly = spark.createDataFrame([(1, 2, 5.0, None), (1, 3, 6.0, 1.0), (1, 11, None, 2.0), (2, 0, 1.0, None)], "stay_id long, hour int, a double, b double")
    want = [(1, 0, None, None, None, None), (1, 1, None, None, None, None), (1, 2, 5.0, 0, None, None)]
    want += [(1, h, 6.0, h - 3, 1.0, h - 3) for h in range(3, 11)] + [(1, 11, 6.0, 8, 2.0, 0), (2, 0, 1.0, 0, None, None)]
    assert_rows(series.hourly_grid(hourly, ("a", "b"), piece), want)


@pytest.mark.parametrize("at_once", [2, 1000])
def test_doses_by_hour_add_up(spark, at_once):
    doses = [
        (1, "a", 6.0, at(0.5), at(3.5)), (1, "a", 4.0, at(3), at(4)), (1, "a", 1.0, at(-0.5), None), (1, "b", 2.0, at(1), at(1)),
        (1, "b", 0.0, at(1), at(2)), (1, "b", -1.0, at(0), at(9)), (1, "b", None, at(0), at(9)), (1, "b", 5.0, at(4), at(3)), (5, "b", 5.0, at(0), at(1)),
    ]
    given = spark.createDataFrame([(*d[:3], "mg", *d[3:]) for d in doses], "stay_id long, drug string, amount_std double, standard_unit string, start_ts timestamp, end_ts timestamp")
    stays = spark.createDataFrame([(1, at(0))], "stay_id long, admit_ts timestamp")
    found = measures.hourly_amounts(given, stays, at_once).select("stay_id", "drug", "hour", "amount", "n_doses")
    assert_rows(found, [(1, "a", -1, 1.0, 1), (1, "a", 0, 1.0, 1), (1, "a", 1, 2.0, 1), (1, "a", 2, 2.0, 1), (1, "a", 3, 5.0, 2), (1, "b", 1, 2.0, 2)])


def test_profiles_take_the_latest_day_and_its_highest_value(spark):
    day = [datetime(2021, 5, k).date() for k in (1, 2, 3)]
    readings = [
        (1, 1, "170cm 171cm", "70kg", "120/80", day[1]), (2, 1, "169", "80 kg", None, day[1]), (3, 1, None, None, "110/70", day[2]),
        (4, 1, "199cm", "99kg", None, None), (5, 1, "150 cm", "60kg", "200/100", day[0]), (6, 2, "n/a", "kg", "refused", day[0]), (7, 9, "170cm", None, None, day[0]),
    ]
    r = spark.createDataFrame(readings, "reading_id long, patient_id long, height_text string, weight_text string, pressure_text string, taken date")
    people = [(1, "Male", datetime(1971, 5, 1).date(), T0, 50.0), (2, None, None, T0, 61.0), (3, "Female", day[0], T0, None)]
    p = spark.createDataFrame(people, "patient_id long, sex string, birth_date date, enrolled_ts timestamp, weight_kg double")
    found = measures.patient_profile(p, r).select("patient_id", "sex", "height_cm", "weight_kg", "systolic", "diastolic", "bmi")
    assert_rows(found, [(1, "Male", 171.0, 80.0, 110.0, 70.0, 80 / 1.71**2), (2, None, None, 61.0, None, None, None), (3, "Female", None, None, None, None, None)])
