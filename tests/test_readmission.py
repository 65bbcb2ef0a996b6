"""Readmissions and their risk against a brute-force count on made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from carepulse.operators import readmission

SCHEMA = "encounter_source_id string, patient_source_id string, org_source_id string, class string, start timestamp_ntz, stop timestamp_ntz"
FIRST = dt.datetime(2018, 1, 1)


@pytest.fixture(scope="module")
def rows():
    """Made-up encounters with ties, open stays, stops before starts and one patient who has a third of them."""
    rnd = random.Random(7)
    made = []
    for i in range(600):
        start = FIRST + dt.timedelta(hours=rnd.choice([1, 6, 24]) * rnd.randint(0, 400))
        stop = rnd.choice([None, start + dt.timedelta(hours=rnd.choice([-30, 0, 1, 48, 720]))])
        patient = "often" if i % 3 == 0 else f"p{rnd.randint(0, 60)}"
        made.append((f"e{i}", patient, None, rnd.choice(["inpatient", "Inpatient", "wellness", None]), start, stop))
    return made + [("edge1", "edge", None, "inpatient", FIRST, FIRST), ("edge2", "edge", None, "inpatient", FIRST + dt.timedelta(30), FIRST + dt.timedelta(30, 1)),
                   ("edge3", "edge", None, "inpatient", FIRST + dt.timedelta(60, 2), None)]


def stays_of(rows):
    return [r for r in rows if (r[3] or "").lower() == "inpatient"]


def test_outcomes_equal_a_count_of_all_pairs(spark, rows):
    expected = {a[0]: any(b[1] == a[1] and a[5] < b[4] <= a[5] + dt.timedelta(30) for b in stays_of(rows)) for a in stays_of(rows) if a[5]}
    got = readmission.discharges(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.encounter_source_id: r.readmitted for r in got} == expected and len(got) == len(expected)
    assert expected["edge1"] and not expected["edge2"]


def with_history(spark, rows):
    encounters = spark.createDataFrame(rows, SCHEMA)
    return readmission.with_history(readmission.discharges(encounters), encounters, F.lit("2018-01-01").cast("date"))


def test_history_ends_before_the_stay(spark, rows):
    """Later encounters, and stops still to come, change no fact."""
    facts = lambda rows: {r.encounter_source_id: (r.encounter_rate, r.stay_rate) for r in with_history(spark, rows).collect()}
    everything, cut = facts(rows), FIRST + dt.timedelta(60)
    known = facts([r for r in rows if r[4] < cut])
    assert {k: v for k, v in everything.items() if k in known} == known and len(everything) > len(known) > 0
    assert everything["edge1"] == (-3.9, -6.2)


def test_risk_follows_visits_and_is_stored(spark, rows, scratch):
    stays = with_history(spark, rows)
    readmission.learn_risk(stays).save(f"{scratch}/model")
    stored = LogisticRegressionModel.load(f"{scratch}/model")
    got = readmission.readmission_risk(stored, stays).collect()
    assert sum(r.risk for r in got) == pytest.approx(sum(r.readmitted for r in got), rel=1e-3)
    assert min(r.risk for r in got if r.patient_source_id == "often") > min(r.risk for r in got)
    again = readmission.readmission_risk(readmission.learn_risk(stays.repartition(5)), stays).collect()
    assert {r.encounter_source_id: r.risk for r in again} == {r.encounter_source_id: r.risk for r in got}


@pytest.mark.parametrize("past, risk", [("readmitted", 1.0), ("not readmitted", 0.0), ("false", 0.0)])
def test_one_outcome_or_none_to_learn_from(spark, rows, scratch, past, risk):
    stays = with_history(spark, rows)
    readmission.learn_risk(stays.where(past)).save(f"{scratch}/model")
    got = readmission.readmission_risk(LogisticRegressionModel.load(f"{scratch}/model"), stays)
    assert {r.risk for r in got.select("risk").collect()} == {risk}
