"""Model, report and analytics rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carepulse.operators import analytics as an
from carepulse.operators import dashboard as db
from carepulse.operators import model as mdl
from carepulse.operators import reports as rp
from carepulse.operators.model import ClinicalModel
from carepulse.operators.records import PatientRecords, with_age

T0 = dt.datetime(2018, 1, 1, 8, 0, 0)


def _encounters(spark, rows):
    """rows: (id, class, stop offset seconds or None, provider)."""
    data = [(i, T0, None if s is None else T0 + dt.timedelta(seconds=s), "p1", "o1", prov, None, cls, "c", "d",
             None, None, None, None, None) for i, cls, s, prov in rows]
    schema = ("id string, start timestamp_ntz, stop timestamp_ntz, patient string, organization string, "
              "provider string, payer string, encounterclass string, code string, description string, "
              "base_encounter_cost decimal(14,2), total_claim_cost decimal(14,2), payer_coverage decimal(14,2), "
              "reasoncode string, reasondescription string")
    return spark.createDataFrame(data, schema).withColumn("patient_id", F.lit(1))


def _ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id string")


def _model(spark, enc_rows):
    enc = mdl.build_encounters(_encounters(spark, enc_rows), _ids(spark, ["o1"]).withColumn("name", F.lit("Org")),
                               _ids(spark, ["p1", "p2", "p3"]), _ids(spark, []))
    empty = spark.createDataFrame([], "x string")
    providers = spark.createDataFrame([("p1", "A", "Other / Unknown"), ("p2", "B", "Other / Unknown")],
                                      "provider_source_id string, name string, speciality_group string")
    orgs = spark.createDataFrame([("o1", "Org")], "org_source_id string, name string")
    return ClinicalModel(patients=empty, organizations=orgs, providers=providers, payers=empty, encounters=enc,
                         appointments=mdl.derive_appointments(enc), conditions=empty, procedures=empty,
                         medications=empty, payer_transitions=empty)


def test_appointment_window_and_classes(spark):
    rows = [("a", "ambulatory", 24 * 3600 + 3599, "p1"), ("b", "ambulatory", 25 * 3600, "p1"),
            ("c", "wellness", None, "p1"), ("d", "inpatient", 60, "p1"), ("e", None, 600, "p1"),
            ("f", "EMERGENCY", 60, "p1")]
    appts = {r.encounter_source_id: r.duration_minutes for r in _model(spark, rows).appointments.collect()}
    assert appts == {"a": 1499, "c": None, "e": 10, "f": 1}


def test_time_order_quarantine_and_department_groups(spark):
    rows = [("a", "urgentcare", -1, "p1"), ("b", "Inpatient", 0, "p1"), ("c", "home", None, "p1"),
            ("d", None, 60, "p1")]
    enc = {r.encounter_source_id: r.dept_group for r in _model(spark, rows).encounters.collect()}
    assert enc == {"b": "Inpatient / Acute", "c": "Other / Unknown", "d": "Other / Unknown"}


def test_specialty_groups_first_rule_wins(spark):
    df = spark.createDataFrame([("Pediatric Cardiology",), ("Cardiac Surgery",), (None,), ("PSYCHIATRY",),
                                ("Nuclear Medicine",)], "s string")
    got = [r[0] for r in df.select(mdl.classify_specialty(F.col("s"))).collect()]
    assert got == ["Pediatrics", "Other / Unknown", "Other / Unknown", "Mental Health", "Radiology / Imaging"]


def test_department_utilization_example(spark):
    rows = [("a", "wellness", 30 * 60, "p1"), ("b", "wellness", 90 * 60, "p1"), ("c", "wellness", None, "p1")]
    r = rp.department_utilization(_model(spark, rows)).first()
    assert (r.num_encounters, r.total_hours, r.avg_stay_hours) == (3, Decimal("2.0"), Decimal("1.00"))


def test_length_of_stay_rounds_mean_of_whole_hours(spark):
    rows = [("a", "wellness", 59 * 60, "p1"), ("b", "wellness", 119 * 60, "p1")]
    r = rp.length_of_stay(_model(spark, rows)).first()
    assert r.avg_stay_hours == Decimal("0.5") and r.organization == "Org"


def test_above_average_mean_counts_null_provider_group(spark):
    rows = [(f"a{i}", "wellness", 60, "p1") for i in range(3)] + [("b", "wellness", 60, "p2")]
    rows += [(f"n{i}", "wellness", 60, None) for i in range(8)]
    assert rp.above_average_providers(_model(spark, rows)).count() == 0


def test_workload_concentration_matches_brute_force(spark):
    rows = [(f"{p}{i}", "wellness", 60, p) for p, n in (("p1", 5), ("p2", 3), ("p3", 3)) for i in range(n)]
    r = rp.workload_concentration(_model(spark, rows)).first()
    assert (r.providers, r.top_providers, r.top_appointments, r.total_appointments) == (3, 1, 5, 11)
    assert abs(r.share - 5 / 11) < 1e-12


def test_age_is_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 6, 15),), (None,)], "birthdate date")
    assert [r.age for r in with_age(df, "2019-06-14").collect()] == [18, None]


PEOPLE_SCHEMA = ("_id string, patient_id bigint, first string, last string, prefix string, suffix string, "
                 "birthdate date, age int, gender string, race string, ethnicity string, marital_status string, "
                 "address string, city string, state string, zip string, lat decimal(9,6), lon decimal(9,6), "
                 "total_expenses decimal(14,2), total_coverage decimal(14,2)")
CONDITION_SCHEMA = "_id string, description string, code string, start timestamp_ntz, end timestamp_ntz, is_active boolean"
ENCOUNTER_SCHEMA = ("_id string, encounter_id string, start timestamp_ntz, end timestamp_ntz, type string, "
                    "class string, reason_code string, reason_description string, organization string, "
                    "provider string, specialty string, base_cost decimal(14,2), total_claim_cost decimal(14,2), "
                    "payer_coverage decimal(14,2), payer string")


def _frame(spark, rows, schema, given):
    """Rows that set only the ``given`` columns; the rest of ``schema`` is NULL."""
    names = [f.split()[0] for f in schema.split(", ")]
    full = [tuple(dict(zip(given, r)).get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def _records(spark, people, conditions, encounters=()):
    p = _frame(spark, people, PEOPLE_SCHEMA, ["_id", "first", "last", "total_expenses"])
    c = _frame(spark, conditions, CONDITION_SCHEMA, ["_id", "description", "start", "is_active"])
    e = _frame(spark, encounters, ENCOUNTER_SCHEMA, ["_id", "organization", "total_claim_cost", "start"])
    empty = spark.createDataFrame([], "_id string")
    return PatientRecords(p, e, c, empty, empty)


def test_chronic_definitions_differ_on_prediabetes(spark):
    people = [("x", "A", "B", Decimal("2000000.00"))]
    conds = [("x", "Prediabetes", T0, True), ("x", "Prediabetes", T0, True)]
    rec = _records(spark, people, conds)
    assert an.extreme_cost_patients(rec).first().chronic_count == 0
    assert an.chronic_burden(rec).first().chronic_count == 2


def test_cost_brackets_are_half_open(spark):
    people = [(str(i), "A", "B", Decimal(v)) for i, v in enumerate(["10000", "50000", "5000000", "0", "-1"])]
    got = {r.bracket: r.patients for r in an.cost_distribution(_records(spark, people, [])).collect()}
    assert got == {"low": 1, "medium": 1, "high": 1, "very_high": 0, "extreme": 0}


def test_risk_score_example(spark):
    people = [("x", "A", "B", Decimal("10000")), ("y", "C", None, Decimal("1"))]
    enc = [("x", "o", Decimal("1"), T0)] * 6 + [("y", "o", Decimal("1"), T0)] * 5
    conds = [("x", "a", T0, False), ("x", "b", T0, True)]
    rows = an.risk_scores(_records(spark, people, conds, enc)).collect()
    assert len(rows) == 1 and rows[0].score == 32.0 and rows[0].name == "A B"


def test_exact_active_condition_match(spark):
    people = [("x", "A", "B", Decimal("1"))]
    conds = [("x", "Hypertensive disorder", T0, True)]
    rec = _records(spark, people, conds)
    assert an.patients_with_active_condition(rec, "Hypertension").count() == 0
    assert an.search_conditions(rec, "Hypertension").count() == 0
    assert an.search_conditions(rec, "HYPERTENSIVE").count() == 1
    assert an.search_conditions(rec, "").count() == 1


def test_activity_levels(spark):
    df = spark.createDataFrame([(5,), (6,), (10,), (11,)], "n long")
    assert [r[0] for r in df.select(db.activity_level(F.col("n"))).collect()] == ["Low", "Normal", "Normal", "High"]


def test_alert_thresholds(spark):
    def snap(high, total, dept):
        rows = [("total_patients", "", total), ("high_cost_patients", "", high), ("departments", "Org", dept)]
        return spark.createDataFrame(rows, "metric string, member string, value long")
    headline = spark.createDataFrame([(50,)], "frequent_visitors long")
    assert db.dashboard_alerts(snap(80, 100, 250), headline).count() == 0
    got = {(r.severity, r.subject) for r in db.dashboard_alerts(snap(81, 100, 251), headline).collect()}
    assert got == {("critical", "high_cost"), ("warning", "Org")}


def test_apply_check_quarantines_or_raises(spark):
    import pytest

    from carepulse.operators import quality as dq

    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "id string, v int")
    bad = spark.createDataFrame([("b",)], "id string")
    valid, rejected = dq.apply_check(rows, bad, ["id"])
    assert [r.id for r in valid.collect()] == ["a"] and rejected.count() == 2
    with pytest.raises(dq.ValidationError):
        dq.apply_check(rows, bad, ["id"], "raise")
    ok, none = dq.apply_check(rows, bad.limit(0), ["id"], "raise")
    assert ok.count() == 3 and none.count() == 0
