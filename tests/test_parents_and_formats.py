"""Hand-worked cases for deleted parents, compared models, records fetched from their store and CSV text."""

import datetime as dt
import re

from pyspark.sql import functions as F

from carepulse.operators import quality
from carepulse.operators.model import MODEL_TABLES, ClinicalModel
from carepulse.plans import jobs
from carepulse.sources.raw import read_raw

ROWS = {
    "patients": ("patient_id long, patient_source_id string", [(1, "p1"), (2, "p2")]),
    "organizations": ("org_id long, org_source_id string", [(1, "o1"), (2, "o2")]),
    "providers": ("provider_id long, provider_source_id string, organization_id long, org_source_id string", [(1, "d1", 1, "o1"), (2, "d2", 1, "o1")]),
    "payers": ("payer_id long, payer_source_id string", [(1, "y1"), (2, "y2")]),
    "encounters": ("encounter_id long, encounter_source_id string, patient_id long, patient_source_id string, organization_id long, org_source_id string, "
                   "provider_id long, provider_source_id string, payer_id long, payer_source_id string",
                   [(1, "e1", 1, "p1", 1, "o1", 1, "d1", 1, "y1"), (2, "e2", 2, "p2", 2, "o2", 2, "d2", None, None)]),
    "appointments": ("appointment_id long, encounter_id long, encounter_source_id string, patient_id long, patient_source_id string, organization_id long, "
                     "org_source_id string, provider_id long, provider_source_id string", [(1, 1, "e1", 1, "p1", 1, "o1", 1, "d1")]),
    "conditions": ("condition_id long, patient_id long, patient_source_id string, encounter_id long, encounter_source_id string",
                   [(1, 1, "p1", 1, "e1"), (2, 2, "p2", 1, "e1"), (3, 2, "p2", None, None)]),
    "procedures": ("procedure_id long, patient_id long, patient_source_id string, encounter_id long, encounter_source_id string", []),
    "medications": ("medication_id long, patient_id long, patient_source_id string, encounter_id long, encounter_source_id string, payer_source_id string",
                    [(1, 2, "p2", 2, "e2", "y1"), (2, 2, "p2", 2, "e2", "y2")]),
    "payer_transitions": ("transition_id long, patient_id long, patient_source_id string, payer_id long, payer_source_id string",
                          [(1, 1, "p1", 1, "y1"), (2, 1, "p1", 2, "y2")]),
}


def model(spark):
    return ClinicalModel(**{name: spark.createDataFrame(rows, schema) for name, (schema, rows) in ROWS.items()})


def ids(spark, column, *values):
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def test_deleted_parents_leave_their_rows_unlinked(spark):
    def delete(of):
        return quality.delete_parents(of, ids(spark, "org_source_id", "o1"), ids(spark, "provider_source_id", "d1"), ids(spark, "payer_source_id", "y1"))

    first = delete(model(spark))
    got = {r.table_name: tuple(r)[1:] for r in first.report.collect()}
    assert got == {
        "patients": (2, 2, 0, 0, 0), "organizations": (2, 1, 0, 0, 0), "providers": (2, 1, 1, 0, 0), "payers": (2, 1, 0, 0, 0),
        "encounters": (2, 2, 1, 1, 1), "appointments": (1, 1, 1, 1, 0), "conditions": (3, 3, 0, 0, 0), "procedures": (0, 0, 0, 0, 0),
        "medications": (2, 2, 0, 0, 1), "payer_transitions": (2, 1, 0, 0, 0)}
    row = first.model.encounters.where("encounter_id = 1").first()
    assert (row.organization_id, row.org_source_id, row.provider_id, row.payer_id, row.patient_id) == (None, None, None, None, 1)
    quality.validate_links(first.model)
    assert all(r.rows_before == r.rows_after and not any(tuple(r)[3:]) for r in delete(first.model).report.collect())


def test_deleted_patient_unlinks_rows_of_others(spark):
    result = quality.delete_cascade(model(spark), ids(spark, "patient_source_id", "p1"))
    got = {r.table_name: tuple(r)[1:] for r in result.report.collect()}
    assert got["conditions"] == (3, 2, 1) and got["appointments"] == (1, 0, 0) and got["encounters"] == (2, 1, 0)
    assert got["organizations"] == (2, 2, 0) and got["payer_transitions"] == (2, 0, 0)
    assert result.model.conditions.where("encounter_source_id is not null or encounter_id is not null").isEmpty()


def test_deletion_leaves_wide_rows_in_place(spark):
    """Even if Spark takes every table for a large one."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        left = quality.delete_cascade(model(spark), ids(spark, "patient_source_id", "p1")).model
        for table in ("encounters", "appointments", "conditions", "medications", "payer_transitions"):
            plan = left.tables()[table]._jdf.queryExecution().executedPlan().toString()
            assert not re.search("SortMergeJoin .*(LeftAnti|LeftOuter)", plan)
    finally:
        spark.conf.set(name, before)


def test_compared_models_ignore_surrogate_keys_and_count_repeats(spark):
    one = model(spark)
    other = one.replace(conditions=one.conditions.withColumn("condition_id", F.col("condition_id") + 7).unionByName(one.conditions.limit(1)))
    got = {r.table_name: (r.rows, r.differing_rows) for r in quality.compare_models(one, other).collect()}
    assert got == {name: (len(ROWS[name][1]), int(name == "conditions")) for name in MODEL_TABLES}


def test_compared_models_move_only_fingerprints(spark):
    plan = quality.compare_models(model(spark), model(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(_row#") == len(MODEL_TABLES) and "hashpartitioning(patient_source_id" not in plan


def test_fetched_records_come_from_the_store(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.fetch_patient_records(spark, folder)
    assert got.count() == got.select("_id").distinct().count() > 0
    assert got.where(F.get_json_object("record", "$._id") != F.col("_id")).isEmpty()
    assert set(jobs.fetch_patient_records(spark, folder).inputFiles()) == set(got.inputFiles())


def test_csv_text_survives(spark, scratch):
    """Made-up text with everything that CSV treats in a special way."""
    row = ("2018-01-01", " outer ", "a\\b, c", 'say ""', "007", "line\nbreak é\r\nend")
    spark.createDataFrame([row], "a string, b string, c string, d string, e string, f string").write.csv(
        f"{scratch}/allergies.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert tuple(read_raw(spark, f"{scratch}/allergies.csv", "allergies", "csv").first()) == row
