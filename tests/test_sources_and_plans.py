"""Extract reading, document storage, and properties of the physical plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carepulse.operators.records import PatientRecords, build_patient_records, get_patients
from carepulse.operators import analytics as an
from carepulse.operators import dashboard as db
from carepulse.operators.model import MODEL_TABLES, ClinicalModel
from carepulse.plans import jobs
from carepulse.plans import pipeline as pl
from carepulse.sources.raw import RAW_COLUMNS, read_raw
from carepulse.sources.store import TableStore, read_documents, write_documents


def test_csv_extract_binds_by_position_and_reads_quotes(spark, scratch):
    path = os.path.join(scratch, "payer_transitions.csv")
    with open(path, "w") as f:
        # The header names differ from the layout on purpose: columns bind by position.
        f.write("PAT,START,END,PAY,OWN\n")
        f.write('p1,2010,,"x, y ""quoted""",Self\n')
        f.write("p2,\\N,2012,y,\n")
    df = read_raw(spark, path, "payer_transitions", "csv")
    rows = df.collect()
    assert df.columns == RAW_COLUMNS["payer_transitions"]
    assert rows[0].payer == 'x, y "quoted"' and rows[0].end_year in (None, "")
    assert rows[1].start_year is None and rows[1].end_year == "2012"


def test_parquet_extract_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "allergies.parquet")
    spark.createDataFrame([("2018-01-01", "", "p", "e", "c", "d")], "a string, b string, c string, d string, e string, f string") \
        .write.parquet(path)
    row = read_raw(spark, path, "allergies").first()
    assert (row.start, row.patient, row.description) == ("2018-01-01", "p", "d")


def test_documents_round_trip_as_json_and_parquet(spark, data_root, scratch):
    records = build_patient_records(jobs.clinical_model(spark, f"{data_root}/sf0.001"))
    docs = records.documents()
    write_documents(docs, f"{scratch}/json", "json")
    write_documents(docs, f"{scratch}/parquet")
    from_json = read_documents(spark, f"{scratch}/json", docs.schema, "json")
    from_parquet = read_documents(spark, f"{scratch}/parquet")
    for back in (from_json, from_parquet):
        again = PatientRecords.from_documents(back)
        assert sorted(map(tuple, an.top_conditions(again).collect())) == \
            sorted(map(tuple, an.top_conditions(records).collect()))
    some = [r._id for r in docs.select("_id").limit(3).collect()]
    assert {r._id for r in get_patients(from_parquet, some).collect()} == set(some)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_plan(spark, data_root):
    path = f"{data_root}/sf0.001"
    for job in (jobs.build_encounters, jobs.length_of_stay, jobs.top_conditions, jobs.chronic_burden,
                jobs.condition_cooccurrence, jobs.refresh_dashboard_snapshot, jobs.find_orphans,
                jobs.build_patient_records_job, jobs.search_conditions):
        plan = _plan(job(spark, path))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_staging_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.stage_encounters(spark, f"{data_root}/sf0.001").select("id", "total_claim_cost")
    assert "ReadSchema: struct<id:string,total_claim_cost:string>" in _plan(df)


def test_written_model_pushes_filters_and_prunes(spark, data_root, scratch):
    loaded = pl.load_model(spark, f"{data_root}/sf0.001", f"{scratch}/model")
    enc = loaded.store.read("encounters")
    q = enc.filter(F.col("patient_source_id") == "x").select("encounter_source_id", "start")
    plan = _plan(q)
    assert "PushedFilters: [IsNotNull(patient_source_id), EqualTo(patient_source_id,x)]" in plan
    assert "ReadSchema: struct<encounter_source_id:string,patient_source_id:string,start:timestamp_ntz>" in plan
    again = pl.load_model(spark, f"{data_root}/sf0.001", f"{scratch}/model").store.read("encounters")
    assert not set(again.inputFiles()) & set(enc.inputFiles()) and again.count() == enc.count()


def unread():
    raise AssertionError("built a table that the report doesn't read")


def test_reports_build_only_the_tables_they_read(spark):
    """A report about people, over a model that has no other table."""
    people = spark.sql("""select 'a' patient_source_id, 1L patient_id, date'1990-06-01' birthdate, 'F' gender, 1.5BD healthcare_expenses, 0.5BD healthcare_coverage""")
    for name in ("first", "last", "prefix", "suffix", "race", "ethnicity", "marital", "address", "city", "state", "zip", "lat", "lon"):
        people = people.withColumn(name, F.lit(None).cast("string"))
    model = ClinicalModel(**{name: unread for name in MODEL_TABLES} | {"patients": people})
    rows = an.demographics_by_gender(build_patient_records(model)).collect()
    assert [(r.level, r.gender, r.patients, float(r.avg_age)) for r in rows] == [("gender", "F", 1, 28.0), ("all", None, 1, 28.0)]


def test_the_snapshot_builds_neither_procedures_nor_medications(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/sf0.001")
    snapshot = db.dashboard_snapshot(build_patient_records(model.replace(procedures=unread, medications=unread)))
    assert sorted(map(tuple, snapshot.collect())) == sorted(map(tuple, jobs.dashboard_snapshot(spark, f"{data_root}/sf0.001").collect()))
