"""Cross-checks between layers, idempotence and partitioning independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.functions.ranking import dense_rank_keys
from carepulse.operators import analytics as an
from carepulse.operators import quality as dq
from carepulse.operators import reports as rp
from carepulse.operators.records import PatientRecords, build_patient_records
from carepulse.plans import jobs
from carepulse.plans import pipeline as pl


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_document_arrays_match_counts(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/odd")
    docs = build_patient_records(model).documents()
    bad = docs.filter(
        (F.size("encounters") != F.col("clinical_summary.total_encounters"))
        | (F.size("conditions") != F.col("clinical_summary.total_conditions"))
        | (F.size("procedures") != F.col("clinical_summary.total_procedures"))
        | (F.size("medications") != F.col("clinical_summary.total_medications")))
    assert bad.count() == 0
    assert docs.count() == model.patients.count()
    assert docs.select(F.sum("clinical_summary.total_encounters")).first()[0] == model.encounters.count()


def test_records_round_trip_through_documents(spark, data_root):
    records = build_patient_records(jobs.clinical_model(spark, f"{data_root}/sf0.01"))
    again = PatientRecords.from_documents(records.documents())
    for fn in (an.top_conditions, an.cost_distribution, an.organization_efficiency, an.chronic_burden):
        assert _sorted(fn(records)) == _sorted(fn(again))


def test_history_and_population_condition_counts_agree(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/sf0.01")
    records = build_patient_records(model)
    a = {r.description: r.occurrences for r in rp.top_condition_descriptions(model).collect()}
    b = {r.description: r.occurrences for r in an.top_conditions(records).collect()}
    assert a == b


def test_department_reports_agree(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/odd")
    a = {r.department: (r.num_encounters, r.total_hours, r.avg_stay_hours)
         for r in rp.department_utilization(model).collect()}
    b = {r.department: (r.num_encounters, r.total_encounter_hours, r.avg_stay_hours)
         for r in rp.department_utilization_view(model, None).collect()}
    assert a == b


def test_model_keys_unique_and_no_orphans(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/odd")
    assert dq.model_key_violations(model).count() == 0
    assert dq.find_model_orphans(model).count() == 0


def test_delete_cascade_leaves_no_orphans_and_is_idempotent(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/odd")
    first = dq.delete_cascade(model, dq.deceased_patients(model))
    assert dq.find_model_orphans(first.model).count() == 0
    assert dq.deceased_patients(first.model).count() == 0
    second = dq.delete_cascade(first.model, dq.deceased_patients(first.model))
    assert all(r.rows_before == r.rows_after for r in second.report.collect())


def test_rekey_keeps_every_reference(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/sf0.01")
    result = dq.rekey_cascade(spark, model)
    ranks = [r.new_org_id for r in result.report.orderBy("org_source_id").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    before = {r.org_source_id: r.n for r in model.encounters.groupBy("org_source_id")
              .agg(F.count(F.lit(1)).alias("n")).collect() if r.org_source_id}
    after = {r.org_source_id: r.encounters for r in result.report.collect()}
    assert before == after
    assert dq.find_model_orphans(result.model).count() == 0


def test_dense_rank_matches_brute_force(spark):
    values = [f"k{i % 37:03d}" for i in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = {r.k: r.rank for r in dense_rank_keys(spark, df, "k", "rank", partitions=5).collect()}
    expected = {v: i + 1 for i, v in enumerate(sorted({v for v in values if v is not None}))}
    assert got == expected


def test_results_do_not_depend_on_partition_count(spark, data_root):
    path = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _sorted(jobs.organization_efficiency(spark, path))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _sorted(jobs.organization_efficiency(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_load_is_validated_and_rerun_gives_same_tables(spark, data_root, scratch):
    path = f"{data_root}/odd"
    one = pl.load_model(spark, path, f"{scratch}/model")
    two = pl.load_model(spark, path, f"{scratch}/model")
    assert one.store.version != two.store.version
    for name in ("patients", "encounters", "conditions", "appointments"):
        a = one.store.read(name, one.store.version)
        b = two.store.read(name, two.store.version)
        assert _sorted(a) == _sorted(b)
    assert two.store.read("quarantine").filter(F.col("rule") == "stop_before_start").count() > 0
    assert {r.table_name for r in one.counts.collect()} == set(one.model.tables())


def test_snapshot_merge_keeps_other_metrics(spark, scratch):
    from carepulse.sources.store import TableStore, publish_snapshot

    old = spark.createDataFrame([("a", "", 1), ("b", "x", 2)], "metric string, member string, value long")
    new = spark.createDataFrame([("b", "x", 5), ("c", "", 3)], "metric string, member string, value long")
    merged = {(r.metric, r.member): r.value for r in publish_snapshot(old, new, "merge").collect()}
    assert merged == {("a", ""): 1, ("b", "x"): 5, ("c", ""): 3}
    assert publish_snapshot(old, new, "replace").count() == 2
    store = TableStore(spark, scratch, "v1")
    store.write("snapshot", old)
    TableStore(spark, scratch, "v2").write("snapshot", new)
    assert {r.metric for r in store.read("snapshot").collect()} == {"b", "c"}


def test_text_length_check_matches_brute_force(spark, data_root):
    model = jobs.clinical_model(spark, f"{data_root}/odd")
    got = {(r.table_name, r.column_name): r.rows for r in dq.check_text_lengths(model).collect()}
    expected = {}
    for table, cols in dq.TEXT_LIMITS.items():
        for row in model.tables()[table].select(*cols).collect():
            for col, limit in cols.items():
                if row[col] is not None and len(row[col]) > limit:
                    expected[(table, col)] = expected.get((table, col), 0) + 1
    assert got == expected


def test_payload_round_trips_the_report(spark, data_root):
    import json

    path = f"{data_root}/sf0.01"
    payload = json.loads(jobs.report_payload(spark, path).first().payload)
    report = an.organization_utilization(jobs.patient_records(spark, path), k=5).collect()
    assert [o["organization"] for o in payload["organizations"]] == [r.organization for r in report]
    for obj, row in zip(payload["organizations"], report):
        assert set(obj) == {"organization", "encounters", "avg_claim", "revenue"}
        assert obj["encounters"] == row.encounters and abs(obj["avg_claim"] - row.avg_claim) < 1e-9
        assert abs(obj["revenue"] - float(row.revenue)) < 1e-9


def test_operational_record_holds_the_model_reports(spark, data_root):
    path = f"{data_root}/odd"
    model = jobs.clinical_model(spark, path)
    record = jobs.publish_operational_metrics(spark, path).first()
    assert record._id == "operational_dashboard"
    assert record.migration_summary.total_patients_migrated == model.patients.count()
    assert record.migration_summary.total_errors == 0
    stays = sorted(rp.organization_stays(model).collect(), key=lambda r: (-r.num_encounters, r.department))
    assert [(d.department, d.encounter_count) for d in record.department_utilization] == \
        [(r.department, r.num_encounters) for r in stays]
    top = rp.top_condition_descriptions(model).collect()
    assert [(c.condition, c.patient_count) for c in record.clinical_insights.top_conditions] == \
        [(r.description, r.occurrences) for r in top]


def test_analytics_summary_upsert_keeps_other_records(spark, data_root, scratch):
    from carepulse.operators import dashboard as db
    from carepulse.sources.store import TableStore

    records = jobs.patient_records(spark, f"{data_root}/sf0.001")
    store = TableStore(spark, scratch, "v1")
    other = db.analytics_summary(records).withColumn("_id", F.lit("older_record"))
    store.write("summaries", other)
    published = pl.publish_analytics_summary(records, TableStore(spark, scratch, "v2"))
    ids = sorted(r._id for r in published.collect())
    assert ids == ["analytics_summary", "older_record"]
    row = published.filter(F.col("_id") == "analytics_summary").first()
    assert row.key_metrics.total_patients == records.people.count()
    assert row.top_conditions == list(an.PREVALENCE_TERMS)
