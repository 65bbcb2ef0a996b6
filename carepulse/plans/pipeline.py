"""End-to-end jobs that write: model loads, record publishing, summaries and snapshots.

Each write goes to a new version of a versioned table (see
``carepulse.sources.store``); the tables of a load are committed together, so readers
see either the model before it or all of the new one.  Downstream steps
read the written tables back, which cuts the lineage at each layer.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.operators import cohort as co
from carepulse.operators import dashboard as db
from carepulse.operators import lasting_keys as lk
from carepulse.operators import model as mdl
from carepulse.operators import quality as dq
from carepulse.operators import reports as rp
from carepulse.operators.records import PatientRecords, build_patient_records
from carepulse.plans.inputs import StagedExtracts
from carepulse.sources.store import TableStore, publish_snapshot, upsert

# Clustering of each written table: rows sorted by these columns inside files.
TABLE_SORT = {
    "patients": ["patient_source_id"],
    "encounters": ["patient_source_id", "start"],
    "appointments": ["provider_source_id", "appointment_datetime"],
    "conditions": ["patient_source_id", "start"],
    "procedures": ["patient_source_id", "procedure_date"],
    "medications": ["patient_source_id", "start"],
    "payer_transitions": ["patient_source_id"],
}


@dataclass
class LoadResult:
    store: TableStore
    model: mdl.ClinicalModel
    counts: DataFrame


def read_model(store: TableStore, version: str | None = None) -> mdl.ClinicalModel:
    """The ten tables of a written model (newest version by default)."""
    return mdl.ClinicalModel(**store.read_all([*mdl.MODEL_TABLES, "quarantine"], version))


def table_counts(model: mdl.ClinicalModel) -> DataFrame:
    """``(table_name, rows)`` for the ten tables."""
    out = None
    for name, df in model.tables().items():
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def load_model(spark: SparkSession, source: str | Mapping[str, DataFrame], root: str, cohort_size: int | None = None,
               version: str | None = None, fmt: str = "parquet", keep_keys: bool = False) -> LoadResult:
    """Stage, build, validate and write the ten-table model under ``root``.

    ``source`` is the folder of a delivery, or its staged extracts.
    ``cohort_size`` selects the seeded cohort instead of every window
    candidate; the cohort key set is materialized once and reused by every
    build.  Each model table is materialized (written to the shared
    checkpoint folder and read back) when first built, so the checks and the
    writes read it instead of recomputing it.
    Key uniqueness and orphan checks must pass before anything is written;
    quarantined rows are written beside the tables.  With ``keep_keys`` the rows that the
    model under ``root`` already holds keep their surrogate keys.
    """
    staged = StagedExtracts(spark, source, fmt) if isinstance(source, str) else source
    members = None
    if cohort_size is not None:
        candidates = co.candidate_patients(co.window_encounters(staged["encounters"]))
        members = checkpoint(co.sample_cohort(candidates, cohort_size))
    store = TableStore(spark, root, version)
    keys, given, last = lk.LastingKeys() if keep_keys else mdl.BY_CONTENT, {}, None
    if keep_keys and store.exists("patients"):
        previous = read_model(store)
        stored = {r.table_name: r.last_key for r in store.read("last_keys").collect()} if store.exists("last_keys") else {}
        last = lk.last_keys(previous, stored)
        keys = lk.LastingKeys(previous, last)
    model = mdl.build_model(staged, members, materialize=checkpoint, keys=keys).build()
    if last is not None:
        given["last_keys"] = spark.createDataFrame(list(lk.last_keys(model, last).items()), "table_name string, last_key long")
    dq.validate_model(model)
    outputs = {**model.tables(), "quarantine": model.quarantine, **given}
    store.write_all(outputs, TABLE_SORT)
    written = read_model(store, store.version)
    return LoadResult(store, written, table_counts(written))


def publish_records(records: PatientRecords, store: TableStore) -> DataFrame:
    """Write the nested records (clustered by ``_id``) and return them read back."""
    store.write("patient_records", records.documents(), sort_by=["_id"])
    return store.read("patient_records", store.version)


def publish_operational_metrics(model: mdl.ClinicalModel, records: PatientRecords, store: TableStore) -> DataFrame:
    """Write the operational record, replacing the previous one."""
    record = db.operational_metrics(model, records, rp.organization_stays(model), rp.top_condition_descriptions(model))
    store.write("operational_metrics", record)
    return store.read("operational_metrics", store.version)


def publish_analytics_summary(records: PatientRecords, store: TableStore) -> DataFrame:
    """Upsert the analytics summary by ``_id`` into the summaries table, keeping other records."""
    new = db.analytics_summary(records)
    merged = upsert(store.read("summaries"), new, "_id") if store.exists("summaries") else new
    store.write("summaries", merged)
    return store.read("summaries", store.version)


def refresh_snapshot(records: PatientRecords, store: TableStore, mode: str = "replace") -> DataFrame:
    """Compute and publish the dashboard snapshot (``replace`` or ``merge``)."""
    previous = store.read("snapshot") if (mode == "merge" and store.exists("snapshot")) else None
    store.write("snapshot", publish_snapshot(previous, db.dashboard_snapshot(records), mode))
    return store.read("snapshot", store.version)


def nightly_refresh(spark: SparkSession, source_dir: str, root: str, version: str | None = None) -> DataFrame:
    """Raw extracts to model, records, operational and analytics records and snapshot, in order.

    Fails before anything is published if the records do not reconcile with the
    model.  Returns the published snapshot.
    """
    loaded = load_model(spark, source_dir, f"{root}/model", version=version)
    store = TableStore(spark, f"{root}/published", loaded.store.version)
    records = build_patient_records(loaded.model)
    docs = publish_records(records, store)
    gaps = dq.reconcile_counts(StagedExtracts(spark, source_dir)["patients"], loaded.model, docs).first()
    if gaps["missing_documents"] or gaps["extra_documents"]:
        raise dq.ValidationError(f"records do not reconcile with the model: {gaps.asDict()}")
    stored = PatientRecords.from_documents(docs)
    publish_operational_metrics(loaded.model, stored, store)
    publish_analytics_summary(stored, store)
    return refresh_snapshot(stored, store, "replace")
