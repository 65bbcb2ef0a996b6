"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one delivery of raw extracts (``<dir>/<extract>.parquet``).
Each job stages what it reads, builds the model or the patient records it
needs, and applies one operator; the result columns are the published shape
of that report.  All work is lazy until the caller acts on the result.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.operators import analytics as an
from carepulse.operators import cohort as co
from carepulse.operators import condition_search as cs
from carepulse.operators import coverage, exchange, patterns, summaries
from carepulse.operators import dashboard as db
from carepulse.operators import model as mdl
from carepulse.operators import quality as dq
from carepulse.operators import readmission as ra
from carepulse.operators import reports as rp
from carepulse.operators import utilization as ut
from carepulse.operators.records import PatientRecords, build_patient_records, get_patients, record_rows
from carepulse.plans import pipeline as pl
from carepulse.plans.inputs import StagedExtracts, delivery_stamp, output_root, session_plan
from carepulse.sources.store import TableStore, new_version
from carepulse.streaming import activity, hourly, live

# ---------------------------------------------------------------- staging


def _staged(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return StagedExtracts(spark, source_dir)[entity]


def stage_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned patient extract."""
    return _staged(spark, source_dir, "patients")


def stage_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned organization extract (names, addresses, phones)."""
    return _staged(spark, source_dir, "organizations")


def stage_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned provider extract (names without digits, labels)."""
    return _staged(spark, source_dir, "providers")


def stage_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payer extract with canonical payer names."""
    return _staged(spark, source_dir, "payers")


def stage_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed encounter extract: times and money parsed."""
    return _staged(spark, source_dir, "encounters")


def stage_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed condition extract."""
    return _staged(spark, source_dir, "conditions")


def stage_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed medication extract."""
    return _staged(spark, source_dir, "medications")


def stage_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed procedure extract."""
    return _staged(spark, source_dir, "procedures")


def stage_careplans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed care plan extract."""
    return _staged(spark, source_dir, "careplans")


def stage_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed device extract; device identifiers stay text."""
    return _staged(spark, source_dir, "devices")


def stage_imaging_studies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed imaging study extract."""
    return _staged(spark, source_dir, "imaging_studies")


def stage_immunizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed immunization extract."""
    return _staged(spark, source_dir, "immunizations")


def stage_payer_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payer coverage history."""
    return _staged(spark, source_dir, "payer_transitions")


def stage_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed observation extract; values stay text."""
    return _staged(spark, source_dir, "observations")


def stage_allergies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed allergy extract; start and stop as dates."""
    return _staged(spark, source_dir, "allergies")


# ---------------------------------------------------------------- cohort


def candidate_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients with an encounter in the 2017-2018 window."""
    enc = _staged(spark, source_dir, "encounters")
    return co.candidate_patients(co.window_encounters(enc))


def sample_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded sample of at most 1000 candidate patients."""
    return co.sample_cohort(candidate_patients(spark, source_dir))


def cohort_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windowed encounters of the sampled cohort, repeats kept."""
    enc = _staged(spark, source_dir, "encounters")
    windowed = co.window_encounters(enc)
    return co.restrict_to_cohort(windowed, co.sample_cohort(co.candidate_patients(windowed)))


# ---------------------------------------------------------------- model


def clinical_model(spark: SparkSession, source_dir: str, cohort_size: int | None = None) -> mdl.ClinicalModel:
    """The model over all window candidates, or over a seeded cohort of ``cohort_size``."""
    def build() -> mdl.ClinicalModel:
        staged = StagedExtracts(spark, source_dir)
        members = None
        if cohort_size is not None:
            members = co.sample_cohort(co.candidate_patients(co.window_encounters(staged["encounters"])),
                                       cohort_size)
        return mdl.build_model(staged, members, materialize=checkpoint)

    return session_plan(spark, ("model", source_dir.rstrip("/"), delivery_stamp(spark, source_dir), cohort_size), build)


def build_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model patients: every window candidate with a patient row."""
    return clinical_model(spark, source_dir).patients


def build_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model organizations: those used by a model encounter."""
    return clinical_model(spark, source_dir).organizations


def build_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model providers with their specialty group."""
    return clinical_model(spark, source_dir).providers.select(mdl.PROVIDER_COLUMNS)


def build_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model payers: every staged payer."""
    return clinical_model(spark, source_dir).payers


def build_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model encounters with department group and resolved parents."""
    return clinical_model(spark, source_dir).encounters.select(mdl.ENCOUNTER_COLUMNS)


def derive_appointments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One completed appointment per short visit-type model encounter."""
    return clinical_model(spark, source_dir).appointments.select(mdl.APPOINTMENT_COLUMNS)


def build_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime conditions of model patients."""
    return clinical_model(spark, source_dir).conditions.select(mdl.CONDITION_COLUMNS)


def build_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime procedures of model patients."""
    return clinical_model(spark, source_dir).procedures.select(mdl.PROCEDURE_COLUMNS)


def build_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime medications of model patients."""
    return clinical_model(spark, source_dir).medications.select(mdl.MEDICATION_COLUMNS)


def build_payer_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage history of model patients with known payers."""
    return clinical_model(spark, source_dir).payer_transitions.select(mdl.TRANSITION_COLUMNS)


# ---------------------------------------------------------------- reports


def length_of_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average stay of closed encounters by organization name and department."""
    return rp.length_of_stay(clinical_model(spark, source_dir))


def top_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten commonest diagnoses among conditions linked to a model encounter."""
    return rp.top_diagnoses(clinical_model(spark, source_dir))


def provider_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten providers by appointments per appointment organization."""
    return rp.provider_workload(clinical_model(spark, source_dir))


def above_average_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers with more appointments than the mean per provider group."""
    return rp.above_average_providers(clinical_model(spark, source_dir))


def provider_daily_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest provider's appointments per day over 2017-2018."""
    return rp.provider_daily_workload(clinical_model(spark, source_dir))


def department_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter volume and hours by department group."""
    return rp.department_utilization(clinical_model(spark, source_dir))


def department_utilization_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department utilization with appointment counts, registered as a view."""
    rp.department_utilization_view(clinical_model(spark, source_dir))
    return spark.table(rp.DEPARTMENT_VIEW)


def organization_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrounded mean stay per known organization name."""
    return rp.organization_stays(clinical_model(spark, source_dir))


def top_condition_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten commonest condition descriptions over the whole history."""
    return rp.top_condition_descriptions(clinical_model(spark, source_dir))


def patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter and condition history of the most-seen patient."""
    return rp.patient_history(clinical_model(spark, source_dir))


def workload_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of appointments handled by the busiest tenth of providers."""
    return rp.workload_concentration(clinical_model(spark, source_dir))


def department_utilization_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department utilization of the seeded 1000-patient cohort."""
    return rp.department_utilization(clinical_model(spark, source_dir, co.COHORT_SIZE))



# ---------------------------------------------------------------- records


def patient_records(spark: SparkSession, source_dir: str) -> PatientRecords:
    """Records of every model patient as of 2019-01-01."""
    return session_plan(spark, ("records", source_dir.rstrip("/"), delivery_stamp(spark, source_dir)),
                        lambda: build_patient_records(clinical_model(spark, source_dir)))


def build_patient_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested record per model patient: demographics, summary and ordered history."""
    return patient_records(spark, source_dir).documents()


def _records_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Where the records of a delivery are kept."""
    delivery = repr((source_dir.rstrip("/"), delivery_stamp(spark, source_dir)))
    return TableStore(spark, f"{output_root(spark)}/records/{hashlib.sha256(delivery.encode()).hexdigest()[:16]}")


def stored_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested records of a delivery from their store; the first call for a delivery writes them."""
    store = _records_store(spark, source_dir)
    if not store.exists("patient_records"):
        pl.publish_records(patient_records(spark, source_dir), store)
    return store.read("patient_records")


def fetch_patient_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored records of the patients diagnosed on the latest day of the live feed."""
    events = spark.read.parquet(f"{source_dir}/live_events.parquet")
    ids = live.diagnosed_on_latest_day(events).select(F.col("patient").alias("_id"))
    return record_rows(get_patients(stored_records(spark, source_dir), ids))


def patients_with_active_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose active conditions include 'Hypertensive disorder' exactly."""
    return an.patients_with_active_condition(patient_records(spark, source_dir))


def search_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with a condition matching 'diabet', ignoring case."""
    return an.search_conditions(patient_records(spark, source_dir))


def indexed_condition_search(spark: SparkSession, source_dir: str, pattern: str = "diabet") -> DataFrame:
    """Records with a condition matching ``pattern``, found through a stored index; the first search builds it."""
    store, order = _records_store(spark, source_dir), {**cs.INDEX_SORT, "search_rows": ["_id"]}
    if not store.exists("search_rows"):
        records = patient_records(spark, source_dir)
        store.write_all({**cs.condition_index(records.conditions), "search_rows": an.search_rows(records.summary())}, order)
    index = store.read_all(list(order))
    return get_patients(index["search_rows"], cs.patients_with_condition(index, pattern))


def condition_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients and percent per cardiovascular term."""
    return an.condition_prevalence(patient_records(spark, source_dir))


def top_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten commonest condition entries with share of the population."""
    return an.top_conditions(patient_records(spark, source_dir))


def organization_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top eight organizations by encounters, with mean claim and revenue."""
    return an.organization_utilization(patient_records(spark, source_dir))


def organization_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten organizations by revenue, with patients and encounters per patient."""
    return an.organization_efficiency(patient_records(spark, source_dir))


def high_cost_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-cost count and the five costliest patients."""
    return an.high_cost_patients(patient_records(spark, source_dir))


def extreme_cost_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five costliest patients above one million with chronic counts."""
    return an.extreme_cost_patients(patient_records(spark, source_dir))


def cost_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients and percent per lifetime-expense bracket."""
    return an.cost_distribution(patient_records(spark, source_dir))


def risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five patients by utilization and cost risk score."""
    return an.risk_scores(patient_records(spark, source_dir))


def chronic_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten patients by chronic condition entries, then expenses."""
    return an.chronic_burden(patient_records(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters and claims per month, earliest twelve months."""
    return an.monthly_trend(patient_records(spark, source_dir))


def demographics_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient count and mean age by gender with an overall row."""
    return an.demographics_by_gender(patient_records(spark, source_dir))


def frequent_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with more than fifty encounters at the watched hospital."""
    return an.frequent_visitors(patient_records(spark, source_dir))


def comorbidity_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Among Diabetes patients, how many also have Hypertension."""
    return an.comorbidity_overlap(patient_records(spark, source_dir))


def condition_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three commonest co-conditions of each primary condition."""
    return an.condition_cooccurrence(patient_records(spark, source_dir))


def multi_condition_cost_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean expenses of multi-chronic patients over the rest."""
    return an.multi_condition_cost_ratio(patient_records(spark, source_dir))


# ---------------------------------------------------------------- dashboard


def dashboard_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard snapshot computed from the records (not published)."""
    return db.dashboard_snapshot(patient_records(spark, source_dir))


def dashboard_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five busiest organizations of the snapshot and the member count."""
    return db.leaderboard(dashboard_snapshot(spark, source_dir), "departments", 5)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures for the executive dashboard."""
    records = patient_records(spark, source_dir)
    return db.executive_summary(records, db.dashboard_snapshot(records))


def headline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient, high-cost, hypertension and frequent-visitor counts."""
    return db.headline_metrics(patient_records(spark, source_dir))


def dashboard_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical, warning and frequent-visitor alerts."""
    records = patient_records(spark, source_dir)
    return db.dashboard_alerts(db.dashboard_snapshot(records), db.headline_metrics(records))


def report_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest organizations as one ordered JSON document."""
    report = an.organization_utilization(patient_records(spark, source_dir), k=5)
    return db.to_payload(report, "organization_utilization", "organizations",
                         [F.desc("encounters"), F.asc_nulls_last("organization")])


# ---------------------------------------------------------------- quality


def _model_inputs(spark: SparkSession, source_dir: str):
    staged = StagedExtracts(spark, source_dir)
    patients = mdl.build_patients(staged["patients"], co.candidate_patients(co.window_encounters(staged["encounters"])))
    candidates = mdl.model_encounter_candidates(staged["encounters"], patients)
    return staged, patients, candidates


def check_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windowed encounters of model patients whose stop precedes their start."""
    _, _, candidates = _model_inputs(spark, source_dir)
    return dq.check_time_order(candidates)


def check_appointment_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appointments that would carry a negative duration without the time-order quarantine."""
    staged, _, candidates = _model_inputs(spark, source_dir)
    return dq.check_appointment_duration(candidates, staged["organizations"], staged["providers"], staged["payers"])


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids occurring more than once in the staged parent extracts."""
    return dq.check_unique_keys(StagedExtracts(spark, source_dir))


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking the model's not-null and status rules, per table and column."""
    staged, patients, candidates = _model_inputs(spark, source_dir)
    encounters = mdl.build_encounters(candidates, staged["organizations"], staged["providers"], staged["payers"])
    ids = patients.select(F.col("patient_source_id").alias("patient"))
    inputs = {
        "organizations": mdl.build_organizations(staged["organizations"], encounters),
        "conditions": staged["conditions"].join(ids, "patient", "left_semi"),
        "procedures": staged["procedures"].join(ids, "patient", "left_semi"),
        "medications": staged["medications"].join(ids, "patient", "left_semi"),
        "appointments": mdl.derive_appointments(encounters),
    }
    return dq.check_column_rules(inputs)


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model text values longer than their column's limit, per table and column."""
    return dq.check_text_lengths(clinical_model(spark, source_dir))


def find_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign references in the raw extracts that name no parent."""
    return dq.find_orphans(StagedExtracts(spark, source_dir))


def _saved(spark: SparkSession, job: str, tables: tuple[str, ...] = mdl.MODEL_TABLES):
    """Writes changed model tables to a new folder, and returns the model with them once no link dangles."""
    store = TableStore(spark, f"{output_root(spark)}/{job}/{new_version()}")

    def save(model: mdl.ClinicalModel) -> mdl.ClinicalModel:
        store.write_all({name: model.tables()[name] for name in tables}, pl.TABLE_SORT)
        written = model.replace(**{name: store.read(name) for name in tables})
        dq.validate_links(written)
        return written

    return save


def delete_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purge deceased patients from the model, writing the new tables; returns per-table counts."""
    model = clinical_model(spark, source_dir)
    return dq.delete_cascade(model, dq.deceased_patients(model), _saved(spark, "delete_cascade")).report


def delete_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove one hospital, the radiologists and the payer of the uninsured, writing the new tables; returns per-table counts."""
    model = clinical_model(spark, source_dir)
    return dq.delete_parents(
        model,
        model.organizations.where(F.col("name") == "Riverbend General Hospital"),
        model.providers.where(F.col("speciality_group") == "Radiology / Imaging"),
        model.payers.where(F.col("name") == "No Insurance"), _saved(spark, "delete_parents")).report


def rekey_cascade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renumber organization keys densely, writing the rewritten tables; returns per-organization counts."""
    changed = ("organizations", "providers", "encounters", "appointments")
    return dq.rekey_cascade(spark, clinical_model(spark, source_dir), _saved(spark, "rekey_cascade", changed)).report


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient counts of the extract, the model and the records, with gaps."""
    return dq.reconcile_counts(StagedExtracts(spark, source_dir)["patients"], clinical_model(spark, source_dir),
                               patient_records(spark, source_dir).documents())


def check_model_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked, unlinked and orphaned rows per foreign key of the model, after loading it."""
    return dq.link_counts(pl.load_model(spark, source_dir, f"{output_root(spark)}/clinical_model").model)


# ---------------------------------------------------------------- utilization


def organization_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """All organization names by encounters, with patients, visits per patient and revenue."""
    return ut.organization_ranking(clinical_model(spark, source_dir))


def organization_activity_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """High, normal or low activity of every organization name."""
    return ut.organization_activity_levels(clinical_model(spark, source_dir))


def payer_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters, medications, claims and coverage per payer."""
    return ut.payer_utilization(clinical_model(spark, source_dir))


def readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient discharges per organization name, and how many led to another stay within 30 days."""
    return ut.readmissions(clinical_model(spark, source_dir))


def readmission_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of another stay within 30 days for discharges from July 2018 on, learned from those before June.

    The outcomes learned from are known by the end of June; the last discharges scored still have 30 days to follow.
    """
    encounters = clinical_model(spark, source_dir).encounters
    stays = ra.with_history(ra.discharges(encounters), encounters, F.lit(co.WINDOW_START).cast("date"))
    path = f"{output_root(spark)}/models/readmission/{new_version()}"
    ra.learn_risk(stays.where("stop < timestamp_ntz'2018-06-01'")).save(path)
    later = stays.where("stop >= timestamp_ntz'2018-07-01' and stop < timestamp_ntz'2018-12-02'")
    return ra.readmission_risk(LogisticRegressionModel.load(path), later)


def peak_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most encounters in progress at one moment per organization."""
    return ut.peak_occupancy(clinical_model(spark, source_dir))


# ---------------------------------------------------------------- loads and publishing


def load_clinical_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated full refresh of the ten-table model; returns rows per table."""
    return pl.load_model(spark, source_dir, f"{output_root(spark)}/clinical_model").counts


def load_cohort_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the model for the seeded 1000-patient cohort; returns rows per table."""
    return pl.load_model(spark, source_dir, f"{output_root(spark)}/cohort_model", co.COHORT_SIZE).counts


def publish_operational_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the operational dashboard record and return it."""
    model = clinical_model(spark, source_dir)
    store = TableStore(spark, f"{output_root(spark)}/published")
    return pl.publish_operational_metrics(model, build_patient_records(model), store)


def publish_analytics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the analytics summary record and return it."""
    store = TableStore(spark, f"{output_root(spark)}/published")
    return pl.publish_analytics_summary(patient_records(spark, source_dir), store).filter(
        F.col("_id") == db.ANALYTICS_SUMMARY_ID)


def refresh_dashboard_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and publish the dashboard snapshot (replace mode) and return it."""
    store = TableStore(spark, f"{output_root(spark)}/published")
    return pl.refresh_snapshot(patient_records(spark, source_dir), store, "replace")


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end refresh; returns the published snapshot."""
    return pl.nightly_refresh(spark, source_dir, f"{output_root(spark)}/nightly")


def export_fhir_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model patient's whole history as an HL7 FHIR R4 bundle, also written as compressed text files of one bundle a line."""
    resources = exchange.patient_resources(clinical_model(spark, source_dir), StagedExtracts(spark, source_dir))
    store = TableStore(spark, f"{output_root(spark)}/exchange")
    store.write("bundles", exchange.patient_bundles(resources))
    bundles = store.read("bundles", store.version)
    bundles.select("bundle").write.text(f"{output_root(spark)}/exchange/ndjson/{store.version}", compression="gzip")
    return bundles


# ---------------------------------------------------------------- coverage, patterns, stored summaries


def encounter_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model encounter's payer beside the payers whose coverage was in force when it started."""
    model = clinical_model(spark, source_dir)
    return coverage.encounter_coverage(model.encounters, model.payer_transitions)


def frequent_condition_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of conditions that a tenth of all model patients have together, with support and lift."""
    model = clinical_model(spark, source_dir)
    return patterns.frequent_condition_sets(model.patients, model.conditions)


def condition_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of diagnoses that a tenth of all model patients go through, with support and confidence."""
    model = clinical_model(spark, source_dir)
    return patterns.condition_sequences(model.patients, model.conditions)


def _stored_summary(spark: SparkSession, name: str, summary: DataFrame) -> DataFrame:
    """Commit a summary beside the published tables and read it back; what follows no longer needs its encounters."""
    store = TableStore(spark, f"{output_root(spark)}/summaries")
    store.write(name, summary)
    return store.read(name, store.version)


def rolling_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients of the day, week and 30 days up to each date, per department group and overall."""
    daily = _stored_summary(spark, "daily_patients", summaries.daily_patients(clinical_model(spark, source_dir).encounters))
    last = F.date_sub(F.lit(co.WINDOW_END).cast("date"), 1)
    return summaries.rolling_patients(daily, F.lit(co.WINDOW_START).cast("date"), last)


def stay_cost_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of stay and cost per organization, by month and by year."""
    model = clinical_model(spark, source_dir)
    monthly = _stored_summary(spark, "monthly_stays", summaries.monthly_stays(model.encounters, model.organizations))
    return summaries.stay_cost_percentiles(monthly)


# ---------------------------------------------------------------- live feed


def _events_path(source_dir: str) -> str:
    """The feed extract as a glob, which the file stream source accepts for a single file or a folder."""
    return f"{source_dir.rstrip('/')}/live_events[.]parquet"


def _feed_state(spark: SparkSession, name: str, source_dir: str, joined: str | None = None) -> live.FeedState:
    """Where a live query keeps its state.

    The next run goes on where this one stopped, unless files already read, or the extract ``joined`` to the
    events, have changed since: then it counts the whole feed again.
    """
    delivery = source_dir.rstrip("/")
    extract = [x for x in delivery_stamp(spark, delivery) if x[0] == f"{joined}.parquet"] if joined else []
    feed = hashlib.sha256("\0".join([delivery, *map(repr, extract)]).encode()).hexdigest()[:16]
    return live.FeedState(spark, f"{output_root(spark)}/live/{feed}/{name}", _events_path(source_dir))


def _run_live(spark: SparkSession, name: str, source_dir: str, counter, keys: list[str], joined: str | None = None) -> DataFrame:
    """Run one live counter over the feed until the present events are processed; return its totals."""
    state = _feed_state(spark, name, source_dir, joined)
    events = live.unique_events(live.read_event_stream(spark, _events_path(source_dir)))
    query, handle = live.run_counter(spark, name, counter(events), keys, state.folder)
    handle.awaitTermination()
    state.close()
    return query.totals()


def live_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot patient total plus streamed registrations, with the latest event time."""
    totals = _run_live(spark, "live_totals", source_dir, live.registration_totals, [])
    return live.live_totals_view(totals, dashboard_snapshot(spark, source_dir))


def live_organization_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot encounter counts per organization plus streamed encounter events."""
    orgs = StagedExtracts(spark, source_dir)["organizations"]
    totals = _run_live(spark, "live_organization_counts", source_dir,
                       lambda events: live.organization_encounter_counts(events, orgs), ["organization"], "organizations")
    return live.live_organization_view(totals, dashboard_snapshot(spark, source_dir))


def daily_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed encounter events per UTC day, per organization and overall."""
    totals = _run_live(spark, "daily_encounters", source_dir, live.daily_encounter_counts, ["day", "organization"])
    return live.daily_encounters_view(totals)


def hourly_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed encounter events per UTC hour, those that arrived a day after its end or later counted apart."""
    state = _feed_state(spark, "hourly_encounters", source_dir)
    log = hourly.run_hourly(spark, live.read_event_stream(spark, _events_path(source_dir)), state.folder)
    state.close()
    return log.totals()


def live_active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with an event in the last 24 hours of the live feed, with their latest one and how many."""
    state = _feed_state(spark, "live_active_patients", source_dir)
    patients = activity.run_activity(spark, live.read_event_stream(spark, _events_path(source_dir)), state.folder)
    state.close()
    return patients


def live_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five conditions: snapshot counts plus streamed diagnoses."""
    totals = _run_live(spark, "live_leaderboard", source_dir, live.diagnosis_counts, ["condition"])
    return live.live_leaderboard_view(totals, dashboard_snapshot(spark, source_dir))


def activity_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's encounters, active patients and per-organization activity from the live feed."""
    totals = live_totals(spark, source_dir)
    daily = daily_encounters(spark, source_dir)
    today = totals.select(live.utc_day(F.col("last_update")).alias("day"))
    return db.activity_status(daily, totals, today)
