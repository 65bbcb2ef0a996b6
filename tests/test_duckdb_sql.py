"""Each query with DuckDB SQL returns the same rows in Spark as in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest

from carepulse.plans import jobs
from carepulse.plans.oracles import oracle_sql

JOBS = {
    "candidate_patients": jobs.candidate_patients, "sample_cohort": jobs.sample_cohort,
    "cohort_encounters": jobs.cohort_encounters, "check_time_order": jobs.check_time_order,
    "check_unique_keys": jobs.check_unique_keys, "stage_patients": jobs.stage_patients,
    "stage_organizations": jobs.stage_organizations, "stage_providers": jobs.stage_providers,
    "stage_encounters": jobs.stage_encounters, "stage_conditions": jobs.stage_conditions,
    "stage_payer_transitions": jobs.stage_payer_transitions, "length_of_stay": jobs.length_of_stay,
    "top_diagnoses": jobs.top_diagnoses, "provider_workload": jobs.provider_workload,
    "above_average_providers": jobs.above_average_providers,
    "provider_daily_workload": jobs.provider_daily_workload,
    "department_utilization": jobs.department_utilization,
    "department_utilization_view": jobs.department_utilization_view,
    "organization_stays": jobs.organization_stays,
    "top_condition_descriptions": jobs.top_condition_descriptions, "patient_history": jobs.patient_history,
    "workload_concentration": jobs.workload_concentration, "cost_distribution": jobs.cost_distribution,
    "top_conditions": jobs.top_conditions, "condition_prevalence": jobs.condition_prevalence,
    "comorbidity_overlap": jobs.comorbidity_overlap, "frequent_visitors": jobs.frequent_visitors,
    "monthly_trend": jobs.monthly_trend, "demographics_by_gender": jobs.demographics_by_gender,
    "risk_scores": jobs.risk_scores, "chronic_burden": jobs.chronic_burden,
    "multi_condition_cost_ratio": jobs.multi_condition_cost_ratio,
    "organization_utilization": jobs.organization_utilization,
    "organization_efficiency": jobs.organization_efficiency, "search_conditions": jobs.search_conditions,
    "headline_metrics": jobs.headline_metrics, "find_orphans": jobs.find_orphans,
    "stage_payers": jobs.stage_payers, "stage_medications": jobs.stage_medications,
    "stage_procedures": jobs.stage_procedures, "stage_observations": jobs.stage_observations,
    "stage_allergies": jobs.stage_allergies, "check_appointment_duration": jobs.check_appointment_duration,
    "check_column_rules": jobs.check_column_rules,
    "patients_with_active_condition": jobs.patients_with_active_condition,
    "high_cost_patients": jobs.high_cost_patients, "extreme_cost_patients": jobs.extreme_cost_patients,
    "condition_cooccurrence": jobs.condition_cooccurrence, "dashboard_leaderboard": jobs.dashboard_leaderboard,
    "executive_summary": jobs.executive_summary, "daily_encounters": jobs.daily_encounters,
    "live_totals": jobs.live_totals, "live_organization_counts": jobs.live_organization_counts,
    "live_leaderboard": jobs.live_leaderboard, "activity_status": jobs.activity_status,
    "load_clinical_model": jobs.load_clinical_model, "rekey_cascade": jobs.rekey_cascade,
    "reconcile_counts": jobs.reconcile_counts, "refresh_dashboard_snapshot": jobs.refresh_dashboard_snapshot,
    "nightly_refresh": jobs.nightly_refresh,
    "department_utilization_cohort": jobs.department_utilization_cohort,
    "encounter_coverage": jobs.encounter_coverage, "indexed_condition_search": jobs.indexed_condition_search,
}


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _duckdb(folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def test_cohort_cap_applies_at_larger_scale(spark, data_root):
    path = f"{data_root}/sf0.1"
    assert jobs.candidate_patients(spark, path).count() > 1000
    assert jobs.sample_cohort(spark, path).count() == 1000
    df = jobs.department_utilization_cohort(spark, path)
    expected = _duckdb(path).execute(oracle_sql("department_utilization_cohort")).fetchall()
    assert _rows(df.collect()) == _rows(expected)
