"""Model tables equal the DuckDB model on every column except surrogate keys."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from carepulse.plans import jobs
from carepulse.plans.oracles import with_shared

# (job, DuckDB expression, columns compared as named in the job's output)
CASES = {
    "patients": (jobs.build_patients, "SELECT id AS patient_source_id, * EXCLUDE (id) FROM m_patients",
                 ["patient_source_id", "birthdate", "deathdate", "first", "last", "gender", "zip", "lat",
                  "healthcare_expenses"]),
    "organizations": (jobs.build_organizations, "SELECT id AS org_source_id, * EXCLUDE (id) FROM m_organizations",
                      ["org_source_id", "name", "address", "city", "phone", "revenue", "utilization"]),
    "providers": (jobs.build_providers, "SELECT * FROM m_providers",
                  ["provider_source_id", "org_source_id", "name", "specialty", "speciality_group"]),
    "encounters": (jobs.build_encounters, "SELECT * FROM m_encounters",
                   ["encounter_source_id", "patient_source_id", "org_source_id", "provider_source_id",
                    "payer_source_id", "class", "dept_group", "code", "description", "start", "stop",
                    "base_encounter_cost", "total_claim_cost", "payer_coverage", "reason_code",
                    "reason_description"]),
    "appointments": (jobs.derive_appointments, "SELECT * FROM m_appointments",
                     ["encounter_source_id", "patient_source_id", "org_source_id", "provider_source_id",
                      "appointment_datetime", "duration_minutes", "appointment_class", "code", "description",
                      "reason_code", "reason_description", "status"]),
    "conditions": (jobs.build_conditions, "SELECT * FROM m_conditions",
                   ["patient_source_id", "encounter_source_id", "start", "stop", "code", "description"]),
    "procedures": (jobs.build_procedures, "SELECT * FROM m_procedures",
                   ["patient_source_id", "encounter_source_id", "procedure_date", "code", "description", "base_cost"]),
    "medications": (jobs.build_medications, "SELECT * FROM m_medications",
                    ["patient_source_id", "encounter_source_id", "start", "stop", "code", "description"]),
    "payer_transitions": (jobs.build_payer_transitions,
                          "SELECT patient AS patient_source_id, payer AS payer_source_id, * FROM m_payer_transitions",
                          ["patient_source_id", "payer_source_id", "start_year", "end_year", "ownership"]),
}


def _norm(v):
    return round(float(v), 6) if isinstance(v, decimal.Decimal) else v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", sorted(CASES))
def test_model_table_matches_duckdb(spark, data_root, folder, table):
    path = f"{data_root}/{folder}"
    job, select, cols = CASES[table]
    con = duckdb.connect()
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}/{f}')")
    expected = con.execute(with_shared(f"SELECT {', '.join(cols)} FROM ({select})")).fetchall()
    got = job(spark, path).select(*cols).collect()
    assert _rows(got) == _rows(expected)
