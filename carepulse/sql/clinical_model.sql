-- The clinical model in DuckDB SQL over the staged extracts: every window
-- candidate, time-order quarantine, parents resolved, appointments derived,
-- lifetime conditions linked to model encounters.  CTE list without WITH.
m_candidates AS (
  SELECT DISTINCT patient AS patient_source_id FROM stg_encounters
  WHERE start >= TIMESTAMP '2017-01-01 00:00:00' AND start < TIMESTAMP '2019-01-01 00:00:00' AND patient IS NOT NULL
),
m_patients AS (
  SELECT * FROM stg_patients WHERE id IN (SELECT patient_source_id FROM m_candidates)
),
m_encounter_candidates AS (
  SELECT DISTINCT * FROM stg_encounters
  WHERE start >= TIMESTAMP '2017-01-01 00:00:00' AND start < TIMESTAMP '2019-01-01 00:00:00'
    AND patient IN (SELECT id FROM m_patients)
),
m_encounters AS (
  SELECT id AS encounter_source_id, patient AS patient_source_id,
    CASE WHEN organization IN (SELECT id FROM stg_organizations WHERE id IS NOT NULL) THEN organization END AS org_source_id,
    CASE WHEN provider IN (SELECT id FROM stg_providers WHERE id IS NOT NULL) THEN provider END AS provider_source_id,
    CASE WHEN payer IN (SELECT id FROM stg_payers WHERE id IS NOT NULL) THEN payer END AS payer_source_id,
    encounterclass AS class,
    CASE WHEN lower(encounterclass) IN ('emergency', 'urgentcare') THEN 'Acute Care (ER/Urgent)'
         WHEN lower(encounterclass) = 'inpatient' THEN 'Inpatient / Acute'
         WHEN lower(encounterclass) = 'outpatient' THEN 'Outpatient Clinic'
         WHEN lower(encounterclass) = 'ambulatory' THEN 'Ambulatory / Clinic'
         WHEN lower(encounterclass) = 'wellness' THEN 'Primary / Preventive'
         ELSE 'Other / Unknown' END AS dept_group,
    code, description, start, stop, base_encounter_cost, total_claim_cost, payer_coverage,
    reasoncode AS reason_code, reasondescription AS reason_description
  FROM m_encounter_candidates
  WHERE stop IS NULL OR stop >= start
),
m_organizations AS (
  SELECT * FROM stg_organizations WHERE id IN (SELECT org_source_id FROM m_encounters) AND name IS NOT NULL
),
m_providers AS (
  SELECT id AS provider_source_id, name,
    CASE WHEN organization IN (SELECT id FROM m_organizations) THEN organization END AS org_source_id,
    speciality AS specialty,
    CASE WHEN contains(lower(speciality), 'pediatric') THEN 'Pediatrics'
         WHEN contains(lower(speciality), 'cardio') THEN 'Cardiology'
         WHEN contains(lower(speciality), 'oncology') THEN 'Oncology'
         WHEN contains(lower(speciality), 'gastroenterology') THEN 'Gastroenterology'
         WHEN contains(lower(speciality), 'neurology') THEN 'Neurology'
         WHEN lower(speciality) IN ('psychiatry', 'clinical psychologist', 'clinical social worker') THEN 'Mental Health'
         WHEN lower(speciality) IN ('family practice', 'general practice', 'internal medicine') THEN 'Primary Care / General'
         WHEN lower(speciality) = 'emergency medicine' THEN 'Emergency Medicine'
         WHEN contains(lower(speciality), 'critical care') THEN 'Critical Care / ICU'
         WHEN contains(lower(speciality), 'radiology') OR contains(lower(speciality), 'nuclear medicine') THEN 'Radiology / Imaging'
         ELSE 'Other / Unknown' END AS speciality_group
  FROM stg_providers WHERE id IN (SELECT provider_source_id FROM m_encounters)
),
m_appointments AS (
  SELECT encounter_source_id, patient_source_id, org_source_id, provider_source_id,
    start AS appointment_datetime,
    CAST(trunc((epoch_us(stop) - epoch_us(start)) / 60000000) AS INTEGER) AS duration_minutes,
    class AS appointment_class, code, description, reason_code, reason_description, 'completed' AS status
  FROM m_encounters
  WHERE (class IS NULL OR lower(class) IN ('ambulatory', 'outpatient', 'wellness', 'urgentcare', 'emergency'))
    AND (stop IS NULL OR trunc((epoch_us(stop) - epoch_us(start)) / 3600000000) <= 24)
),
m_conditions AS (
  SELECT patient AS patient_source_id,
    CASE WHEN encounter IN (SELECT encounter_source_id FROM m_encounters) THEN encounter END AS encounter_source_id,
    start, stop, code, description
  FROM stg_conditions
  WHERE patient IN (SELECT id FROM m_patients) AND code IS NOT NULL AND description IS NOT NULL
),
m_procedures AS (
  SELECT patient AS patient_source_id,
    CASE WHEN encounter IN (SELECT encounter_source_id FROM m_encounters) THEN encounter END AS encounter_source_id,
    date AS procedure_date, code, description, base_cost
  FROM stg_procedures
  WHERE patient IN (SELECT id FROM m_patients) AND code IS NOT NULL AND description IS NOT NULL
),
m_medications AS (
  SELECT patient AS patient_source_id,
    CASE WHEN encounter IN (SELECT encounter_source_id FROM m_encounters) THEN encounter END AS encounter_source_id,
    start, stop, code, description
  FROM stg_medications
  WHERE patient IN (SELECT id FROM m_patients) AND code IS NOT NULL AND description IS NOT NULL
),
m_payer_transitions AS (
  SELECT * FROM stg_payer_transitions
  WHERE patient IN (SELECT id FROM m_patients) AND payer IN (SELECT id FROM stg_payers WHERE id IS NOT NULL)
),
r_people AS (
  SELECT id AS _id, first, last, gender, COALESCE(healthcare_expenses, 0) AS expenses,
    date_sub('year', birthdate, DATE '2019-01-01') AS age
  FROM m_patients
),
r_encounters AS (
  SELECT e.patient_source_id AS _id, e.start, o.name AS organization,
    COALESCE(e.total_claim_cost, 0) AS claim
  FROM m_encounters e LEFT JOIN m_organizations o ON o.id = e.org_source_id
),
r_conditions AS (
  SELECT patient_source_id AS _id, description, code, start, stop IS NULL AS is_active FROM m_conditions
),
r_active AS (
  SELECT _id, list(description ORDER BY start DESC NULLS LAST, description DESC, code DESC) AS active_conditions
  FROM r_conditions WHERE is_active GROUP BY _id
),
r_summary AS (
  SELECT p.*, CAST(COALESCE(e.n, 0) AS INTEGER) AS total_encounters, CAST(COALESCE(c.n, 0) AS INTEGER) AS total_conditions
  FROM r_people p
  LEFT JOIN (SELECT _id, count(*) AS n FROM r_encounters GROUP BY 1) e ON e._id = p._id
  LEFT JOIN (SELECT _id, count(*) AS n FROM r_conditions GROUP BY 1) c ON c._id = p._id
),
d_departments AS (
  SELECT organization AS member, count(*)::BIGINT AS value FROM r_encounters WHERE organization IS NOT NULL
  GROUP BY 1 ORDER BY value DESC, member LIMIT 15
),
d_top_conditions AS (
  SELECT description AS member, count(*)::BIGINT AS value FROM r_conditions GROUP BY 1 ORDER BY value DESC, member LIMIT 20
)
