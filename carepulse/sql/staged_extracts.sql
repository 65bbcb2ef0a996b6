-- Staged extracts in DuckDB SQL: the same typing and cleaning rules as the
-- staging operator, written out per column.  CTE list without WITH.
stg_patients AS (
  SELECT NULLIF(id, '') AS id,
    CASE WHEN regexp_full_match(NULLIF(birthdate, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birthdate AS DATE) END AS birthdate,
    CASE WHEN regexp_full_match(NULLIF(deathdate, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(deathdate AS DATE) END AS deathdate,
    NULLIF(ssn, '') AS ssn, NULLIF(drivers, '') AS drivers, NULLIF(passport, '') AS passport, NULLIF(prefix, '') AS prefix,
    NULLIF(regexp_replace(NULLIF(first, ''), '[0-9]+$', ''), '') AS first,
    NULLIF(regexp_replace(NULLIF(last, ''), '[0-9]+$', ''), '') AS last,
    NULLIF(suffix, '') AS suffix,
    NULLIF(regexp_replace(NULLIF(maiden, ''), '[0-9]+$', ''), '') AS maiden,
    NULLIF(marital, '') AS marital, NULLIF(race, '') AS race, NULLIF(ethnicity, '') AS ethnicity, NULLIF(gender, '') AS gender,
    NULLIF(birthplace, '') AS birthplace, NULLIF(address, '') AS address, NULLIF(city, '') AS city, NULLIF(state, '') AS state,
    NULLIF(county, '') AS county, NULLIF(zip, '') AS zip,
    TRY_CAST(NULLIF(lat, '') AS DECIMAL(9,6)) AS lat, TRY_CAST(NULLIF(lon, '') AS DECIMAL(9,6)) AS lon,
    TRY_CAST(NULLIF(healthcare_expenses, '') AS DECIMAL(14,2)) AS healthcare_expenses,
    TRY_CAST(NULLIF(healthcare_coverage, '') AS DECIMAL(14,2)) AS healthcare_coverage
  FROM patients
),
stg_organizations AS (
  SELECT NULLIF(id, '') AS id,
    CASE WHEN regexp_matches(NULLIF(name, ''), '(?i)^PCP[0-9]') THEN NULLIF(name, '')
         ELSE array_to_string(list_transform(string_split(lower(NULLIF(name, '')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS name,
    array_to_string(list_transform(string_split(lower(NULLIF(address, '')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS address,
    array_to_string(list_transform(string_split(lower(NULLIF(city, '')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS city,
    NULLIF(state, '') AS state, NULLIF(zip, '') AS zip,
    TRY_CAST(NULLIF(lat, '') AS DECIMAL(9,6)) AS lat, TRY_CAST(NULLIF(lon, '') AS DECIMAL(9,6)) AS lon,
    CASE WHEN length(regexp_replace(NULLIF(phone, ''), '[^0-9]', '', 'g')) = 10
         THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 1, 3) || '-' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 4, 3) || '-' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 7, 4)
         ELSE regexp_replace(NULLIF(phone, ''), '[^0-9]', '', 'g') END AS phone,
    TRY_CAST(NULLIF(revenue, '') AS DECIMAL(16,2)) AS revenue, TRY_CAST(NULLIF(utilization, '') AS DECIMAL(9,2)) AS utilization
  FROM organizations
),
stg_providers AS (
  SELECT NULLIF(id, '') AS id, NULLIF(organization, '') AS organization,
    NULLIF(array_to_string(list_transform(string_split(lower(replace(regexp_replace(NULLIF(name, ''), '[0-9]', '', 'g'), '_', ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' '), '') AS name,
    NULLIF(gender, '') AS gender,
    array_to_string(list_transform(string_split(lower(replace(NULLIF(speciality, ''), '_', ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS speciality,
    array_to_string(list_transform(string_split(lower(replace(NULLIF(address, ''), '_', ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS address,
    array_to_string(list_transform(string_split(lower(replace(NULLIF(city, ''), '_', ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS city,
    NULLIF(state, '') AS state, NULLIF(zip, '') AS zip,
    TRY_CAST(NULLIF(lat, '') AS DECIMAL(9,6)) AS lat, TRY_CAST(NULLIF(lon, '') AS DECIMAL(9,6)) AS lon,
    TRY_CAST(NULLIF(utilization, '') AS DECIMAL(6,2)) AS utilization
  FROM providers
),
stg_payers AS (
  SELECT NULLIF(id, '') AS id,
    CASE WHEN lower(NULLIF(name, '')) = 'no_insurance' THEN 'No Insurance'
         WHEN NULLIF(name, '') = 'UnitedHealthcare' THEN 'United Healthcare'
         ELSE array_to_string(list_transform(string_split(lower(replace(NULLIF(name, ''), '_', ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS name,
    NULLIF(address, '') AS address, NULLIF(city, '') AS city, NULLIF(state_headquartered, '') AS state_headquartered, NULLIF(zip, '') AS zip, NULLIF(phone, '') AS phone,
    TRY_CAST(NULLIF(amount_covered, '') AS DECIMAL(16,2)) AS amount_covered,
    TRY_CAST(NULLIF(amount_uncovered, '') AS DECIMAL(16,2)) AS amount_uncovered,
    TRY_CAST(NULLIF(revenue, '') AS DECIMAL(16,2)) AS revenue,
    CASE WHEN regexp_full_match(NULLIF(covered_encounters, ''), '[+-]?[0-9]+') THEN TRY_CAST(covered_encounters AS BIGINT) END AS covered_encounters,
    CASE WHEN regexp_full_match(NULLIF(uncovered_encounters, ''), '[+-]?[0-9]+') THEN TRY_CAST(uncovered_encounters AS BIGINT) END AS uncovered_encounters,
    CASE WHEN regexp_full_match(NULLIF(covered_medications, ''), '[+-]?[0-9]+') THEN TRY_CAST(covered_medications AS BIGINT) END AS covered_medications,
    CASE WHEN regexp_full_match(NULLIF(uncovered_medications, ''), '[+-]?[0-9]+') THEN TRY_CAST(uncovered_medications AS BIGINT) END AS uncovered_medications,
    CASE WHEN regexp_full_match(NULLIF(covered_procedures, ''), '[+-]?[0-9]+') THEN TRY_CAST(covered_procedures AS BIGINT) END AS covered_procedures,
    CASE WHEN regexp_full_match(NULLIF(uncovered_procedures, ''), '[+-]?[0-9]+') THEN TRY_CAST(uncovered_procedures AS BIGINT) END AS uncovered_procedures,
    CASE WHEN regexp_full_match(NULLIF(covered_immunizations, ''), '[+-]?[0-9]+') THEN TRY_CAST(covered_immunizations AS BIGINT) END AS covered_immunizations,
    CASE WHEN regexp_full_match(NULLIF(uncovered_immunizations, ''), '[+-]?[0-9]+') THEN TRY_CAST(uncovered_immunizations AS BIGINT) END AS uncovered_immunizations,
    CASE WHEN regexp_full_match(NULLIF(unique_customers, ''), '[+-]?[0-9]+') THEN TRY_CAST(unique_customers AS BIGINT) END AS unique_customers,
    TRY_CAST(NULLIF(qols_avg, '') AS DECIMAL(6,3)) AS qols_avg,
    CASE WHEN regexp_full_match(NULLIF(member_months, ''), '[+-]?[0-9]+') THEN TRY_CAST(member_months AS BIGINT) END AS member_months
  FROM payers
),
stg_encounters AS (
  SELECT NULLIF(id, '') AS id,
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(start, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(start, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS start,
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(stop, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(stop, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS stop,
    NULLIF(patient, '') AS patient, NULLIF(organization, '') AS organization, NULLIF(provider, '') AS provider,
    NULLIF(payer, '') AS payer, NULLIF(encounterclass, '') AS encounterclass, NULLIF(code, '') AS code,
    NULLIF(description, '') AS description,
    TRY_CAST(NULLIF(base_encounter_cost, '') AS DECIMAL(14,2)) AS base_encounter_cost,
    TRY_CAST(NULLIF(total_claim_cost, '') AS DECIMAL(14,2)) AS total_claim_cost,
    TRY_CAST(NULLIF(payer_coverage, '') AS DECIMAL(14,2)) AS payer_coverage,
    NULLIF(reasoncode, '') AS reasoncode, NULLIF(reasondescription, '') AS reasondescription
  FROM encounters
),
stg_conditions AS (
  SELECT
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(start, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(start, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS start,
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(stop, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(stop, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS stop,
    NULLIF(patient, '') AS patient, NULLIF(encounter, '') AS encounter, NULLIF(code, '') AS code,
    NULLIF(description, '') AS description
  FROM conditions
),
stg_payer_transitions AS (
  SELECT NULLIF(patient, '') AS patient,
    CASE WHEN regexp_full_match(NULLIF(start_year, ''), '[+-]?[0-9]+') THEN TRY_CAST(start_year AS INTEGER) END AS start_year,
    CASE WHEN regexp_full_match(NULLIF(end_year, ''), '[+-]?[0-9]+') THEN TRY_CAST(end_year AS INTEGER) END AS end_year,
    NULLIF(payer, '') AS payer, NULLIF(ownership, '') AS ownership
  FROM payer_transitions
),
stg_medications AS (
  SELECT
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(start, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(start, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS start,
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(stop, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(stop, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS stop,
    NULLIF(patient, '') AS patient,
    NULLIF(payer, '') AS payer,
    NULLIF(encounter, '') AS encounter,
    NULLIF(code, '') AS code,
    NULLIF(description, '') AS description,
    TRY_CAST(NULLIF(base_cost, '') AS DECIMAL(14,2)) AS base_cost,
    TRY_CAST(NULLIF(payer_coverage, '') AS DECIMAL(14,2)) AS payer_coverage,
    CASE WHEN regexp_full_match(NULLIF(dispenses, ''), '[+-]?[0-9]+') THEN TRY_CAST(dispenses AS INTEGER) END AS dispenses,
    TRY_CAST(NULLIF(totalcost, '') AS DECIMAL(14,2)) AS totalcost,
    NULLIF(reasoncode, '') AS reasoncode,
    NULLIF(reasondescription, '') AS reasondescription
  FROM medications
),
stg_procedures AS (
  SELECT
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(date, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(date, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS date,
    NULLIF(patient, '') AS patient,
    NULLIF(encounter, '') AS encounter,
    NULLIF(code, '') AS code,
    NULLIF(description, '') AS description,
    TRY_CAST(NULLIF(base_cost, '') AS DECIMAL(14,2)) AS base_cost,
    NULLIF(reasoncode, '') AS reasoncode,
    NULLIF(reasondescription, '') AS reasondescription
  FROM clinical_procedures
),
stg_observations AS (
  SELECT
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(date, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(date, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS date,
    NULLIF(patient, '') AS patient,
    NULLIF(encounter, '') AS encounter,
    NULLIF(code, '') AS code,
    NULLIF(description, '') AS description,
    NULLIF(value, '') AS value,
    NULLIF(units, '') AS units,
    NULLIF(type, '') AS type
  FROM observations
),
stg_allergies AS (
  SELECT
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(start, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(start, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END::DATE AS start,
    CASE WHEN regexp_full_match(replace(replace(split_part(NULLIF(stop, ''), '.', 1), 'T', ' '), 'Z', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(replace(split_part(stop, '.', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) END::DATE AS stop,
    NULLIF(patient, '') AS patient,
    NULLIF(encounter, '') AS encounter,
    NULLIF(code, '') AS code,
    NULLIF(description, '') AS description
  FROM allergies
)
