SELECT * FROM (
  SELECT 'organizations' AS table_name, 'name' AS column_name, (count(*) FILTER (WHERE name IS NULL))::BIGINT AS rows
  FROM stg_organizations WHERE id IN (SELECT org_source_id FROM m_encounters)
  UNION ALL SELECT 'conditions', 'code', (count(*) FILTER (WHERE code IS NULL))::BIGINT FROM stg_conditions WHERE patient IN (SELECT id FROM m_patients)
  UNION ALL SELECT 'conditions', 'description', (count(*) FILTER (WHERE description IS NULL))::BIGINT FROM stg_conditions WHERE patient IN (SELECT id FROM m_patients)
  UNION ALL SELECT 'procedures', 'code', (count(*) FILTER (WHERE code IS NULL))::BIGINT FROM stg_procedures WHERE patient IN (SELECT id FROM m_patients)
  UNION ALL SELECT 'procedures', 'description', (count(*) FILTER (WHERE description IS NULL))::BIGINT FROM stg_procedures WHERE patient IN (SELECT id FROM m_patients)
  UNION ALL SELECT 'medications', 'code', (count(*) FILTER (WHERE code IS NULL))::BIGINT FROM stg_medications WHERE patient IN (SELECT id FROM m_patients)
  UNION ALL SELECT 'medications', 'description', (count(*) FILTER (WHERE description IS NULL))::BIGINT FROM stg_medications WHERE patient IN (SELECT id FROM m_patients)
  UNION ALL SELECT 'appointments', 'status', (count(*) FILTER (WHERE status NOT IN ('scheduled', 'completed', 'cancelled', 'no_show')))::BIGINT FROM m_appointments
) WHERE rows > 0
