SELECT 'patients' AS table_name, count(*)::BIGINT AS rows FROM m_patients
UNION ALL SELECT 'organizations', count(*)::BIGINT FROM m_organizations
UNION ALL SELECT 'providers', count(*)::BIGINT FROM m_providers
UNION ALL SELECT 'payers', count(*)::BIGINT FROM stg_payers
UNION ALL SELECT 'encounters', count(*)::BIGINT FROM m_encounters
UNION ALL SELECT 'appointments', count(*)::BIGINT FROM m_appointments
UNION ALL SELECT 'conditions', count(*)::BIGINT FROM m_conditions
UNION ALL SELECT 'procedures', count(*)::BIGINT FROM m_procedures
UNION ALL SELECT 'medications', count(*)::BIGINT FROM m_medications
UNION ALL SELECT 'payer_transitions', count(*)::BIGINT FROM m_payer_transitions
