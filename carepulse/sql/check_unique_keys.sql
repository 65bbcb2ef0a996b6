SELECT 'patients' AS table_name, id AS key_value, count(*)::BIGINT AS occurrences FROM stg_patients WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'organizations', id, count(*)::BIGINT FROM stg_organizations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'providers', id, count(*)::BIGINT FROM stg_providers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payers', id, count(*)::BIGINT FROM stg_payers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'encounters', id, count(*)::BIGINT FROM stg_encounters WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
