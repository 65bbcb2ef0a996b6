SELECT 'encounters' AS child_table, 'patient' AS fk_column, NULLIF(patient, '') AS missing_value, count(*)::BIGINT AS rows
FROM encounters WHERE NULLIF(patient, '') IS NOT NULL
  AND NULLIF(patient, '') NOT IN (SELECT NULLIF(id, '') FROM patients WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'conditions' AS child_table, 'patient' AS fk_column, NULLIF(patient, '') AS missing_value, count(*)::BIGINT AS rows
FROM conditions WHERE NULLIF(patient, '') IS NOT NULL
  AND NULLIF(patient, '') NOT IN (SELECT NULLIF(id, '') FROM patients WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'clinical_procedures' AS child_table, 'patient' AS fk_column, NULLIF(patient, '') AS missing_value, count(*)::BIGINT AS rows
FROM clinical_procedures WHERE NULLIF(patient, '') IS NOT NULL
  AND NULLIF(patient, '') NOT IN (SELECT NULLIF(id, '') FROM patients WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'medications' AS child_table, 'patient' AS fk_column, NULLIF(patient, '') AS missing_value, count(*)::BIGINT AS rows
FROM medications WHERE NULLIF(patient, '') IS NOT NULL
  AND NULLIF(patient, '') NOT IN (SELECT NULLIF(id, '') FROM patients WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'payer_transitions' AS child_table, 'patient' AS fk_column, NULLIF(patient, '') AS missing_value, count(*)::BIGINT AS rows
FROM payer_transitions WHERE NULLIF(patient, '') IS NOT NULL
  AND NULLIF(patient, '') NOT IN (SELECT NULLIF(id, '') FROM patients WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'observations' AS child_table, 'patient' AS fk_column, NULLIF(patient, '') AS missing_value, count(*)::BIGINT AS rows
FROM observations WHERE NULLIF(patient, '') IS NOT NULL
  AND NULLIF(patient, '') NOT IN (SELECT NULLIF(id, '') FROM patients WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'allergies' AS child_table, 'patient' AS fk_column, NULLIF(patient, '') AS missing_value, count(*)::BIGINT AS rows
FROM allergies WHERE NULLIF(patient, '') IS NOT NULL
  AND NULLIF(patient, '') NOT IN (SELECT NULLIF(id, '') FROM patients WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'conditions' AS child_table, 'encounter' AS fk_column, NULLIF(encounter, '') AS missing_value, count(*)::BIGINT AS rows
FROM conditions WHERE NULLIF(encounter, '') IS NOT NULL
  AND NULLIF(encounter, '') NOT IN (SELECT NULLIF(id, '') FROM encounters WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'clinical_procedures' AS child_table, 'encounter' AS fk_column, NULLIF(encounter, '') AS missing_value, count(*)::BIGINT AS rows
FROM clinical_procedures WHERE NULLIF(encounter, '') IS NOT NULL
  AND NULLIF(encounter, '') NOT IN (SELECT NULLIF(id, '') FROM encounters WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'medications' AS child_table, 'encounter' AS fk_column, NULLIF(encounter, '') AS missing_value, count(*)::BIGINT AS rows
FROM medications WHERE NULLIF(encounter, '') IS NOT NULL
  AND NULLIF(encounter, '') NOT IN (SELECT NULLIF(id, '') FROM encounters WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'observations' AS child_table, 'encounter' AS fk_column, NULLIF(encounter, '') AS missing_value, count(*)::BIGINT AS rows
FROM observations WHERE NULLIF(encounter, '') IS NOT NULL
  AND NULLIF(encounter, '') NOT IN (SELECT NULLIF(id, '') FROM encounters WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'allergies' AS child_table, 'encounter' AS fk_column, NULLIF(encounter, '') AS missing_value, count(*)::BIGINT AS rows
FROM allergies WHERE NULLIF(encounter, '') IS NOT NULL
  AND NULLIF(encounter, '') NOT IN (SELECT NULLIF(id, '') FROM encounters WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'encounters' AS child_table, 'organization' AS fk_column, NULLIF(organization, '') AS missing_value, count(*)::BIGINT AS rows
FROM encounters WHERE NULLIF(organization, '') IS NOT NULL
  AND NULLIF(organization, '') NOT IN (SELECT NULLIF(id, '') FROM organizations WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'providers' AS child_table, 'organization' AS fk_column, NULLIF(organization, '') AS missing_value, count(*)::BIGINT AS rows
FROM providers WHERE NULLIF(organization, '') IS NOT NULL
  AND NULLIF(organization, '') NOT IN (SELECT NULLIF(id, '') FROM organizations WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'encounters' AS child_table, 'provider' AS fk_column, NULLIF(provider, '') AS missing_value, count(*)::BIGINT AS rows
FROM encounters WHERE NULLIF(provider, '') IS NOT NULL
  AND NULLIF(provider, '') NOT IN (SELECT NULLIF(id, '') FROM providers WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'encounters' AS child_table, 'payer' AS fk_column, NULLIF(payer, '') AS missing_value, count(*)::BIGINT AS rows
FROM encounters WHERE NULLIF(payer, '') IS NOT NULL
  AND NULLIF(payer, '') NOT IN (SELECT NULLIF(id, '') FROM payers WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'medications' AS child_table, 'payer' AS fk_column, NULLIF(payer, '') AS missing_value, count(*)::BIGINT AS rows
FROM medications WHERE NULLIF(payer, '') IS NOT NULL
  AND NULLIF(payer, '') NOT IN (SELECT NULLIF(id, '') FROM payers WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'payer_transitions' AS child_table, 'payer' AS fk_column, NULLIF(payer, '') AS missing_value, count(*)::BIGINT AS rows
FROM payer_transitions WHERE NULLIF(payer, '') IS NOT NULL
  AND NULLIF(payer, '') NOT IN (SELECT NULLIF(id, '') FROM payers WHERE NULLIF(id, '') IS NOT NULL)
GROUP BY 3
