SELECT p.id AS patient_source_id, p.first, p.last, e.encounter_source_id, e.start, e.class,
  c.code AS condition_code, c.description AS condition_description
FROM m_patients p
JOIN m_encounters e ON e.patient_source_id = p.id
JOIN m_conditions c ON c.encounter_source_id = e.encounter_source_id
WHERE p.id = (SELECT patient_source_id FROM m_encounters GROUP BY 1 ORDER BY count(*) DESC, patient_source_id LIMIT 1)
