SELECT patient_source_id FROM m_candidates
ORDER BY md5('7:' || patient_source_id), patient_source_id
LIMIT 1000
