SELECT patient_source_id FROM m_candidates
