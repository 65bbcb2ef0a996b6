SELECT (SELECT count(DISTINCT id) FROM stg_patients)::BIGINT AS source_patients,
  (SELECT count(*) FROM m_patients)::BIGINT AS model_patients,
  (SELECT count(*) FROM r_people)::BIGINT AS documents,
  (SELECT count(*) FROM m_patients WHERE id NOT IN (SELECT _id FROM r_people))::BIGINT AS missing_documents,
  (SELECT count(*) FROM r_people WHERE _id NOT IN (SELECT id FROM m_patients))::BIGINT AS extra_documents
