SELECT * FROM stg_encounters
WHERE start >= TIMESTAMP '2017-01-01 00:00:00' AND start < TIMESTAMP '2019-01-01 00:00:00'
  AND patient IN (SELECT patient_source_id FROM m_candidates
                  ORDER BY md5('7:' || patient_source_id), patient_source_id LIMIT 1000)
