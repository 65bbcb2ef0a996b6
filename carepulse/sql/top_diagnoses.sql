SELECT code, description, count(*)::BIGINT AS num_cases
FROM m_conditions WHERE encounter_source_id IS NOT NULL
GROUP BY 1, 2 ORDER BY num_cases DESC, code, description LIMIT 10
