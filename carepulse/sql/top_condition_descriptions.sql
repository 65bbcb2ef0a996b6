SELECT description, count(*)::BIGINT AS occurrences
FROM m_conditions GROUP BY 1 ORDER BY occurrences DESC, description LIMIT 10
