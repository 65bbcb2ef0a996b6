SELECT g.provider_source_id, p.name AS provider_name, p.speciality_group, g.n::BIGINT AS num_appointments,
  g.tm::BIGINT AS total_minutes
FROM (SELECT provider_source_id, count(*) AS n, COALESCE(sum(duration_minutes), 0) AS tm
      FROM m_appointments GROUP BY 1) g
JOIN m_providers p ON p.provider_source_id = g.provider_source_id
WHERE g.n * (SELECT count(*) FROM (SELECT provider_source_id FROM m_appointments GROUP BY 1))
      > (SELECT count(*) FROM m_appointments)
