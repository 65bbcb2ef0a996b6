SELECT o.name AS organization, e.dept_group AS department, count(*)::BIGINT AS num_encounters,
  CAST(((2 * sum(e.h) * 10 + count(*)) // (2 * count(*))) / 10.0 AS DECIMAL(12,1)) AS avg_stay_hours
FROM (SELECT *, CAST(trunc((epoch_us(stop) - epoch_us(start)) / 3600000000) AS BIGINT) AS h
      FROM m_encounters WHERE stop IS NOT NULL) e
LEFT JOIN m_organizations o ON o.id = e.org_source_id
GROUP BY 1, 2
