SELECT o.name AS department, count(*)::BIGINT AS num_encounters, avg(e.h)::DOUBLE AS avg_stay_hours
FROM (SELECT org_source_id, CAST(trunc((epoch_us(stop) - epoch_us(start)) / 3600000000) AS BIGINT) AS h
      FROM m_encounters WHERE stop IS NOT NULL) e
JOIN m_organizations o ON o.id = e.org_source_id
GROUP BY 1
