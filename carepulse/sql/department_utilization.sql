SELECT dept_group AS department, count(*)::BIGINT AS num_encounters,
  CAST(((2 * COALESCE(sum(m), 0) * 10 + 60) // 120) / 10.0 AS DECIMAL(14,1)) AS total_hours,
  CASE WHEN count(m) > 0 THEN
    CAST(((2 * sum(m) * 100 + 60 * count(m)) // (120 * count(m))) / 100.0 AS DECIMAL(12,2))
  END AS avg_stay_hours
FROM (SELECT dept_group,
        CASE WHEN stop IS NOT NULL THEN CAST(trunc((epoch_us(stop) - epoch_us(start)) / 60000000) AS BIGINT) END AS m
      FROM m_encounters)
GROUP BY 1
