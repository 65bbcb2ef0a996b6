SELECT e.dept_group AS department, count(DISTINCT e.encounter_source_id)::BIGINT AS num_encounters,
  count(DISTINCT a.encounter_source_id)::BIGINT AS num_appointments,
  CAST(((2 * COALESCE(sum(e.m), 0) * 10 + 60) // 120) / 10.0 AS DECIMAL(14,1)) AS total_encounter_hours,
  CASE WHEN count(e.m) > 0 THEN
    CAST(((2 * sum(e.m) * 100 + 60 * count(e.m)) // (120 * count(e.m))) / 100.0 AS DECIMAL(12,2))
  END AS avg_stay_hours
FROM (SELECT dept_group, encounter_source_id,
        CASE WHEN stop IS NOT NULL THEN CAST(trunc((epoch_us(stop) - epoch_us(start)) / 60000000) AS BIGINT) END AS m
      FROM m_encounters) e
LEFT JOIN m_appointments a ON a.encounter_source_id = e.encounter_source_id
GROUP BY 1
