SELECT dept_group AS department, count(*)::BIGINT AS num_encounters,
  CAST(((2 * COALESCE(sum(m), 0) * 10 + 60) // 120) / 10.0 AS DECIMAL(14,1)) AS total_hours,
  CASE WHEN count(m) > 0 THEN
    CAST(((2 * sum(m) * 100 + 60 * count(m)) // (120 * count(m))) / 100.0 AS DECIMAL(12,2))
  END AS avg_stay_hours
FROM (SELECT
        CASE WHEN lower(encounterclass) IN ('emergency', 'urgentcare') THEN 'Acute Care (ER/Urgent)'
             WHEN lower(encounterclass) = 'inpatient' THEN 'Inpatient / Acute'
             WHEN lower(encounterclass) = 'outpatient' THEN 'Outpatient Clinic'
             WHEN lower(encounterclass) = 'ambulatory' THEN 'Ambulatory / Clinic'
             WHEN lower(encounterclass) = 'wellness' THEN 'Primary / Preventive'
             ELSE 'Other / Unknown' END AS dept_group,
        CASE WHEN stop IS NOT NULL THEN CAST(trunc((epoch_us(stop) - epoch_us(start)) / 60000000) AS BIGINT) END AS m
      FROM (SELECT DISTINCT * FROM stg_encounters
            WHERE start >= TIMESTAMP '2017-01-01 00:00:00' AND start < TIMESTAMP '2019-01-01 00:00:00'
              AND patient IN (SELECT id FROM stg_patients
                              WHERE id IN (SELECT patient_source_id FROM m_candidates
                                           ORDER BY md5('7:' || patient_source_id), patient_source_id LIMIT 1000)))
      WHERE stop IS NULL OR stop >= start)
GROUP BY 1
