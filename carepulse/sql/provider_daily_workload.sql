SELECT provider_source_id, CAST(appointment_datetime AS DATE) AS appt_date, count(*)::BIGINT AS num_appointments,
  COALESCE(sum(duration_minutes), 0)::BIGINT AS total_minutes,
  CASE WHEN count(duration_minutes) > 0 THEN
    CAST(((2 * sum(duration_minutes) * 10 + count(duration_minutes)) // (2 * count(duration_minutes))) / 10.0 AS DECIMAL(12,1))
  END AS avg_minutes
FROM m_appointments
WHERE provider_source_id = (SELECT provider_source_id FROM m_appointments WHERE provider_source_id IS NOT NULL
                            GROUP BY 1 ORDER BY count(*) DESC, provider_source_id LIMIT 1)
  AND appointment_datetime >= TIMESTAMP '2017-01-01 00:00:00' AND appointment_datetime < TIMESTAMP '2019-01-01 00:00:00'
GROUP BY 1, 2
