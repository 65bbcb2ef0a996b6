SELECT a.provider_source_id, p.name AS provider_name, a.org_source_id, count(*)::BIGINT AS num_appointments,
  COALESCE(sum(a.duration_minutes), 0)::BIGINT AS total_minutes,
  CASE WHEN count(a.duration_minutes) > 0 THEN
    CAST(((2 * sum(a.duration_minutes) * 10 + count(a.duration_minutes)) // (2 * count(a.duration_minutes))) / 10.0 AS DECIMAL(12,1))
  END AS avg_minutes_per_appt
FROM m_appointments a JOIN m_providers p ON p.provider_source_id = a.provider_source_id
GROUP BY 1, 2, 3
ORDER BY num_appointments DESC, a.provider_source_id, a.org_source_id NULLS FIRST
LIMIT 10
