SELECT DISTINCT id AS encounter_source_id,
  CAST(trunc((epoch_us(stop) - epoch_us(start)) / 60000000) AS INTEGER) AS duration_minutes,
  'negative_duration' AS rule
FROM m_encounter_candidates
WHERE (encounterclass IS NULL OR lower(encounterclass) IN ('ambulatory', 'outpatient', 'wellness', 'urgentcare', 'emergency'))
  AND (stop IS NULL OR trunc((epoch_us(stop) - epoch_us(start)) / 3600000000) <= 24)
  AND trunc((epoch_us(stop) - epoch_us(start)) / 60000000) < 0
