SELECT encounter_source_id, start, payer_source_id, payers_in_force,
  CASE WHEN payer_source_id IS NOT NULL THEN list_contains(payers_in_force, payer_source_id) END AS covered
FROM (
  SELECT e.encounter_source_id, e.start, e.payer_source_id,
    coalesce(list_sort(list(DISTINCT t.payer) FILTER (t.payer IS NOT NULL)), []) AS payers_in_force
  FROM m_encounters e
  LEFT JOIN m_payer_transitions t ON t.patient = e.patient_source_id
    AND t.start_year <= year(e.start) AND (t.end_year IS NULL OR t.end_year >= year(e.start))
  GROUP BY ALL
)
