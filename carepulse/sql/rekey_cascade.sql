SELECT o.id AS org_source_id, CAST(row_number() OVER (ORDER BY o.id) AS BIGINT) AS new_org_id,
  (SELECT count(*) FROM m_providers p WHERE p.org_source_id = o.id)::BIGINT AS providers,
  (SELECT count(*) FROM m_encounters e WHERE e.org_source_id = o.id)::BIGINT AS encounters,
  (SELECT count(*) FROM m_appointments a WHERE a.org_source_id = o.id)::BIGINT AS appointments
FROM m_organizations o
