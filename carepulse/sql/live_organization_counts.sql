SELECT COALESCE(b.member, l.organization) AS organization, COALESCE(b.value, 0)::BIGINT AS baseline,
  COALESCE(l.live, 0)::BIGINT AS live, (COALESCE(b.value, 0) + COALESCE(l.live, 0))::BIGINT AS value
FROM d_departments b
FULL OUTER JOIN (SELECT o.name AS organization, count(*) AS live FROM l_events e
                 JOIN stg_organizations o ON o.id = e.organization
                 WHERE e.kind = 'encounter' GROUP BY 1) l ON l.organization = b.member
