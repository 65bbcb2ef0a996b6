SELECT count(*)::BIGINT AS providers, CAST(ceil(0.1 * count(*)) AS BIGINT) AS top_providers,
  COALESCE(sum(c) FILTER (WHERE rn <= ceil(0.1 * total_p)), 0)::BIGINT AS top_appointments,
  COALESCE(sum(c), 0)::BIGINT AS total_appointments,
  CASE WHEN sum(c) > 0 THEN (sum(c) FILTER (WHERE rn <= ceil(0.1 * total_p)))::DOUBLE / sum(c) END AS share
FROM (SELECT c, row_number() OVER (ORDER BY c DESC) AS rn, count(*) OVER () AS total_p
      FROM (SELECT provider_source_id, count(*) AS c FROM m_appointments
            WHERE provider_source_id IS NOT NULL GROUP BY 1))
