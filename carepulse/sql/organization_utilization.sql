SELECT organization, count(*)::BIGINT AS encounters, avg(claim)::DOUBLE AS avg_claim,
  CAST(sum(claim) AS DECIMAL(24,2)) AS revenue
FROM r_encounters GROUP BY 1 ORDER BY encounters DESC, organization NULLS LAST LIMIT 8
