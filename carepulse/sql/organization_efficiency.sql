SELECT organization, count(*)::BIGINT AS encounters, avg(claim)::DOUBLE AS avg_claim,
  CAST(sum(claim) AS DECIMAL(24,2)) AS revenue, count(DISTINCT _id)::BIGINT AS patients,
  count(*)::DOUBLE / count(DISTINCT _id) AS encounters_per_patient
FROM r_encounters GROUP BY 1 ORDER BY revenue DESC, organization NULLS LAST LIMIT 10
