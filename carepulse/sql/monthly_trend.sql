SELECT CAST(year(start) AS INTEGER) AS year, CAST(month(start) AS INTEGER) AS month, count(*)::BIGINT AS encounters,
  CAST(sum(claim) AS DECIMAL(24,2)) AS total_claim, avg(claim)::DOUBLE AS avg_claim
FROM r_encounters WHERE start IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 12
