SELECT 'gender' AS level, gender, count(*)::BIGINT AS patients,
  CASE WHEN count(age) > 0 THEN CAST(((2 * sum(age) * 10 + count(age)) // (2 * count(age))) / 10.0 AS DECIMAL(5,1)) END AS avg_age
FROM r_people GROUP BY gender
UNION ALL
SELECT 'all', NULL, count(*)::BIGINT,
  CASE WHEN count(age) > 0 THEN CAST(((2 * sum(age) * 10 + count(age)) // (2 * count(age))) / 10.0 AS DECIMAL(5,1)) END
FROM r_people
