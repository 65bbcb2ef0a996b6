SELECT t.n::BIGINT AS total_patients,
  CASE WHEN t.n > 0 THEN CAST(((2000 * t.h + t.n) // (2 * t.n)) / 10.0 AS DECIMAL(5,1)) END AS high_cost_percent,
  (SELECT count(*) FROM r_encounters)::BIGINT AS total_encounters,
  CASE WHEN t.n > 0 THEN CAST(((2 * t.cents * 100 + 100 * t.n) // (200 * t.n)) / 100.0 AS DECIMAL(24,2)) END AS expenses_per_patient,
  (SELECT count(*) FROM d_departments)::BIGINT AS tracked_organizations
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE expenses > 50000) AS h,
        CAST(sum(expenses) * 100 AS HUGEINT) AS cents FROM r_people) t
