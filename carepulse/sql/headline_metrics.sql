SELECT t.n::BIGINT AS total_patients, t.h::BIGINT AS high_cost_patients,
  CASE WHEN t.n > 0 THEN CAST(((2000 * t.h + t.n) // (2 * t.n)) / 10.0 AS DECIMAL(5,1)) END AS high_cost_percent,
  (SELECT count(DISTINCT _id) FROM r_conditions WHERE contains(lower(description), 'hypertension'))::BIGINT AS hypertension_count,
  (SELECT count(*) FROM (SELECT _id FROM r_encounters WHERE organization = 'Riverbend General Hospital'
                         GROUP BY 1 HAVING count(*) > 50))::BIGINT AS frequent_visitors
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE expenses > 50000) AS h FROM r_people) t
