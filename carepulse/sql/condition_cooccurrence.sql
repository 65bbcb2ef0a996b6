SELECT primary_condition, primary_patients, rank, co_condition, co_patients FROM (
  SELECT p.primary_condition, pc.n AS primary_patients,
    CAST(row_number() OVER (PARTITION BY p.primary_condition ORDER BY count(*) DESC, d.description) AS INTEGER) AS rank,
    d.description AS co_condition, count(*)::BIGINT AS co_patients
  FROM (SELECT DISTINCT _id, description AS primary_condition FROM r_conditions
        WHERE description IN ('Hypertension', 'Diabetes', 'COPD')) p
  JOIN (SELECT DISTINCT _id, description FROM r_conditions) d ON d._id = p._id AND d.description <> p.primary_condition
  JOIN (SELECT description AS primary_condition, count(DISTINCT _id)::BIGINT AS n FROM r_conditions
        WHERE description IN ('Hypertension', 'Diabetes', 'COPD') GROUP BY 1) pc ON pc.primary_condition = p.primary_condition
  GROUP BY p.primary_condition, pc.n, d.description)
WHERE rank <= 3
