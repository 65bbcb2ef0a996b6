SELECT x.term, count(DISTINCT c._id)::BIGINT AS patients,
  CASE WHEN t.n > 0 THEN CAST(((2000 * count(DISTINCT c._id) + t.n) // (2 * t.n)) / 10.0 AS DECIMAL(5,1)) END AS percent
FROM (VALUES (1, 'Hypertension'), (2, 'Heart Disease'), (3, 'Myocardial Infarction'), (4, 'Atrial Fibrillation'),
             (5, 'Congestive heart failure')) x(ord, term)
CROSS JOIN (SELECT count(*) AS n FROM r_people) t
LEFT JOIN r_conditions c ON contains(lower(c.description), lower(x.term))
GROUP BY x.ord, x.term, t.n ORDER BY x.ord
