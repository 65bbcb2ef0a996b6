SELECT p._id, p.first || ' ' || p.last AS name, CAST(e.n AS INTEGER) AS total_encounters,
  CAST(COALESCE(c.n, 0) AS INTEGER) AS total_conditions, p.expenses,
  CAST(2 * e.n + 5 * COALESCE(c.n, 0) + p.expenses / 1000 AS DOUBLE) AS score
FROM r_people p
JOIN (SELECT _id, count(*) AS n FROM r_encounters GROUP BY 1) e ON e._id = p._id
LEFT JOIN (SELECT _id, count(*) AS n FROM r_conditions GROUP BY 1) c ON c._id = p._id
WHERE e.n > 5
ORDER BY score DESC, p._id LIMIT 5
