SELECT c.description, count(*)::BIGINT AS occurrences,
  CAST(((2000 * count(*) + t.n) // (2 * t.n)) / 10.0 AS DECIMAL(8,1)) AS percent
FROM r_conditions c CROSS JOIN (SELECT count(*) AS n FROM r_people) t
GROUP BY c.description, t.n ORDER BY occurrences DESC, c.description LIMIT 10
