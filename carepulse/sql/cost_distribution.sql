SELECT b.bracket, count(p._id)::BIGINT AS patients,
  CASE WHEN t.n > 0 THEN CAST(((2000 * count(p._id) + t.n) // (2 * t.n)) / 10.0 AS DECIMAL(5,1)) END AS percent
FROM (VALUES (1, 'low', 0, 10000), (2, 'medium', 10000, 50000), (3, 'high', 50000, 100000),
             (4, 'very_high', 100000, 1000000), (5, 'extreme', 1000000, 5000000)) b(ord, bracket, lo, hi)
CROSS JOIN (SELECT count(*) AS n FROM r_people) t
LEFT JOIN r_people p ON p.expenses >= b.lo AND p.expenses < b.hi
GROUP BY b.ord, b.bracket, t.n ORDER BY b.ord
