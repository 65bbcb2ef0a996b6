SELECT metric, member, value, TIMESTAMP '2019-01-01 00:00:00' AS as_of, '1.0' AS data_version FROM (
  SELECT 'total_patients' AS metric, '' AS member, count(*)::BIGINT AS value FROM r_people
  UNION ALL SELECT 'high_cost_patients', '', (count(*) FILTER (WHERE expenses > 50000))::BIGINT FROM r_people
  UNION ALL SELECT 'departments', member, value FROM d_departments
  UNION ALL SELECT 'top_conditions', member, value FROM d_top_conditions
  UNION ALL SELECT 'cost_distribution', b.bracket, count(p._id)::BIGINT
  FROM (VALUES ('low', 0, 10000), ('medium', 10000, 50000), ('high', 50000, 100000),
               ('very_high', 100000, 1000000), ('extreme', 1000000, 5000000)) b(bracket, lo, hi)
  LEFT JOIN r_people p ON p.expenses >= b.lo AND p.expenses < b.hi
  GROUP BY b.bracket)
