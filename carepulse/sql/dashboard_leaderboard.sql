SELECT CAST(row_number() OVER (ORDER BY value DESC, member) AS INTEGER) AS rank, member, value,
  (SELECT count(*) FROM d_departments)::BIGINT AS members
FROM d_departments ORDER BY rank LIMIT 5
