SELECT t.rank, t._id, t.name, t.expenses, COALESCE(a.active_conditions[1:3], []::VARCHAR[]) AS top_active_conditions,
  t.high_cost_count
FROM (SELECT CAST(row_number() OVER (ORDER BY expenses DESC, _id) AS INTEGER) AS rank, _id,
        first || ' ' || last AS name, expenses, (count(*) OVER ())::BIGINT AS high_cost_count
      FROM r_people WHERE expenses > 50000) t
LEFT JOIN r_active a ON a._id = t._id
WHERE t.rank <= 5
