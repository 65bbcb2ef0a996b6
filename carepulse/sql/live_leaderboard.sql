SELECT CAST(row_number() OVER (ORDER BY value DESC, condition) AS INTEGER) AS rank, condition, value,
  (count(*) OVER ())::BIGINT AS members
FROM (SELECT COALESCE(b.member, l.condition) AS condition, (COALESCE(b.value, 0) + COALESCE(l.live, 0))::BIGINT AS value
      FROM d_top_conditions b
      FULL OUTER JOIN (SELECT condition, count(*) AS live FROM l_events
                       WHERE kind = 'diagnosis' AND condition IS NOT NULL GROUP BY 1) l ON l.condition = b.member)
ORDER BY rank LIMIT 5
