SELECT CAST(row_number() OVER (ORDER BY x.chronic_count DESC, p.expenses DESC, x._id) AS INTEGER) AS rank,
  x._id, CAST(x.chronic_count AS INTEGER) AS chronic_count, p.expenses,
  (count(*) OVER ())::BIGINT AS qualifying
FROM (SELECT _id, sum(CASE WHEN regexp_matches(lower(description), 'hypertension|diabetes|heart disease|copd|obesity')
                      THEN 1 ELSE 0 END) AS chronic_count
      FROM r_conditions GROUP BY 1) x
JOIN r_people p ON p._id = x._id
WHERE x.chronic_count >= 2
ORDER BY rank LIMIT 10
