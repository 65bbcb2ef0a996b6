SELECT s._id, s.first || ' ' || s.last AS name, s.expenses, s.total_encounters,
  CAST((SELECT count(*) FROM r_conditions c WHERE c._id = s._id
        AND (contains(c.description, 'Hypertension') OR contains(c.description, 'Diabetes')
             OR contains(c.description, 'Heart') OR contains(c.description, 'Chronic'))) AS INTEGER) AS chronic_count
FROM r_summary s WHERE s.expenses > 1000000
ORDER BY s.expenses DESC, s._id LIMIT 5
