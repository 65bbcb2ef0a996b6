SELECT p._id, p.first || ' ' || p.last AS name,
  CAST((SELECT count(*) FROM r_encounters e WHERE e._id = p._id) AS INTEGER) AS total_encounters,
  p.expenses AS total_expenses
FROM r_people p
WHERE p._id IN (SELECT _id FROM r_conditions WHERE regexp_matches(description, '(?i)diabet'))
