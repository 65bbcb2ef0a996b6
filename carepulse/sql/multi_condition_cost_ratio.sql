SELECT multi_patients, other_patients, multi_mean, other_mean,
  CASE WHEN other_mean <> 0 THEN multi_mean / other_mean END AS ratio
FROM (SELECT count(*) FILTER (WHERE multi)::BIGINT AS multi_patients,
        count(*) FILTER (WHERE NOT multi)::BIGINT AS other_patients,
        (avg(expenses) FILTER (WHERE multi))::DOUBLE AS multi_mean,
        (avg(expenses) FILTER (WHERE NOT multi))::DOUBLE AS other_mean
      FROM (SELECT p._id, p.expenses, COALESCE(x.chronic_count, 0) >= 2 AS multi
            FROM r_people p LEFT JOIN
              (SELECT _id, sum(CASE WHEN regexp_matches(lower(description), 'hypertension|diabetes|heart disease|copd|obesity')
                                THEN 1 ELSE 0 END) AS chronic_count FROM r_conditions GROUP BY 1) x ON x._id = p._id))
