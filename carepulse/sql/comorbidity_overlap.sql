SELECT has_other, count(*)::BIGINT AS patients
FROM (SELECT _id, bool_or(description = 'Hypertension') AS has_other FROM r_conditions
      GROUP BY _id HAVING bool_or(description = 'Diabetes'))
GROUP BY 1
