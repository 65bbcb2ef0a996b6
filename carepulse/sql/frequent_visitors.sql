SELECT _id, count(*)::BIGINT AS encounters FROM r_encounters
WHERE organization = 'Riverbend General Hospital' GROUP BY 1 HAVING count(*) > 50
