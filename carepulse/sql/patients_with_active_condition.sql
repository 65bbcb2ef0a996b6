SELECT s._id, s.first, s.last, COALESCE(a.active_conditions, []::VARCHAR[]) AS active_conditions, s.total_encounters
FROM r_summary s LEFT JOIN r_active a ON a._id = s._id
WHERE s._id IN (SELECT _id FROM r_conditions WHERE is_active AND description = 'Hypertensive disorder')
