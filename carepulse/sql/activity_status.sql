SELECT d.day, d.organization, d.encounters AS today_encounters,
  CASE WHEN d.encounters > 10 THEN 'High' WHEN d.encounters > 5 THEN 'Normal' ELSE 'Low' END AS status,
  (SELECT encounters FROM l_daily x WHERE x.organization IS NULL AND x.day = d.day) AS today_total,
  (SELECT total_patients FROM l_totals) AS active_patients
FROM l_daily d
WHERE d.organization IS NOT NULL AND d.day = (SELECT CAST(timezone('UTC', max(ts)) AS DATE) FROM l_events)
ORDER BY d.encounters DESC, d.organization LIMIT 5
