-- The live event feed in DuckDB SQL: each event id once, with its UTC day.
-- CTE list without WITH.
l_events AS (
  SELECT DISTINCT event_id, ts, kind, patient, organization, condition, received,
    CAST(timezone('UTC', ts) AS DATE) AS day
  FROM live_events
),
l_daily AS (
  SELECT day, organization, count(*)::BIGINT AS encounters FROM l_events
  WHERE kind = 'encounter' AND organization IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT day, NULL, count(*)::BIGINT FROM l_events WHERE kind = 'encounter' GROUP BY 1
),
l_totals AS (
  SELECT (SELECT count(*) FROM r_people)::BIGINT AS baseline,
    (count(*) FILTER (WHERE kind = 'registration'))::BIGINT AS registrations,
    ((SELECT count(*) FROM r_people) + count(*) FILTER (WHERE kind = 'registration'))::BIGINT AS total_patients,
    timezone('UTC', max(ts)) AS last_update
  FROM l_events
)
