SELECT DISTINCT id AS encounter_source_id, start, stop, 'stop_before_start' AS rule
FROM m_encounter_candidates WHERE stop < start
