WITH times AS (
    SELECT r.modality_id, m.event_id, m.distance, lower(trim(r.athlete_name)) AS athlete, min(r.finish_time_us) AS time
    FROM wh_result r JOIN wh_modality m ON m.id = r.modality_id WHERE r.finish_time_us > 0 AND trim(r.athlete_name) <> '' GROUP BY ALL)
SELECT t.modality_id, t.event_id, t.distance, count(*) AS athletes, avg(t.time / t.expected) AS difficulty
FROM (SELECT a.*, (SELECT avg(b.time) FROM times b WHERE b.athlete = a.athlete AND b.distance = a.distance AND b.modality_id <> a.modality_id) AS expected
      FROM times a) t
WHERE t.expected IS NOT NULL GROUP BY ALL
