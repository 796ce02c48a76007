WITH best AS (
    SELECT year(d.date) AS year, m.distance, r.category_id, lower(trim(r.athlete_name)) AS athlete,
           count(DISTINCT r.event_id) AS races, min(r.finish_time_us) AS best_us
    FROM wh_result r JOIN wh_event e ON e.id = r.event_id JOIN wh_date d ON d.id = e.date_id JOIN wh_modality m ON m.id = r.modality_id
    WHERE r.finish_time_us > 0 AND trim(r.athlete_name) <> '' GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY year, distance, category_id ORDER BY best_us) AS place FROM best
