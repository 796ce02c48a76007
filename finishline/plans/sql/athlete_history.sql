SELECT lower(regexp_replace(r.athlete_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS athlete, m.distance,
       count(*) AS races, count(DISTINCT r.event_id) AS events, min(r.finish_time_us) AS best_time_us,
       min(d.date) AS first_race, max(d.date) AS last_race
FROM wh_result r
JOIN wh_modality m ON m.id = r.modality_id
JOIN wh_event e ON e.id = r.event_id
JOIN wh_date d ON d.id = e.date_id
WHERE r.athlete_name IS NOT NULL
GROUP BY 1, 2
