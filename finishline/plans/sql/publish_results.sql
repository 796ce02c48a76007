SELECT r.id AS result_id, e.slug, e.name AS event_name, d.date AS event_date, c.name AS city, s.abbreviation, m.distance, g.name AS category,
       r.overall_pos, r.bib_number, r.athlete_name, r.team, r.pace_us, r.finish_time_us, r.gap_us
FROM wh_result r LEFT JOIN wh_event e ON e.id = r.event_id LEFT JOIN wh_city c ON c.id = e.city_id LEFT JOIN wh_state s ON s.id = c.state_id
LEFT JOIN wh_date d ON d.id = e.date_id LEFT JOIN wh_modality m ON m.id = r.modality_id LEFT JOIN wh_category g ON g.id = r.category_id
