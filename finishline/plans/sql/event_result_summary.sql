SELECT r.event_id, e.slug, count(*) AS results, count(DISTINCT r.modality_id) AS modalities,
       count(DISTINCT r.category_id) AS categories, count(DISTINCT r.athlete_name) AS athletes,
       min(r.finish_time_us) AS fastest_us
FROM wh_result r LEFT JOIN wh_event e ON e.id = r.event_id
GROUP BY r.event_id, e.slug
