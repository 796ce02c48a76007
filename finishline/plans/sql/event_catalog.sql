WITH m AS (SELECT event_id, list_sort(list_distinct(list(distance))) AS distances,
                  CAST(sum(finishers) AS BIGINT) AS finishers
           FROM wh_modality GROUP BY event_id)
SELECT e.id AS event_id, e.slug, e.name, c.name AS city, s.abbreviation, d.date AS event_date,
       CAST(isodow(d.date) AS SMALLINT) AS day_of_week, d.is_holiday,
       CAST(m.distances AS SMALLINT[]) AS distances, m.finishers
FROM wh_event e
LEFT JOIN wh_city c ON c.id = e.city_id
LEFT JOIN wh_state s ON s.id = c.state_id
LEFT JOIN wh_date d ON d.id = e.date_id
LEFT JOIN m ON m.event_id = e.id
