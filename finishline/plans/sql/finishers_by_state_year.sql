WITH m AS (SELECT event_id, count(*) AS n, sum(finishers) AS f FROM wh_modality GROUP BY event_id)
SELECT s.abbreviation, CAST(year(d.date) AS INTEGER) AS year, count(*) AS events,
       CAST(coalesce(sum(m.n), 0) AS BIGINT) AS modalities, CAST(coalesce(sum(m.f), 0) AS BIGINT) AS finishers
FROM wh_event e
JOIN wh_city c ON c.id = e.city_id
JOIN wh_state s ON s.id = c.state_id
JOIN wh_date d ON d.id = e.date_id
LEFT JOIN m ON m.event_id = e.id
GROUP BY s.abbreviation, year(d.date)
