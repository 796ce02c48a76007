SELECT s.abbreviation, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
       count(*) AS events
FROM wh_event e
JOIN wh_city c ON c.id = e.city_id
JOIN wh_state s ON s.id = c.state_id
JOIN wh_date d ON d.id = e.date_id
GROUP BY s.abbreviation, year(d.date), month(d.date)
