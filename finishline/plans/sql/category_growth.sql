SELECT c.name AS category, CAST(year(d.date) AS INTEGER) AS year, count(*) AS results,
       count(DISTINCT lower(regexp_replace(r.athlete_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) AS athletes
FROM wh_result r
JOIN wh_category c ON c.id = r.category_id
JOIN wh_event e ON e.id = r.event_id
JOIN wh_date d ON d.id = e.date_id
GROUP BY c.name, year(d.date)
