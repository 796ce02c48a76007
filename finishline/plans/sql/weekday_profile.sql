SELECT CAST(isodow(d.date) AS SMALLINT) AS day_of_week, count(*) AS events,
       count(*) FILTER (WHERE d.is_holiday) AS holiday_events
FROM wh_event e JOIN wh_date d ON d.id = e.date_id
GROUP BY isodow(d.date)
