WITH runs AS (
    SELECT m.distance, r.category_id, d.date, r.finish_time_us, r.id
    FROM wh_result r JOIN wh_event e ON e.id = r.event_id JOIN wh_date d ON d.id = e.date_id JOIN wh_modality m ON m.id = r.modality_id
    WHERE r.finish_time_us > 0),
compared AS (
    SELECT *, min(finish_time_us) OVER (PARTITION BY distance, category_id ORDER BY date
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS last_us,
           row_number() OVER (PARTITION BY distance, category_id, date ORDER BY finish_time_us, id) AS place
    FROM runs)
SELECT distance, category_id, date AS record_date, finish_time_us AS record_us, id AS result_id, last_us - finish_time_us AS improvement_us
FROM compared WHERE place = 1 AND (last_us IS NULL OR finish_time_us < last_us)
