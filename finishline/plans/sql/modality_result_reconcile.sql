SELECT m.id AS modality_id, m.event_id, m.distance, m.finishers, coalesce(r.n, 0) AS result_rows,
       coalesce(r.n, 0) - m.finishers AS difference
FROM wh_modality m LEFT JOIN (SELECT modality_id, count(*) AS n FROM wh_result GROUP BY modality_id) r ON r.modality_id = m.id
