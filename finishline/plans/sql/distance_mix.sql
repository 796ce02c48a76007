SELECT distance, count(DISTINCT event_id) AS events, CAST(coalesce(sum(finishers), 0) AS BIGINT) AS finishers,
       count(DISTINCT event_id) / (SELECT count(DISTINCT event_id) FROM wh_modality) AS event_share
FROM wh_modality GROUP BY distance
