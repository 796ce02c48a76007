SELECT modality_id, category_id, CAST(place AS INTEGER) AS place, result_id, athlete_name, overall_pos, finish_time_us
FROM (SELECT modality_id, category_id, id AS result_id, athlete_name, overall_pos, finish_time_us,
             row_number() OVER (PARTITION BY modality_id, category_id ORDER BY overall_pos, finish_time_us, id) AS place
      FROM wh_result WHERE overall_pos > 0)
WHERE place <= 3
