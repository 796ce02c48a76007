SELECT a.id AS result_id, a.modality_id, a.overall_pos, a.finish_time_us, count(*) AS conflicts
FROM wh_result a JOIN wh_result b ON a.modality_id = b.modality_id
    AND (a.overall_pos < b.overall_pos AND a.finish_time_us > b.finish_time_us OR a.overall_pos > b.overall_pos AND a.finish_time_us < b.finish_time_us)
WHERE a.overall_pos > 0 AND b.overall_pos > 0 AND a.finish_time_us > 0 AND b.finish_time_us > 0
GROUP BY ALL
