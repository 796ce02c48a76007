SELECT modality_id, category_id, count(*) AS results, min(finish_time_us) AS fastest_us,
       max(finish_time_us) AS slowest_us, avg(CAST(finish_time_us AS DOUBLE) / 1000000.0) AS mean_s
FROM wh_result GROUP BY modality_id, category_id
