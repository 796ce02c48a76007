SELECT 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:id' AS rule FROM wh_state WHERE id IS NULL
UNION ALL
SELECT 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:name' AS rule FROM wh_state WHERE name IS NULL
UNION ALL
SELECT 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:abbreviation' AS rule FROM wh_state WHERE abbreviation IS NULL
UNION ALL
SELECT 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:name' AS rule FROM wh_state WHERE length(name) > 100
UNION ALL
SELECT 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:abbreviation' AS rule FROM wh_state WHERE length(abbreviation) > 2
UNION ALL
SELECT 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:name' AS rule FROM wh_state WHERE contains(name, chr(0))
UNION ALL
SELECT 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:abbreviation' AS rule FROM wh_state WHERE contains(abbreviation, chr(0))
UNION ALL
SELECT 'wh_city' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:id' AS rule FROM wh_city WHERE id IS NULL
UNION ALL
SELECT 'wh_city' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:name' AS rule FROM wh_city WHERE name IS NULL
UNION ALL
SELECT 'wh_city' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:state_id' AS rule FROM wh_city WHERE state_id IS NULL
UNION ALL
SELECT 'wh_city' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:name' AS rule FROM wh_city WHERE length(name) > 150
UNION ALL
SELECT 'wh_city' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:name' AS rule FROM wh_city WHERE contains(name, chr(0))
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:id' AS rule FROM wh_date WHERE id IS NULL
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:date' AS rule FROM wh_date WHERE date IS NULL
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:day' AS rule FROM wh_date WHERE day IS NULL
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:month' AS rule FROM wh_date WHERE month IS NULL
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:year' AS rule FROM wh_date WHERE year IS NULL
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:day_of_week' AS rule FROM wh_date WHERE day_of_week IS NULL
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:is_holiday' AS rule FROM wh_date WHERE is_holiday IS NULL
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'out_of_range:day' AS rule FROM wh_date WHERE NOT (CAST(day AS HUGEINT) BETWEEN -32768 AND 32767)
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'out_of_range:month' AS rule FROM wh_date WHERE NOT (CAST(month AS HUGEINT) BETWEEN -32768 AND 32767)
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'out_of_range:year' AS rule FROM wh_date WHERE NOT (CAST(year AS HUGEINT) BETWEEN -32768 AND 32767)
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'out_of_range:day_of_week' AS rule FROM wh_date WHERE NOT (CAST(day_of_week AS HUGEINT) BETWEEN -32768 AND 32767)
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'check:day' AS rule FROM wh_date WHERE day < 1 OR day > 31
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'check:month' AS rule FROM wh_date WHERE month < 1 OR month > 12
UNION ALL
SELECT 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, 'check:day_of_week' AS rule FROM wh_date WHERE day_of_week < 1 OR day_of_week > 7
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:id' AS rule FROM wh_event WHERE id IS NULL
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:slug' AS rule FROM wh_event WHERE slug IS NULL
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:hash_slug' AS rule FROM wh_event WHERE hash_slug IS NULL
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:name' AS rule FROM wh_event WHERE name IS NULL
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:city_id' AS rule FROM wh_event WHERE city_id IS NULL
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:date_id' AS rule FROM wh_event WHERE date_id IS NULL
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:created_at' AS rule FROM wh_event WHERE created_at IS NULL
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:slug' AS rule FROM wh_event WHERE length(slug) > 255
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:hash_slug' AS rule FROM wh_event WHERE length(hash_slug) > 32
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:name' AS rule FROM wh_event WHERE length(name) > 255
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:slug' AS rule FROM wh_event WHERE contains(slug, chr(0))
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:hash_slug' AS rule FROM wh_event WHERE contains(hash_slug, chr(0))
UNION ALL
SELECT 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:name' AS rule FROM wh_event WHERE contains(name, chr(0))
UNION ALL
SELECT 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:id' AS rule FROM wh_modality WHERE id IS NULL
UNION ALL
SELECT 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:event_id' AS rule FROM wh_modality WHERE event_id IS NULL
UNION ALL
SELECT 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:distance' AS rule FROM wh_modality WHERE distance IS NULL
UNION ALL
SELECT 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, 'out_of_range:distance' AS rule FROM wh_modality WHERE NOT (CAST(distance AS HUGEINT) BETWEEN -32768 AND 32767)
UNION ALL
SELECT 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, 'out_of_range:finishers' AS rule FROM wh_modality WHERE NOT (CAST(finishers AS HUGEINT) BETWEEN -2147483648 AND 2147483647)
UNION ALL
SELECT 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, 'check:distance' AS rule FROM wh_modality WHERE distance < 1
UNION ALL
SELECT 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, 'check:finishers' AS rule FROM wh_modality WHERE finishers < 0
UNION ALL
SELECT 'wh_category' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:id' AS rule FROM wh_category WHERE id IS NULL
UNION ALL
SELECT 'wh_category' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:name' AS rule FROM wh_category WHERE name IS NULL
UNION ALL
SELECT 'wh_category' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:name' AS rule FROM wh_category WHERE length(name) > 20
UNION ALL
SELECT 'wh_category' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:name' AS rule FROM wh_category WHERE contains(name, chr(0))
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:id' AS rule FROM wh_result WHERE id IS NULL
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:event_id' AS rule FROM wh_result WHERE event_id IS NULL
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:modality_id' AS rule FROM wh_result WHERE modality_id IS NULL
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:category_id' AS rule FROM wh_result WHERE category_id IS NULL
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:overall_pos' AS rule FROM wh_result WHERE overall_pos IS NULL
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:athlete_name' AS rule FROM wh_result WHERE athlete_name IS NULL
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'not_null:finish_time_us' AS rule FROM wh_result WHERE finish_time_us IS NULL
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:bib_number' AS rule FROM wh_result WHERE length(bib_number) > 20
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:athlete_name' AS rule FROM wh_result WHERE length(athlete_name) > 255
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'too_long:team' AS rule FROM wh_result WHERE length(team) > 255
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:bib_number' AS rule FROM wh_result WHERE contains(bib_number, chr(0))
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:athlete_name' AS rule FROM wh_result WHERE contains(athlete_name, chr(0))
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'nul:team' AS rule FROM wh_result WHERE contains(team, chr(0))
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'out_of_range:overall_pos' AS rule FROM wh_result WHERE NOT (CAST(overall_pos AS HUGEINT) BETWEEN -2147483648 AND 2147483647)
UNION ALL
SELECT 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, 'check:overall_pos' AS rule FROM wh_result WHERE overall_pos < 1
