SELECT 'state_pkey' AS constraint_name, 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY id) AS group_size FROM wh_state WHERE id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'city_pkey' AS constraint_name, 'wh_city' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY id) AS group_size FROM wh_city WHERE id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'date_pkey' AS constraint_name, 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY id) AS group_size FROM wh_date WHERE id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'event_pkey' AS constraint_name, 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY id) AS group_size FROM wh_event WHERE id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'modality_pkey' AS constraint_name, 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY id) AS group_size FROM wh_modality WHERE id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'category_pkey' AS constraint_name, 'wh_category' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY id) AS group_size FROM wh_category WHERE id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'result_pkey' AS constraint_name, 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY id) AS group_size FROM wh_result WHERE id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_state_name' AS constraint_name, 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY name) AS group_size FROM wh_state WHERE name IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_state_abbreviation' AS constraint_name, 'wh_state' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY abbreviation) AS group_size FROM wh_state WHERE abbreviation IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_city_state' AS constraint_name, 'wh_city' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY name, state_id) AS group_size FROM wh_city WHERE name IS NOT NULL AND state_id IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_date' AS constraint_name, 'wh_date' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY date) AS group_size FROM wh_date WHERE date IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_event_hash' AS constraint_name, 'wh_event' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY hash_slug) AS group_size FROM wh_event WHERE hash_slug IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_modality_event' AS constraint_name, 'wh_modality' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY event_id, distance) AS group_size FROM wh_modality WHERE event_id IS NOT NULL AND distance IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_category_name' AS constraint_name, 'wh_category' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY name) AS group_size FROM wh_category WHERE name IS NOT NULL)
WHERE group_size > 1
UNION ALL
SELECT 'uq_result' AS constraint_name, 'wh_result' AS table_name, CAST(id AS BIGINT) AS row_id, group_size FROM (
  SELECT id, count(*) OVER (PARTITION BY modality_id, category_id, bib_number) AS group_size FROM wh_result WHERE modality_id IS NOT NULL AND category_id IS NOT NULL AND bib_number IS NOT NULL)
WHERE group_size > 1
