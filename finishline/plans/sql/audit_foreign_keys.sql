SELECT 'fk_city_state' AS constraint_name, 'wh_city' AS table_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.state_id AS BIGINT) AS missing_id
FROM wh_city x WHERE x.state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_state y WHERE y.id = x.state_id)
UNION ALL
SELECT 'fk_event_city' AS constraint_name, 'wh_event' AS table_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.city_id AS BIGINT) AS missing_id
FROM wh_event x WHERE x.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_city y WHERE y.id = x.city_id)
UNION ALL
SELECT 'fk_event_date' AS constraint_name, 'wh_event' AS table_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.date_id AS BIGINT) AS missing_id
FROM wh_event x WHERE x.date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_date y WHERE y.id = x.date_id)
UNION ALL
SELECT 'fk_modality_event' AS constraint_name, 'wh_modality' AS table_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.event_id AS BIGINT) AS missing_id
FROM wh_modality x WHERE x.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_event y WHERE y.id = x.event_id)
UNION ALL
SELECT 'fk_result_event' AS constraint_name, 'wh_result' AS table_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.event_id AS BIGINT) AS missing_id
FROM wh_result x WHERE x.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_event y WHERE y.id = x.event_id)
UNION ALL
SELECT 'fk_result_modality' AS constraint_name, 'wh_result' AS table_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.modality_id AS BIGINT) AS missing_id
FROM wh_result x WHERE x.modality_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_modality y WHERE y.id = x.modality_id)
UNION ALL
SELECT 'fk_result_category' AS constraint_name, 'wh_result' AS table_name, CAST(x.id AS BIGINT) AS row_id, CAST(x.category_id AS BIGINT) AS missing_id
FROM wh_result x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_category y WHERE y.id = x.category_id)
