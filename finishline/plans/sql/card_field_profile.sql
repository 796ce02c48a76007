WITH cards AS (SELECT DISTINCT ON (seq) * FROM event_cards ORDER BY seq)
SELECT crawl_id, count(*) AS cards,
       count(*) FILTER (WHERE slug IS NULL OR regexp_replace(slug, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS blank_slugs,
       count(*) FILTER (WHERE name IS NULL) AS missing_names,
       count(*) FILTER (WHERE date IS NULL) AS missing_dates,
       count(*) FILTER (WHERE city IS NULL OR state IS NULL) AS missing_locations,
       count(*) FILTER (WHERE state IS NOT NULL AND upper(regexp_replace(state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) NOT IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO', 'NI')) AS unknown_states,
       count(*) FILTER (WHERE total_finishers IS NULL) AS missing_totals,
       count(*) FILTER (WHERE distances IS NULL OR len(distances) = 0) AS no_distances
FROM cards GROUP BY crawl_id
