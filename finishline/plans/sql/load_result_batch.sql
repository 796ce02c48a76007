WITH rr AS (SELECT DISTINCT ON (seq) * FROM race_results ORDER BY seq),
times AS (
  SELECT rr.*, CASE WHEN regexp_full_match(regexp_replace(pace, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]+):([0-5][0-9])') THEN try_cast(regexp_extract(regexp_replace(pace, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]+):([0-5][0-9])', 1) AS BIGINT) * 60 + CAST(regexp_extract(regexp_replace(pace, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '([0-9]+):([0-5][0-9])', 2) AS BIGINT) END AS pace_s, CASE WHEN regexp_full_match(regexp_replace(finish_time, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])') AND try_cast(regexp_extract(regexp_replace(finish_time, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 1) AS BIGINT) <= 2562047788 THEN try_cast(regexp_extract(regexp_replace(finish_time, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 1) AS BIGINT) * 3600 + CAST(regexp_extract(regexp_replace(finish_time, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 2) AS BIGINT) * 60 + CAST(regexp_extract(regexp_replace(finish_time, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 3) AS BIGINT) END AS finish_time_s, CASE WHEN regexp_full_match(regexp_replace(gap, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])') AND try_cast(regexp_extract(regexp_replace(gap, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 1) AS BIGINT) <= 2562047788 THEN try_cast(regexp_extract(regexp_replace(gap, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 1) AS BIGINT) * 3600 + CAST(regexp_extract(regexp_replace(gap, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 2) AS BIGINT) * 60 + CAST(regexp_extract(regexp_replace(gap, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '\+?([0-9]+):([0-5][0-9]):([0-5][0-9])', 3) AS BIGINT) END AS gap_s FROM rr),
timed AS (
  SELECT *, finish_time_s IS NOT NULL AND ((regexp_replace(pace, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(pace, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') OR pace_s IS NOT NULL)
            AND ((regexp_replace(gap, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(gap, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') OR gap_s IS NOT NULL) AS time_ok FROM times),
ev AS (SELECT hash_slug, min(id) AS event_id FROM wh_event GROUP BY hash_slug),
mo AS (SELECT event_id, CAST(distance AS INTEGER) AS distance, min(id) AS modality_id FROM wh_modality GROUP BY event_id, distance),
j AS (
  SELECT t.*, ev.event_id, mo.modality_id, upper(regexp_replace(t.category, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS cname
  FROM timed t
  LEFT JOIN ev ON ev.hash_slug = md5(lower(regexp_replace(t.slug, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')))
  LEFT JOIN mo ON mo.event_id = ev.event_id AND mo.distance = t.distance),
chk AS (
  SELECT *, CASE WHEN event_id IS NULL THEN 'unknown_event'
                 WHEN modality_id IS NULL THEN 'unknown_modality'
                 WHEN NOT coalesce(length(cname) BETWEEN 1 AND 20, false) THEN 'bad_category'
                 WHEN overall_pos IS NULL OR overall_pos < 1 THEN 'bad_position'
                 WHEN NOT time_ok THEN 'bad_time'
                 WHEN athlete_name IS NULL OR length(athlete_name) > 255 OR coalesce(length(bib_number) > 20, false)
                      OR coalesce(length(team) > 255, false) THEN 'bad_text' END AS chk
  FROM j),
stored AS (SELECT DISTINCT r.modality_id, c.name AS cname, r.bib_number
           FROM wh_result r JOIN wh_category c ON c.id = r.category_id WHERE r.bib_number IS NOT NULL),
firsts AS (SELECT modality_id, cname, bib_number, min(seq) AS fseq FROM chk
           WHERE chk IS NULL AND bib_number IS NOT NULL GROUP BY modality_id, cname, bib_number),
outcomes AS (
  SELECT chk.*, CASE WHEN chk.chk IS NOT NULL THEN chk.chk
                     WHEN chk.bib_number IS NULL THEN 'inserted'
                     WHEN s.modality_id IS NOT NULL OR f.fseq < chk.seq THEN 'duplicate'
                     ELSE 'inserted' END AS outcome
  FROM chk
  LEFT JOIN stored s ON s.modality_id = chk.modality_id AND s.cname = chk.cname AND s.bib_number = chk.bib_number
  LEFT JOIN firsts f ON f.modality_id = chk.modality_id AND f.cname = chk.cname AND f.bib_number = chk.bib_number)
SELECT seq, outcome FROM outcomes
