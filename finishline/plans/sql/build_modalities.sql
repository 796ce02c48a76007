WITH states(abbr, state_name) AS (VALUES
    ('AC', 'Acre'),
    ('AL', 'Alagoas'),
    ('AP', 'Amapá'),
    ('AM', 'Amazonas'),
    ('BA', 'Bahia'),
    ('CE', 'Ceará'),
    ('DF', 'Distrito Federal'),
    ('ES', 'Espírito Santo'),
    ('GO', 'Goiás'),
    ('MA', 'Maranhão'),
    ('MT', 'Mato Grosso'),
    ('MS', 'Mato Grosso do Sul'),
    ('MG', 'Minas Gerais'),
    ('PA', 'Pará'),
    ('PB', 'Paraíba'),
    ('PR', 'Paraná'),
    ('PE', 'Pernambuco'),
    ('PI', 'Piauí'),
    ('RJ', 'Rio de Janeiro'),
    ('RN', 'Rio Grande do Norte'),
    ('RS', 'Rio Grande do Sul'),
    ('RO', 'Rondônia'),
    ('RR', 'Roraima'),
    ('SC', 'Santa Catarina'),
    ('SP', 'São Paulo'),
    ('SE', 'Sergipe'),
    ('TO', 'Tocantins')),
cards AS (SELECT DISTINCT ON (seq) * FROM event_cards ORDER BY seq),
items AS (
  SELECT seq, unnest(distances) AS km, unnest(finishers) AS fin, unnest(generate_series(1, len(distances))) AS i
  FROM cards),
item_stats AS (
  SELECT seq,
         count(*) FILTER (WHERE regexp_full_match(km, '[0-9]+')) AS digit_items,
         bool_or(regexp_full_match(km, '[0-9]+') AND (
             NOT (length(ltrim(km, '0')) <= 5 AND coalesce(try_cast(ltrim(km, '0') AS BIGINT), 0) BETWEEN 1 AND 32767)
             OR coalesce(fin NOT BETWEEN 0 AND 2147483647, false))) AS bad_modality
  FROM items GROUP BY seq),
base AS (
  SELECT c.*,
         (c.slug IS NULL OR regexp_replace(c.slug, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS blank,
         regexp_replace(c.slug, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS slug_clean,
         regexp_replace(c.name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name_clean,
         CASE WHEN length(upper(regexp_replace(c.state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) = 2 THEN upper(regexp_replace(c.state, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) ELSE 'NI' END AS abbreviation,
         CASE WHEN regexp_replace(c.city, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IS NULL OR regexp_replace(c.city, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'Não informado' ELSE regexp_replace(c.city, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS city_name,
         CASE WHEN c.year BETWEEN 1 AND 9999 AND c.month BETWEEN 1 AND 12 AND c.day BETWEEN 1 AND 31
              THEN try_cast(printf('%04d-%02d-%02d', c.year, c.month, c.day) AS DATE) END AS event_date,
         coalesce(s.digit_items, 0) AS digit_items,
         coalesce(s.bad_modality, false) AS bad_modality
  FROM cards c LEFT JOIN item_stats s USING (seq)),
prep AS (
  SELECT b.*,
         CASE WHEN NOT b.blank THEN md5(lower(b.slug_clean)) END AS hash_slug,
         b.abbreviation IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA', 'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO') AS listed,
         coalesce(st.state_name, 'Não informado') AS state_name,
         CASE WHEN b.blank THEN 'blank_slug'
              WHEN b.event_date IS NULL THEN 'bad_date'
              WHEN coalesce(length(b.slug_clean) > 255, false) OR coalesce(length(b.name_clean) > 255, false)
                   OR length(b.city_name) > 150 OR coalesce(contains(b.slug, chr(0)), false)
                   OR coalesce(contains(b.name, chr(0)), false) OR contains(b.city_name, chr(0)) THEN 'bad_text'
              WHEN b.bad_modality THEN 'bad_modality' END AS reason
  FROM base b LEFT JOIN states st ON st.abbr = b.abbreviation),
known AS (SELECT DISTINCT hash_slug FROM wh_event),
marked AS (SELECT p.*, k.hash_slug IS NOT NULL AS stored FROM prep p LEFT JOIN known k USING (hash_slug)),
cand AS (SELECT * FROM marked WHERE NOT blank AND NOT stored AND reason IS NULL),
win AS (SELECT DISTINCT ON (hash_slug) hash_slug, seq, abbreviation, listed FROM cand ORDER BY hash_slug, seq),
owner AS (SELECT coalesce(
    (SELECT abbreviation FROM wh_state WHERE name = 'Não informado' ORDER BY id LIMIT 1),
    (SELECT abbreviation FROM win WHERE NOT listed ORDER BY seq LIMIT 1)) AS o),
allowed AS (SELECT cand.* FROM cand, owner WHERE cand.listed OR cand.abbreviation = owner.o),
acc AS (SELECT hash_slug, min(seq) AS acc_seq FROM allowed GROUP BY hash_slug),
judged AS (
  SELECT m.*,
         CASE WHEN m.blank THEN 'blank_slug'
              WHEN m.stored OR coalesce(a.acc_seq < m.seq, false) THEN 'duplicate'
              WHEN m.reason IS NOT NULL THEN m.reason
              WHEN NOT m.listed AND m.abbreviation IS DISTINCT FROM (SELECT o FROM owner) THEN 'state_name_conflict'
              WHEN a.acc_seq = m.seq THEN 'inserted'
              ELSE 'duplicate' END AS outcome
  FROM marked m LEFT JOIN acc a USING (hash_slug)),
accepted AS (SELECT * FROM judged WHERE outcome = 'inserted'),
acc_items AS (SELECT a.hash_slug, CAST(it.km AS INTEGER) AS distance, it.fin, it.i
              FROM accepted a JOIN items it USING (seq) WHERE regexp_full_match(it.km, '[0-9]+'))
SELECT hash_slug, CAST(distance AS SMALLINT) AS distance, CAST(arg_max_null(fin, i) AS INTEGER) AS finishers
FROM acc_items GROUP BY hash_slug, distance
