WITH scanned AS (
  SELECT crawl_id, page_num, url,
         CASE WHEN regexp_full_match(regexp_extract(url, '[?&]page=([^&#]*)', 1), '[+-]?[0-9]+')
              THEN try_cast(regexp_extract(url, '[?&]page=([^&#]*)', 1) AS INTEGER) END AS url_page,
         status, fetched_at, html
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page_num
                                     ORDER BY fetched_at, status, html NULLS LAST, url) AS rn
        FROM listing_pages)
  WHERE rn = 1),
flags AS (
  SELECT crawl_id, page_num, coalesce(status BETWEEN 400 AND 599, false) AS err,
         coalesce(contains(html, 'href="/evento/'), false) AS ev
  FROM scanned),
maxes AS (SELECT crawl_id, max(page_num) AS max_page FROM flags GROUP BY crawl_id),
walk1_bad AS (
  SELECT crawl_id, min(page_num) FILTER (WHERE err OR NOT ev) AS bad_min, min(page_num) FILTER (WHERE err) AS err_min
  FROM flags WHERE page_num >= 1 GROUP BY crawl_id),
walk1_gap AS (
  SELECT m.crawl_id, min(g.n) AS miss_min
  FROM maxes m, LATERAL (SELECT unnest(generate_series(1, m.max_page - 1)) AS n) g
  WHERE NOT EXISTS (SELECT 1 FROM flags f WHERE f.crawl_id = m.crawl_id AND f.page_num = g.n)
  GROUP BY m.crawl_id),
walk1 AS (
  SELECT m.crawl_id, least(g.miss_min, b.bad_min) AS stop_page, g.miss_min, b.err_min
  FROM maxes m LEFT JOIN walk1_bad b USING (crawl_id) LEFT JOIN walk1_gap g USING (crawl_id)),
walk0_bad AS (
  SELECT crawl_id, min(page_num) FILTER (WHERE err OR NOT ev) AS bad_min, min(page_num) FILTER (WHERE err) AS err_min
  FROM flags WHERE page_num >= 0 GROUP BY crawl_id),
walk0_gap AS (
  SELECT m.crawl_id, min(g.n) AS miss_min
  FROM maxes m, LATERAL (SELECT unnest(generate_series(0, m.max_page - 1)) AS n) g
  WHERE NOT EXISTS (SELECT 1 FROM flags f WHERE f.crawl_id = m.crawl_id AND f.page_num = g.n)
  GROUP BY m.crawl_id),
walk0 AS (
  SELECT m.crawl_id, least(g.miss_min, b.bad_min) AS stop_page, g.miss_min, b.err_min
  FROM maxes m LEFT JOIN walk0_bad b USING (crawl_id) LEFT JOIN walk0_gap g USING (crawl_id))
SELECT f.crawl_id, f.page_num FROM flags f JOIN walk1 w USING (crawl_id)
WHERE f.page_num >= 1 AND (w.stop_page IS NULL OR f.page_num < w.stop_page) AND f.page_num <= 2
