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
maxes AS (SELECT crawl_id, max(page_num) AS max_page FROM flags GROUP BY crawl_id)
SELECT crawl_id, page_num FROM flags WHERE ev
