WITH cards AS (SELECT DISTINCT ON (seq) * FROM event_cards ORDER BY seq),
items AS (SELECT seq, unnest(distances) AS km, unnest(finishers) AS fin FROM cards),
sums AS (SELECT seq, CAST(sum(fin) AS BIGINT) AS distance_sum FROM items WHERE km IS NOT NULL OR fin IS NOT NULL GROUP BY seq HAVING count(fin) > 0)
SELECT c.crawl_id, c.page_num, c.card_pos, c.total_finishers, s.distance_sum, c.total_finishers - s.distance_sum AS difference
FROM cards c JOIN sums s USING (seq) WHERE c.total_finishers IS NOT NULL
