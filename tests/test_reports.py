"""Reports whose answer is approximate, checked against exact brute-force counts."""

import os

import duckdb

from finishline.plans import reports


def exact(sql, data_dir):
    con = duckdb.connect()
    for t in ["wh_result", "wh_modality", "wh_event", "wh_date", "event_cards"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_approx_distinct_athletes(spark, sf001):
    got = {r["year"]: r["athletes"] for r in reports.approx_distinct_athletes(spark, sf001).collect()}
    ref = dict(exact("""SELECT d.year, count(DISTINCT lower(trim(r.athlete_name))) FROM wh_result r
                        JOIN wh_event e ON e.id = r.event_id JOIN wh_date d ON d.id = e.date_id GROUP BY 1""", sf001))
    assert set(got) == set(ref)
    for y, n in ref.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_approx_events_per_crawl(spark, sf001):
    got = {r["crawl_id"]: r["events"] for r in reports.approx_events_per_crawl(spark, sf001).collect()}
    ref = dict(exact("""SELECT crawl_id, count(DISTINCT md5(lower(trim(slug)))) FROM event_cards
                        WHERE slug IS NOT NULL AND trim(slug) <> '' GROUP BY 1""", sf001))
    assert set(got) == set(ref)
    for k, n in ref.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_pace_quantiles(spark, sf001):
    got = {r["distance"]: r for r in reports.approx_pace_quantiles(spark, sf001).collect()}
    rows = exact("""SELECT m.distance, r.pace_us FROM wh_result r JOIN wh_modality m ON m.id = r.modality_id
                    WHERE r.pace_us IS NOT NULL""", sf001)
    by = {}
    for d, p in rows:
        by.setdefault(d, []).append(p / 1e6)
    assert set(got) == set(by)
    for d, vals in by.items():
        vals.sort()
        assert got[d]["rows"] == len(vals)
        for q, col in [(0.5, "p50_s"), (0.9, "p90_s")]:
            k = next(i for i, _ in enumerate(vals) if (i + 1) >= q * len(vals))
            assert abs(got[d][col] - vals[k]) <= 0.05 * vals[k]
