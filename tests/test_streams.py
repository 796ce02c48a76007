"""Streams: stopping, restarting from the checkpoint and replaying input give the batch result."""

import os

import pyarrow.parquet as pq
import pytest

from finishline.operators import load as L
from finishline.plans import ingest
from finishline.sources import warehouse as W
from finishline.sources.tables import read_event_cards
from finishline.streaming import loaders as S


def split_by(src, dst, column, parts):
    """Write one landed table as several files.

    With ``parts`` = 0, one file per ``column`` value in value order; else
    ``parts`` files of contiguous rows in (``column``, seq) order.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    os.makedirs(dst, exist_ok=True)
    t = pq.read_table(src)
    if parts:
        keys = [(column, "ascending")] + ([("seq", "ascending")] if column != "seq" and "seq" in t.column_names
                                          else [])
        t = t.sort_by(keys)
        size = -(-t.num_rows // parts)
        chunks = [t.slice(i, size) for i in range(0, t.num_rows, size)]
    else:
        values = sorted(set(t.column(column).to_pylist()))
        chunks = [t.filter(pc.equal(t.column(column), pa.scalar(v, type=t.schema.field(column).type)))
                  for v in values]
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def run(q):
    q.awaitTermination()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_card_stream_restart_and_replay(spark, small, scratch):
    data = small
    src = os.path.join(scratch, "landing")
    staged = split_by(os.path.join(data, "event_cards.parquet"), os.path.join(scratch, "staged"), "seq", 3)
    os.makedirs(src)
    stored = W.read_stored_tables(spark, data)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    os.link(staged[0], os.path.join(src, os.path.basename(staged[0])))
    run(S.start_card_stream(spark, src, stored, out, ck, max_files_per_trigger=1))
    for f in staged[1:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    os.link(staged[0], os.path.join(src, "replayed.parquet"))
    run(S.start_card_stream(spark, src, stored, out, ck, max_files_per_trigger=1))
    streamed = S.card_outcome_counts(S.card_stream_outcomes(spark, out))
    batch = S.card_outcome_counts(L.load_cards(read_event_cards(spark, data), stored).outcomes)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_page_stream_matches_full_crawl_and_keeps_ids(spark, small, scratch):
    """Pages land by time, so crawls come in parts and out of order; each part is loaded, and the first lands twice."""
    src = os.path.join(scratch, "pages")
    staged = split_by(os.path.join(small, "listing_pages.parquet"), os.path.join(scratch, "staged"), "fetched_at", 3)
    os.makedirs(src)
    stored = W.read_stored_tables(spark, small)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    given = {}
    for name, f in enumerate([*staged, staged[0]]):
        os.link(f, os.path.join(src, f"{name}.parquet"))
        run(S.start_page_stream(spark, src, stored, out, ck, max_files_per_trigger=1))
        if name != 1:
            S.load_landed_pages(spark, out, stored)
        wh = S.page_stream_warehouse(spark, out, stored)
        ids = {r.hash_slug: r.id for r in wh.event.collect()} | {(r.event_id, r.distance): r.id for r in wh.modality.collect()}
        assert all(given.get(key, i) == i for key, i in ids.items())
        given |= ids
    streamed = sorted(map(tuple, S.page_stream_outcomes(spark, out).collect()))
    assert streamed == sorted(map(tuple, ingest.ingest_full_crawl(spark, small).collect()))
    inserted = sum(r[5] == "inserted" for r in streamed)
    assert inserted and wh.event.count() == stored.event.count() + inserted
