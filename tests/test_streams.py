"""Streaming jobs give the batch result whatever the micro-batch boundaries, and survive restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from feeds import land_in_arrival_order
from paycadence.operators import postings as PO
from paycadence.plans import queries as Q
from paycadence.plans.layers import Layers
from paycadence.streaming import postings as S


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    from conftest import data_root
    from paycadence.session import run_dir

    base = f"{data_root()}/{request.param}"
    L = Layers(spark, base)
    landing = run_dir(spark, "landing")
    source = land_in_arrival_order(L.raw_postings, landing, 4)
    return base, L, source


def test_dedupe_matches_batch(spark, feed, scratch):
    base, L, source = feed
    out = Q.stream_dedupe_postings(spark, base, scratch, source)
    same_rows(rows(out.select(*PO.dedupe_postings(L.raw_postings).columns)), rows(PO.dedupe_postings(L.raw_postings)))


def test_each_posting_is_written_once(spark, feed, scratch):
    base, L, source = feed
    total = Q.stream_dedupe_postings(spark, base, scratch, source).count()
    sink = spark.read.parquet(f"{scratch}/postings")
    assert sink.count() == sink.select("posting_id").distinct().count() == total > 0


def test_postings_behind_the_watermark_are_dropped(spark, scratch):
    from paycadence.session import run_dir
    from paycadence.sources.tables import POSTINGS_SCHEMA

    # Made up for this test: one posting a batch; the last but one comes two days after its hour has been emitted
    paid = [dt.datetime(2026, 2, day, hour) for day, hour in ((10, 12), (12, 12), (12, 13), (10, 15), (14, 9), (14, 10))]
    rows = [(i, "INV", 1, 5.0, "pix", at, dt.datetime(2026, 2, 15, i), None) for i, at in enumerate(paid)]
    source = land_in_arrival_order(spark.createDataFrame(rows, POSTINGS_SCHEMA), run_dir(spark, "landing-late"), 6)
    windows = S.watermark_windows(spark, source, S.StreamRun(spark, scratch))
    assert sorted(r.window_start for r in windows.collect()) == [paid[0], paid[1], paid[2]]


def test_paid_totals_match_batch(spark, feed, scratch):
    base, L, source = feed
    out = Q.stream_invoice_paid_totals(spark, base, scratch, source)
    same_rows(rows(out), rows(PO.invoice_paid_totals(L.postings_once)))


def test_last_payment_matches_batch(spark, feed, scratch):
    base, L, source = feed
    out = Q.stream_customer_last_payment(spark, base, scratch, source)
    same_rows(rows(out), rows(PO.customer_last_payment(L.postings_once)))


def test_daily_collections_match_batch(spark, feed, scratch):
    base, L, source = feed
    out = Q.stream_daily_collections(spark, base, scratch, source)
    same_rows(rows(out), rows(PO.daily_collections(L.postings_once)))


def test_hourly_collections_match_batch(spark, feed, scratch):
    base, L, source = feed
    out = Q.stream_hourly_collections(spark, base, scratch, source)
    same_rows(rows(out), rows(PO.hourly_collections(L.postings_once)))


def test_late_and_unmatched_match_batch(spark, feed, scratch):
    base, L, source = feed
    late = Q.stream_late_postings(spark, base, f"{scratch}/late", source)
    same_rows(rows(late), rows(PO.late_postings(L.postings_once)))
    unmatched = Q.stream_unmatched_postings(spark, base, f"{scratch}/unmatched", source)
    same_rows(rows(unmatched), rows(PO.unmatched_postings(L.postings_once, L.raw_invoices)))


def test_settled_invoices_match_batch(spark, feed, scratch):
    base, L, source = feed
    out = Q.stream_settled_invoices(spark, base, scratch, source)
    same_rows(rows(out), rows(PO.settled_invoices(L.current_invoices, L.postings_once)))


def test_an_invoice_is_emitted_once_when_settled(spark, scratch):
    from paycadence.session import run_dir
    from paycadence.sources.tables import INVOICES_SCHEMA, POSTINGS_SCHEMA

    t0 = dt.datetime(2026, 2, 10, 9)
    # Made up for this test: the second posting settles the invoice, the third arrives after that
    inv = spark.createDataFrame([("INV-S", 1, dt.date(2026, 3, 3), 100.0, t0)], INVOICES_SCHEMA)
    later = lambda h: t0 + dt.timedelta(hours=h)
    postings = [(i, "INV-S", 1, 50.0, "pix", later(i), later(i), None) for i in (1, 2, 3)]
    source = land_in_arrival_order(spark.createDataFrame(postings, POSTINGS_SCHEMA), run_dir(spark, "landing-settled"), 3)
    # The invoice is unknown during the first run
    first = S.StreamSource(source.folder, "batch-00000.parquet", max_files_per_trigger=1)
    run = S.StreamRun(spark, scratch)
    assert S.settled_invoices(spark, first, run, inv.limit(0)).count() == 0
    now = S.settled_invoices(spark, source, run, inv).collect()
    assert [(r.settled_at, r.paid_amount, r.overpaid) for r in now] == [(later(2), 150.0, 50.0)]
    assert S.emitted_settlements(spark, run).count() == 1


def test_suppressed_queue_drops_paid_invoices(spark, feed, scratch):
    base, L, source = feed
    out = Q.stream_suppress_paid_reminders(spark, base, scratch, source)
    ready = L.recommendations_full.where(F.col("automation_status") == "ready")
    status = PO.invoice_payment_status(L.current_invoices, L.postings_once).select("invoice_id", "paid_amount")
    expected = ready.join(status, "invoice_id", "left").select(
        "customer_id", "invoice_id", "amount", F.coalesce("paid_amount", F.lit(0.0)).alias("paid_so_far"),
        "final_priority", "final_channel",
    ).where(F.col("amount").isNull() | (F.col("paid_so_far") < F.col("amount")))
    same_rows(rows(out), rows(expected))


def test_restart_resumes_without_loss_or_double_count(spark, scratch):
    from conftest import data_root
    from paycadence.session import run_dir

    base = f"{data_root()}/sf0.01"
    L = Layers(spark, base)
    landing = run_dir(spark, "landing-steps")
    land_in_arrival_order(L.raw_postings, landing, 4, only=[0, 1])
    source = S.StreamSource(landing, "*.parquet", max_files_per_trigger=1)
    first = Q.stream_invoice_paid_totals(spark, base, scratch, source).count()
    assert first > 0
    land_in_arrival_order(L.raw_postings, landing, 4, only=[2, 3])
    again = Q.stream_invoice_paid_totals(spark, base, scratch, source)
    same_rows(rows(again), rows(PO.invoice_paid_totals(L.postings_once)))


def test_double_payments_on_built_rows(spark, scratch, tmp_path_factory):
    from paycadence.session import run_dir
    from paycadence.sources.tables import POSTINGS_SCHEMA

    t0 = dt.datetime(2026, 2, 10, 23, 55, 0)
    # Postings made up for this test: a triple within ten minutes across midnight,
    # a pair eleven minutes apart, a same-time pair, a different amount and a redelivery.
    data = [
        (1, "INV-A", 7, 100.0, "pix", t0, t0 + dt.timedelta(minutes=1), None),
        (2, "INV-A", 7, 100.0, "pix", t0 + dt.timedelta(minutes=4), t0 + dt.timedelta(days=3), None),
        (3, "INV-A", 7, 100.0, "pix", t0 + dt.timedelta(minutes=10), t0 + dt.timedelta(minutes=11), None),
        (4, "INV-A", 7, 100.0, "pix", t0 + dt.timedelta(minutes=21), t0 + dt.timedelta(minutes=22), None),
        (5, "INV-A", 7, 99.99, "pix", t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=3), None),
        (6, "INV-B", 8, 50.0, "card", t0, t0 + dt.timedelta(minutes=1), None),
        (7, "INV-B", 8, 50.0, "card", t0, t0 + dt.timedelta(minutes=2), None),
        (2, "INV-A", 7, 100.0, "pix", t0 + dt.timedelta(minutes=4), t0 + dt.timedelta(days=4), None),
        (8, None, 9, 50.0, "card", t0, t0 + dt.timedelta(minutes=2), None),
    ]
    df = spark.createDataFrame(data, POSTINGS_SCHEMA)
    landing = run_dir(spark, "landing-pairs")
    source = land_in_arrival_order(df, landing, 3)
    out = S.double_payments(spark, source, S.StreamRun(spark, scratch))
    got = sorted((r.first_posting_id, r.second_posting_id, r.gap_seconds) for r in out.collect())
    assert got == [(1, 2, 240), (1, 3, 600), (2, 3, 360), (6, 7, 0)]
    batch = sorted((r.first_posting_id, r.second_posting_id, r.gap_seconds) for r in PO.double_payments(PO.dedupe_postings(df)).collect())
    assert batch == got


def test_hourly_windows_are_emitted_once_and_final(spark, feed, scratch):
    base, L, source = feed
    run = S.StreamRun(spark, scratch)
    final = S.hourly_collections(spark, source, run)
    emitted = S.emitted_windows(spark, run)
    assert emitted.count() == emitted.select("window_start").distinct().count() > 0
    cols = ["window_start", "n_postings", "amount", "n_invoices"]
    joined = emitted.select(*cols).join(final.select(*cols), cols, "left_anti")
    assert joined.count() == 0


def test_settlement_with_a_refund_inside_an_hour(spark, scratch):
    from paycadence.sources.tables import INVOICES_SCHEMA, POSTINGS_SCHEMA

    t0 = dt.datetime(2026, 2, 10, 9, 0, 0)
    # Made up for this test: the invoice is reached at 09:20, a refund at 09:40 drops below it,
    # and a posting in the next hour reaches it again.
    inv = spark.createDataFrame([("INV-R", 1, dt.date(2026, 3, 3), 100.0, t0)], INVOICES_SCHEMA)
    rows = [
        (1, "INV-R", 1, 60.0, "pix", t0 + dt.timedelta(minutes=10), t0 + dt.timedelta(minutes=11), None),
        (2, "INV-R", 1, 40.0, "pix", t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(minutes=21), None),
        (3, "INV-R", 1, -30.0, "pix", t0 + dt.timedelta(minutes=40), t0 + dt.timedelta(minutes=41), None),
        (4, "INV-R", 1, 30.0, "pix", t0 + dt.timedelta(minutes=70), t0 + dt.timedelta(minutes=71), None),
    ]
    once = PO.dedupe_postings(spark.createDataFrame(rows, POSTINGS_SCHEMA))
    r = PO.settled_invoices(inv, once).first()
    assert r.settled_at == t0 + dt.timedelta(minutes=20) and r.n_postings == 4 and r.paid_amount == 100.0


def test_unanswered_reminders_queue_once_and_resume(spark, scratch):
    from paycadence.session import run_dir
    from paycadence.sources.tables import PAYER_NOTES_SCHEMA, POSTINGS_SCHEMA, SENT_REMINDERS_SCHEMA

    t0, hour = dt.datetime(2026, 2, 10), dt.timedelta(hours=1)
    run, folder = S.StreamRun(spark, scratch), run_dir(spark, "three-feeds")

    def arrive(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def unanswered(as_of):
        feeds = [S.StreamSource.table(folder, n) for n in ("sent_reminders", "payment_postings", "payer_notes")]
        return sorted(r.send_id for r in S.unanswered_reminders(spark, *feeds, run, as_of).collect())

    # Made up for this test: a and b get answers at the very ends of the time, c an early one, d a refund, e a late note
    arrive("sent_reminders", SENT_REMINDERS_SCHEMA, [(i, 1, inv, "email", "low", t0) for i, inv in enumerate(("a", "b", "c", "d", "e", None))] + [(2, 1, "c", "email", "low", t0)])
    paid = [("a", 5.0, 72 * hour), ("c", 5.0, 0 * hour), ("d", -5.0, hour)]
    arrive("payment_postings", POSTINGS_SCHEMA, [(i, inv, 1, amount, "pix", t0, t0 + after, None) for i, (inv, amount, after) in enumerate(paid)])
    arrive("payer_notes", PAYER_NOTES_SCHEMA, [(1, 1, "b", t0 + hour / 60, "?"), (2, 1, "e", t0 + 73 * hour, "?")])
    assert unanswered(t0 + 71 * hour) == []
    assert unanswered(t0 + 72 * hour) == [2, 3, 4]
    # A note about c arrives late, and a new reminder comes in
    arrive("payer_notes", PAYER_NOTES_SCHEMA, [(3, 1, "c", t0 + hour, "?")])
    arrive("sent_reminders", SENT_REMINDERS_SCHEMA, [(9, 1, "z", "email", "low", t0)])
    assert unanswered(t0 + 80 * hour) == [3, 4, 9]
    assert sorted((r.send_id, r.batch_id) for r in S.queued_reminders(spark, run).collect()) == [(2, 0), (3, 0), (4, 0), (9, 1)]
