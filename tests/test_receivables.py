"""Receivables, cash application and messages on small tables, worked out by hand or unit by unit. All rows are made up."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from paycadence.operators import history as H
from paycadence.operators import receivables as RC
from paycadence.operators import reminders as R
from paycadence.plans import queries as Q

STATUS = "invoice_id string, customer_id bigint, due_date date, remaining double"
UNMATCHED = "posting_id bigint, customer_id bigint, amount double, paid_at timestamp"


def cent_by_cent(payments: list[tuple], invoices: list[tuple]) -> dict[tuple, float]:
    """Hand out every cent on its own."""
    out: dict[tuple, int] = {}
    open_invoices = sorted((i for i in invoices if i[1] is not None and i[3] > 0), key=lambda i: (i[2] is None, i[2] or date.min, i[0]))
    left = {i[0]: round(i[3] * 100) for i in open_invoices}
    for posting, customer, amount, _ in sorted(payments, key=lambda p: (p[3], p[0])):
        for _ in range(max(0, round(amount * 100))):
            target = next((i[0] for i in open_invoices if customer is not None and i[1] == customer and left[i[0]]), None)
            if target:
                left[target] -= 1
            out[posting, target] = out.get((posting, target), 0) + 1
    return {k: v / 100 for k, v in out.items()}


def test_suspense_payments_settle_the_oldest_invoices_first(spark):
    rng = random.Random(4)
    customers = [1, 2, 3, None]
    payments = [(i, rng.choice(customers), rng.choice([0.5, 1.0, 1.25, 3.0, -1.0, 0.0]), datetime(2026, 2, rng.randint(1, 5))) for i in range(40)]
    invoices = [(f"i{i:02}", rng.choice(customers), rng.choice([None, date(2026, 3, 1), date(2026, 3, 2)]), rng.choice([0.75, 1.0, 2.5, 0.0, -2.0])) for i in range(30)]
    got = RC.allocate_payments(spark.createDataFrame(payments, UNMATCHED), spark.createDataFrame(invoices, STATUS)).collect()
    assert {(r.posting_id, r.invoice_id): r.applied for r in got} == cent_by_cent(payments, invoices)
    assert len(got) == len({(r.posting_id, r.invoice_id) for r in got})


def test_allocations_of_the_whole_tables_add_up(spark, sf001):
    applied = Q.allocate_suspense_payments(spark, sf001).toPandas()
    assert applied.invoice_id.notna().any() and (applied.applied > 0).all()
    status = Q.invoice_payment_status(spark, sf001).toPandas().set_index("invoice_id").remaining
    by_invoice = applied.groupby("invoice_id").applied.sum()
    assert (by_invoice <= status[by_invoice.index] + 1e-6).all()
    postings = Q.stream_unmatched_postings(spark, sf001).toPandas().set_index("posting_id").amount
    assert applied.groupby("posting_id").applied.sum().sub(postings[postings > 0]).abs().max() < 1e-6


def test_later_versions_and_payments_never_change_a_day(spark):
    versions = [("a", 1, date(2026, 2, 27), 10.0, datetime(2026, 2, 1)), ("a", 1, date(2026, 3, 9), 12.0, datetime(2026, 2, 28, 5)), ("b", 1, None, None, datetime(2026, 2, 1))]
    invoices = spark.createDataFrame(versions, "invoice_id string, customer_id bigint, due_date date, amount double, updated_at timestamp")
    paid = [("a", 4.0, datetime(2026, 2, 26, 23, 59)), ("a", 8.0, datetime(2026, 3, 1)), (None, 8.0, datetime(2026, 2, 1))]
    once = spark.createDataFrame(paid, "invoice_id string, amount double, received_at timestamp")
    got = [tuple(r)[1:] for r in RC.receivables_by_day(invoices, once, days=5).orderBy("day").collect()]
    assert got == [(1, 10.0, 0, 0.0), (1, 6.0, 0, 0.0), (1, 6.0, 1, 6.0), (1, 8.0, 0, 0.0), (0, 0.0, 0, 0.0)]


def test_messages_cover_all_invoices_and_fit_their_channel(spark):
    ready = [(1, "ready", "mobile"), (2, "ready", "email"), (3, "blocked", "none"), (4, "ready", "phone"), (5, "ready", "email")]
    owed = [(1, 1, 999999999.5, date(2026, 3, 4))] * 1200 + [(2, 1, 1234.5, date(2026, 3, 5)), (3, 1, 5.0, date(2026, 3, 5)), (4, 1, 0.1, date(2026, 3, 7)), (4, 1, 0.2, date(2026, 3, 6)), (4, 0, 9.0, date(2026, 3, 3)), (5, 1, -5.0, date(2026, 3, 5))]
    got = {
        r.customer_id: r
        for r in R.channel_messages(
            spark.createDataFrame(ready, "customer_id bigint, automation_status string, final_channel string"),
            spark.createDataFrame(owed, "customer_id bigint, is_eligible int, amount double, due_date date"),
        ).collect()
    }
    assert got.keys() == {1, 2, 4}
    assert len(got[1].body) <= 160 and "1200" in got[1].body and "04/03/2026" in got[1].body and got[1].subject is None
    assert "R$ 1.234,50" in got[2].body and "05/03/2026" in got[2].body and got[2].subject
    assert (got[4].n_invoices, got[4].total_amount, got[4].first_due_date, got[4].subject) == (2, 0.3, date(2026, 3, 6), None)


@pytest.mark.parametrize("scale", [1.0, 100.0])
def test_history_extracts_take_the_layout_of_the_rules(spark, scratch, scale):
    rows = [(7, 0.25 * scale, 3.0, 9, "x"), (7, 0.25 * scale, 3.0, 9, "y"), (8, None, None, 1, "x"), (9, 1.0 * scale, 5.0, 2, "x")]
    extract = spark.createDataFrame(rows, "customer_id bigint, late_pct double, mean_days_late double, n_late bigint, note string")
    got = Q.load_history_extract(extract, scratch)
    assert got.columns == ["customer_id", *H.HISTORY_NAMES, "n_late"]
    assert sorted(map(tuple, got.collect())) == [(7, 25.0, 3.0, None, None, None, 9), (8, None, None, None, None, None, 1), (9, 100.0, 5.0, None, None, None, 2)]
    assert spark.read.parquet(f"{scratch}/collapsed").first().n_collapsed == 1
