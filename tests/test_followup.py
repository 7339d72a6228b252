"""Reports on reminders sent, promises and recommendation changes, with results worked out by hand. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from paycadence.operators import followup as FU
from paycadence.operators import reports as M
from paycadence.operators.scoring import weighted_risk_score
from paycadence.sources.tables import PAYER_NOTES_SCHEMA, SENT_REMINDERS_SCHEMA

AS_OF = date(2026, 3, 2)
INVOICES = "invoice_id string, customer_id bigint, due_date date, amount double"
PAID = "posting_id bigint, invoice_id string, amount double, paid_at timestamp"


def at(day, hour=12):
    return datetime(2026, 2, day, hour)


@pytest.fixture
def sent(spark):
    rows = [
        (1, 7, "a", " Email", "high", at(1)), (1, 7, "a", " Email", "high", at(1)), (2, 7, "a", "email", "high", at(9)),
        (3, 7, None, None, "low", at(2)), (4, None, "b", "sms", "low", at(2)), (5, 8, "b", "sms", "low", at(20)),
    ]
    return spark.createDataFrame(rows, SENT_REMINDERS_SCHEMA)


@pytest.fixture
def paid(spark):
    return spark.createDataFrame([(1, "a", 60.0, at(5)), (2, "a", 40.0, at(6)), (3, "b", -5.0, at(25))], PAID)


@pytest.fixture
def invoices(spark):
    rows = [("a", 7, date(2026, 2, 10), 100.0), ("b", 8, date(2026, 2, 10), 50.0), ("c", 8, date(2026, 4, 1), None)]
    return spark.createDataFrame(rows, INVOICES)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_contact_history(sent, paid):
    got = rows(FU.contact_history(sent, paid))
    assert got == sorted([(7, "email", 2, 1, at(1), at(9), 1), (7, None, 1, 0, at(2), at(2), 0), (8, "sms", 1, 1, at(20), at(20), 0)], key=str)


def test_channel_effectiveness(sent, paid, invoices):
    # The reminder of the 9th comes after settlement, that of the 20th after the due date
    assert rows(FU.channel_effectiveness(sent, invoices, paid, AS_OF)) == [("email", "high", 1, 1, 100.0), ("sms", "low", 1, 0, 0.0)]


@pytest.mark.parametrize(
    "note, expected",
    [
        ("vou pagar dia 11/02", date(2026, 2, 11)),
        ("VOU   PAGAR no dia 09/02", date(2027, 2, 9)),
        ("pagarei dia 31/02, ou dia 01/03/2026", date(2026, 3, 1)),
        ("prometo pagar dia 29/02", date(2028, 2, 29)),
        ("não vou pagar dia 11/02", None),
        ("não vou pagar hoje, pagarei dia 12/02", date(2026, 2, 12)),
        ("dia 11/02 vou pagar", None),
        ("vou pagar dia 11/02/20261", None),
        ("vou pagar bom-dia 11/2", None),
        ("já paguei dia 11/02", None),
        ("", None),
        (None, None),
    ],
)
def test_promised_date(spark, note, expected):
    df = spark.createDataFrame([(1, 7, "a", at(10), note)], PAYER_NOTES_SCHEMA)
    assert df.select(FU.promised_date("note", "written_at")).first()[0] == expected


def test_promises(spark, paid, invoices):
    notes = [
        (1, 7, "a", at(5, 20), "vou pagar dia 06/02"), (2, 7, "a", at(5, 20), "pagarei dia 05/02"), (3, 7, "a", at(8), "pagarei dia 09/02"),
        (4, 8, "b", at(8), "pagarei dia 05/03"), (5, 8, "c", at(8), "pagarei dia 09/02"), (6, 8, None, at(8), "pagarei dia 09/02"),
        (1, 7, "a", at(5, 20), "vou pagar dia 06/02"),
    ]
    got = FU.promises_to_pay(spark.createDataFrame(notes, PAYER_NOTES_SCHEMA), invoices, paid, AS_OF)
    assert rows(got.select("note_id", "owed", "paid", "status")) == [
        (1, 40.0, 40.0, "kept"), (2, 40.0, 0.0, "broken"), (3, 0.0, 0.0, "nothing_owed"), (4, 50.0, -5.0, "open"),
        (5, None, 0.0, "unknown"), (6, None, 0.0, "unknown"),
    ]


def test_overdue_followup(spark, sent, invoices):
    status = invoices.withColumn("remaining", F.col("amount"))
    indicators = spark.createDataFrame([(7, "high", 9.0)], "customer_id bigint, risk_level string, max_days_late double")
    notes = spark.createDataFrame([(1, 7, "a", at(10), "x"), (2, 8, "b", at(3), "y")], PAYER_NOTES_SCHEMA)
    assert rows(FU.overdue_followup(status, indicators, sent, notes, AS_OF)) == [
        ("a", 7, date(2026, 2, 10), 20, 100.0, "high", 9.0, 2, at(9), at(10), True),
        ("b", 8, date(2026, 2, 10), 20, 50.0, "unknown", None, 2, at(20), at(3), False),
    ]


def test_shareable_groups_are_never_small(spark):
    labels = [("high", "a")] * 3 + [("high", "b")] + [("high", "c")] + [("low", "a")]
    df = spark.createDataFrame(labels, "risk_level string, age_band string").withColumns(
        {c: F.lit("x") for c in M.SHARED_LABELS if c not in ("risk_level", "age_band")} | {"total_due": F.lit(1.0), "prioritized_amount": F.lit(2.0)}
    )
    got = M.shareable_indicators(df, k=2).select("risk_level", "age_band", "contact_action", "n_customers", "total_due")
    assert rows(got) == [("high", "a", "x", 3, 3.0), ("high", "withheld", "withheld", 2, 2.0)]


def test_campaign_simulation(spark):
    rows = [(1, "ready", "high", 100.0), (2, "ready", "low", 50.0), (3, "ready", "medium", None), (4, "blocked", "high", 9.0)]
    df = spark.createDataFrame(rows, "customer_id bigint, automation_status string, final_priority string, amount double")
    rates = spark.createDataFrame([(1, 50.0), (2, 100.0), (3, 1.0), (4, 9.0)], "customer_id bigint, late_pct double")
    assert [tuple(r) for r in M.campaign_simulation(df, rates).collect()] == [
        ("high", 1, 100.0, 50.0, 50.0), ("medium_high", 1, 100.0, 50.0, 50.0), ("medium", 2, 100.0, 50.0, 50.0), ("low", 3, 150.0, 100.0, 100.0),
    ]
    assert [tuple(r) for r in M.campaign_simulation(df.limit(0), rates).collect()] == [(r, 0, 0.0, 0.0, None) for r in M.CAMPAIGN_REACHES]


def test_recommendation_changes(spark):
    schema = "customer_id bigint, invoice_id string, automation_status string, final_priority string, final_channel string, final_action string"
    old = spark.createDataFrame([(1, "a", "ready", "low", None, "x"), (2, "b", "ready", "low", "sms", "x"), (3, "c", "ready", "low", "sms", "x")], schema)
    new = spark.createDataFrame([(1, "a", "ready", "low", None, "x"), (2, "b", "ready", "high", "sms", "x"), (4, "d", "ready", "low", "sms", "x")], schema)
    got = M.recommendation_changes(old, new).select("customer_id", "change", "old_priority", "new_priority")
    assert rows(got) == [(2, "changed", "low", "high"), (3, "removed", "low", None), (4, "added", None, "low")]


def test_value_ranges(spark):
    df = spark.createDataFrame([(-1.0, 20), (float("nan"), 30), (None, None)], "income double, age_years int").withColumns(
        {c: F.lit(None).cast("double") for c in M.VALUE_RANGE_COLUMNS if c not in ("income", "age_years")}
    )
    got = {r[0]: tuple(r)[1:] for r in M.registry_value_ranges(df).collect()}
    assert len(got) == 6 and got["income"] == (1, -1.0, -1.0, 1) and got["age_years"] == (2, 20.0, 30.0, 0) and got["credit"] == (0, None, None, 0)


def test_weighted_score_keeps_every_payer_and_every_day_late(spark, invoices):
    schema = "customer_id bigint, null_due_day int, due_day double, amount_due double, days_late double, timing_status string"
    df = spark.createDataFrame(
        [(1, 0, -9.0, 10.0, 91.0, "late"), (2, 0, -9.0, 10.0, 900.0, "late"), (3, 1, 0.0, 10.0, 0.0, "on_time"), (4, 0, -9.0, 10.0, 30.0, "late")], schema
    )
    got = {r.customer_id: (r.n_rows, r.weighted_late_share) for r in weighted_risk_score(df, invoices).collect()}
    assert got == {1: (1, 0.7521), 2: (1, 0.9677), 3: (0, 0.0), 4: (1, 0.5)}
