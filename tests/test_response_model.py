"""The model of responses to reminders: labels by hand, nothing learned from later events, and a plan for every ready customer."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from paycadence.operators import models
from paycadence.plans import queries as Q
from paycadence.sources.tables import INVOICES_SCHEMA, SENT_REMINDERS_SCHEMA

T0 = datetime(2026, 2, 10, 9)
DAY = timedelta(days=1)


def test_rows_know_nothing_later_than_the_reminder(spark):
    # Made up for the test: invoice a is revised and paid off after its second reminder, b was settled before, c is unknown
    versions = [("a", 1, date(2026, 2, 14), 100.0, T0 - DAY), ("a", 1, date(2026, 2, 20), 90.0, T0 + 3 * DAY), ("b", 1, date(2026, 2, 14), 5.0, T0 - DAY)]
    paid = [(1, "a", 25.0, T0 + DAY), (2, "a", 70.0, T0 + 9 * DAY), (3, "b", 5.0, T0 - DAY)]
    sent = [(1, 1, "a", " Email", "low", T0), (2, None, "a", "phone", "low", T0 + 2 * DAY), (2, None, "a", "phone", "low", T0 + 2 * DAY), (3, 1, "b", "email", "low", T0), (4, 1, "c", "email", "low", T0), (5, 1, "a", "email", "low", T0 + 14 * DAY)]
    invoices = spark.createDataFrame(versions, INVOICES_SCHEMA)
    once = spark.createDataFrame([(*p, p[3]) for p in paid], "posting_id bigint, invoice_id string, amount double, paid_at timestamp, received_at timestamp")
    current = invoices.where(F.col("updated_at") != F.lit(T0 - DAY)).unionByName(invoices.where("invoice_id = 'b'"))
    customers = spark.createDataFrame([(1, *[1.0] * len(models.CUSTOMER_FEATURES))], "customer_id bigint, " + ", ".join(f"{c} double" for c in models.CUSTOMER_FEATURES))
    rows = models.reminder_response_rows(spark.createDataFrame(sent, SENT_REMINDERS_SCHEMA), invoices, current, once, customers, T0 + 18 * DAY)
    got = rows.select("send_id", "customer_id", "label", "by_email", "by_phone", "days_to_due", "owed", "paid_share", "n_reminded").orderBy("send_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, False, 1.0, 0.0, 4, 100.0, 0.0, 0), (2, -1, True, 0.0, 1.0, 2, 100.0, 0.25, 1)]


def test_every_ready_customer_with_a_channel_gets_a_day_until_the_due_date(spark, sf001, scratch):
    scores = Q.reminder_response_model(spark, sf001, scratch)
    assert scores.count() == scores.select("send_id").distinct().where("send_id is not null").count() > 0
    assert scores.where("p_paid < 0 or p_paid > 1 or p_paid is null or label is null").count() == 0
    plan = spark.read.parquet(f"{scratch}/plan")
    ready = Q.recommend_contacts_full_history(spark, sf001).where("automation_status = 'ready'")
    assert plan.count() == plan.select("customer_id").distinct().count() == ready.count()
    due = Q.reminder_base(spark, sf001).select("invoice_id", "due_date")
    assert plan.join(due, "invoice_id").where("send_date between date'2026-03-02' and due_date and channel is not null").count() == plan.count()
