"""Invariants that hold whatever the data: row counts, keys, blocking, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import same_rows
from paycadence.operators import behavior as B
from paycadence.operators import cleaning as C
from paycadence.operators import decisions as D
from paycadence.operators import indicators as G
from paycadence.operators import reminders as R
from paycadence.plans.layers import Layers


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_every_row(spark, odd):
    L = Layers(spark, odd)
    assert L.payments.count() == L.raw_payments.count()
    assert L.customers.count() == L.raw_registry.count()


def test_one_row_per_key(spark, odd):
    L = Layers(spark, odd)
    for df, key in ((L.behavior, "customer_id"), (L.indicators, "customer_id"), (L.reminders, "invoice_id"),
                    (L.decisions, "customer_id"), (L.recommendations, "customer_id")):
        assert df.count() == df.select(key).distinct().count()
    assert L.indicators.count() == L.behavior.count()


def test_blocked_means_no_channel_and_review(spark, odd):
    rec = Layers(spark, odd).recommendations
    bad = rec.where((F.col("automation_status") == "blocked") & ((F.col("final_channel") != "none") | ~F.col("needs_review")))
    assert bad.count() == 0
    assert rec.where(F.col("message").isNull() | (F.col("message") == "")).count() == 0


def test_repartitioning_changes_no_result(spark, odd):
    L = Layers(spark, odd)
    shuffled_raw = L.raw_payments.repartition(7, F.rand(seed=3))
    shuffled_reg = L.raw_registry.repartition(5, F.rand(seed=5))
    shuffled_inv = L.raw_invoices.repartition(3, F.rand(seed=7))
    beh = B.behavior_by(C.clean_payments_full(shuffled_raw), ["customer_id"])
    ind = G.customer_indicators_full(beh, C.clean_customers(shuffled_reg))
    rec = D.recommend(D.decide(R.reminder_base_full(ind, shuffled_inv), "minimal")).select(*D.RECOMMEND_COLUMNS)
    same_rows(rows(beh.select(*B.BEHAVIOR_COLUMNS)), rows(L.behavior))
    same_rows(rows(rec), rows(L.recommendations))
