"""Payment postings: deduplication, reconciliation with invoices and collection reports.

These are the batch definitions. The streaming jobs in
``paycadence.streaming`` maintain the same results incrementally, and the
tests hold them to these definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycadence.functions.expr import clean_text, first_match, money, utc_date

POSTING_COLUMNS = ["posting_id", "invoice_id", "customer_id", "amount", "method", "paid_at", "received_at"]
HOUR_MICROS = 3600 * 1_000_000


def lag_micros() -> F.Column:
    """received_at - paid_at in microseconds."""
    return F.unix_micros("received_at") - F.unix_micros("paid_at")


def normalized_method() -> F.Column:
    """Method with surrounding white space removed and lower-cased; no translation."""
    return clean_text("method")


def dedupe_postings(postings: DataFrame) -> DataFrame:
    """One row per posting id: its first-received copy and how many copies arrived."""
    first = F.min_by(F.struct(*[c for c in POSTING_COLUMNS if c != "posting_id"]), F.col("received_at"))
    return postings.groupBy("posting_id").agg(first.alias("_p"), F.count(F.lit(1)).alias("n_deliveries")).select(
        "posting_id", "_p.invoice_id", "_p.customer_id", "_p.amount", "_p.method", "_p.paid_at", "_p.received_at",
        "n_deliveries",
    )


def invoice_paid_totals(once: DataFrame) -> DataFrame:
    """Per invoice id as written: postings, exact paid total, first and last payment time."""
    return (
        once.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.round(F.sum(money("amount")), 2).cast("double").alias("paid_amount"),
            F.min("paid_at").alias("first_paid_at"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )


def invoice_payment_status(current_invoices: DataFrame, once: DataFrame) -> DataFrame:
    """Each current invoice with what has been paid against it and what remains."""
    paid = (
        once.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("n_postings"), F.sum(money("amount")).alias("_paid"))
    )
    j = current_invoices.select("invoice_id", "customer_id", "due_date", "amount").join(paid, "invoice_id", "left")
    paid_amount = F.round(F.coalesce(F.col("_paid"), F.lit(0).cast("decimal(38,6)")), 2)
    remaining = F.round(money("amount") - paid_amount, 2)
    out = j.select(
        "invoice_id", "customer_id", "due_date", "amount",
        F.coalesce(F.col("n_postings"), F.lit(0).cast("bigint")).alias("n_postings"),
        paid_amount.alias("_paid_dec"),
        remaining.cast("double").alias("remaining"),
    )
    status = first_match(
        [
            (F.col("amount").isNull(), "no_amount"),
            (F.col("_paid_dec") == 0, "unpaid"),
            (F.col("_paid_dec") < money("amount"), "partial"),
            (F.col("_paid_dec") == money("amount"), "paid"),
        ],
        "overpaid",
    )
    return out.withColumn("status", status).select(
        "invoice_id", "customer_id", "due_date", "amount", "n_postings",
        F.col("_paid_dec").cast("double").alias("paid_amount"), "remaining", "status",
    )


def cents(amount: str = "amount") -> F.Column:
    """An amount as whole cents."""
    return F.round(F.col(amount) * F.lit(100.0), 0).cast("bigint")


def settled_invoices(current_invoices: DataFrame, once: DataFrame) -> DataFrame:
    """Invoices whose postings, in payment order, reach the amount; with the moment they did.

    Running totals are whole cents. Postings are ordered only within each
    invoice and hour of payment; each hour contributes its total and its
    highest running total, a running total over those hour rows finds the
    first hour in which the invoice reaches its amount (refunds included),
    and the posting that reaches it is read from that hour. An invoice with
    very many postings is thus spread over its hours instead of one sort.
    """
    inv = current_invoices.where(F.col("amount").isNotNull() & (F.col("amount") > 0)).select(
        "invoice_id", "customer_id", F.col("amount").alias("inv_amount"), cents("amount").alias("_target")
    )
    p = (
        once.where(F.col("invoice_id").isNotNull())
        .select("invoice_id", "posting_id", "amount", "paid_at")
        .join(inv.select("invoice_id", "_target"), "invoice_id")
        .withColumn("_cents", cents("amount"))
        .withColumn("_hour", F.floor(F.unix_micros("paid_at") / F.lit(HOUR_MICROS)))
    )
    w_in = Window.partitionBy("invoice_id", "_hour").orderBy("paid_at", "posting_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    p = p.withColumn("_in", F.sum("_cents").over(w_in))
    hours = p.groupBy("invoice_id", "_target", "_hour").agg(F.sum("_cents").alias("_hc"), F.max("_in").alias("_hmax"))
    w_hours = Window.partitionBy("invoice_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumn("_before", F.sum("_hc").over(w_hours) - F.col("_hc"))
    hit_hour = (
        hours.where(F.col("_before") + F.col("_hmax") >= F.col("_target"))
        .groupBy("invoice_id")
        .agg(F.min_by(F.struct("_hour", "_before"), F.col("_hour")).alias("_h"))
        .select("invoice_id", F.col("_h._hour").alias("_hour"), F.col("_h._before").alias("_before"))
    )
    settled = (
        p.join(hit_hour, ["invoice_id", "_hour"])
        .where(F.col("_before") + F.col("_in") >= F.col("_target"))
        .groupBy("invoice_id")
        .agg(F.min(F.struct("paid_at", "posting_id")).alias("_hit"))
    )
    totals = p.groupBy("invoice_id").agg(F.sum(money("amount")).alias("_paid"), F.count(F.lit(1)).alias("n_postings"))
    return (
        settled.join(totals, "invoice_id")
        .join(inv, "invoice_id")
        .select(
            "invoice_id", "customer_id", F.col("inv_amount").alias("amount"),
            F.round("_paid", 2).cast("double").alias("paid_amount"), "n_postings",
            F.col("_hit.paid_at").alias("settled_at"),
            F.round(F.col("_paid") - money("inv_amount"), 2).cast("double").alias("overpaid"),
        )
    )


def daily_collections(once: DataFrame, max_lag_hours: int = 48) -> DataFrame:
    """Per UTC payment date and normalized method: postings received in time, amount, customers."""
    return (
        once.where(lag_micros() <= F.lit(max_lag_hours * HOUR_MICROS))
        .groupBy(utc_date("paid_at").alias("pay_date"), normalized_method().alias("method"))
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.round(F.sum(money("amount")), 2).cast("double").alias("amount"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )


def late_postings(once: DataFrame, max_lag_hours: int = 48) -> DataFrame:
    """Postings that arrived more than max_lag_hours after they were paid."""
    return once.where(lag_micros() > F.lit(max_lag_hours * HOUR_MICROS)).select(
        "posting_id", "invoice_id", "amount", "paid_at", "received_at",
        (lag_micros() / F.lit(float(HOUR_MICROS))).alias("lateness_hours"),
    )


def customer_last_payment(once: DataFrame) -> DataFrame:
    """Per customer: postings, exact total and the latest payment (ties by larger posting id)."""
    last = F.max_by(F.struct("paid_at", "amount", "posting_id"), F.struct("paid_at", "posting_id"))
    return (
        once.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.round(F.sum(money("amount")), 2).cast("double").alias("total_paid"),
            last.alias("_l"),
        )
        .select(
            "customer_id", "n_postings", "total_paid", F.col("_l.paid_at").alias("last_paid_at"),
            F.col("_l.amount").alias("last_amount"), F.col("_l.posting_id").alias("last_posting_id"),
        )
    )


def hourly_collections(once: DataFrame, max_lag_hours: int = 2) -> DataFrame:
    """Per whole UTC hour of payment: postings that arrived within max_lag_hours."""
    return (
        once.where(lag_micros() <= F.lit(max_lag_hours * HOUR_MICROS))
        .groupBy(F.window("paid_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.round(F.sum(money("amount")), 2).cast("double").alias("amount"),
            F.count_distinct("invoice_id").alias("n_invoices"),
        )
    )


def double_payments(once: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Pairs of postings paying one invoice with the same amount within max_gap_seconds.

    A band join: both sides are keyed by invoice, amount and a time bucket as
    wide as the gap, and each posting also looks one bucket back, so only
    postings that can pair meet in the same join key.
    """
    bucket_us = max_gap_seconds * 1_000_000
    base = once.where(F.col("invoice_id").isNotNull()).select(
        "invoice_id", "amount", "posting_id", "paid_at",
        F.floor(F.unix_micros("paid_at") / F.lit(bucket_us)).alias("_bucket"),
    )
    a = base.select(
        "invoice_id", "amount", F.col("posting_id").alias("first_posting_id"), F.col("paid_at").alias("_a_at"), "_bucket"
    )
    b = base.select(
        "invoice_id", "amount", F.col("posting_id").alias("second_posting_id"), F.col("paid_at").alias("_b_at"),
        F.explode(F.array(F.col("_bucket"), F.col("_bucket") - 1)).alias("_bucket"),
    )
    gap = F.unix_micros("_b_at") - F.unix_micros("_a_at")
    pairs = a.join(b, ["invoice_id", "amount", "_bucket"]).where(
        (gap >= 0)
        & (gap <= F.lit(bucket_us))
        & ((F.col("_a_at") < F.col("_b_at")) | (F.col("first_posting_id") < F.col("second_posting_id")))
    )
    return pairs.select(
        "invoice_id", "first_posting_id", "second_posting_id", "amount",
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def unmatched_postings(once: DataFrame, invoices: DataFrame) -> DataFrame:
    """Postings naming no invoice, or an invoice id that no invoice version has."""
    known = invoices.select("invoice_id").distinct().withColumn("_known", F.lit(1))
    j = once.join(known, "invoice_id", "left")
    return j.where(F.col("invoice_id").isNull() | F.col("_known").isNull()).select(
        "posting_id", "invoice_id", "customer_id", "amount", "paid_at",
        F.when(F.col("invoice_id").isNull(), F.lit("no_invoice_id")).otherwise(F.lit("unknown_invoice")).alias("reason"),
    )
