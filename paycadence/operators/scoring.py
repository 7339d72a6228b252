"""A weighted risk score: recent, large and soon-due lateness weighs most."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.functions import policy as P


def weighted_risk_score(
    payments_full: DataFrame,
    current_invoices: DataFrame,
    as_of: date = P.DEFAULT_AS_OF,
    half_life_days: float = 180.0,
    half_severe_days: float = 30.0,
    urgency_weight: float = 0.2,
) -> DataFrame:
    """Per customer with payments: a 0-100 score from weighted lateness and due-date urgency.

    Each payment row with a due day weighs 2^(due_day / half_life) (due days
    are negative offsets, so older rows weigh less) times log(1 + amount due);
    a customer without such rows has no lateness. Severity grows with every
    day late, from 0 to one half at half_severe_days and on towards 1; an
    unpaid row counts as fully severe. The weighted mean severity is blended
    with the urgency of the customer's nearest open invoice,
    1 / (1 + days to due), overdue counting 1.
    """
    dated = F.col("null_due_day") == 0
    age = F.least(F.col("due_day"), F.lit(0.0))
    w = F.pow(F.lit(2.0), age / F.lit(half_life_days)) * F.log1p(F.greatest(F.col("amount_due"), F.lit(0.0)))
    severity = F.when(F.col("timing_status") == "no_payment", F.lit(1.0)).otherwise(
        F.col("days_late") / (F.col("days_late") + F.lit(half_severe_days))
    )
    per = payments_full.groupBy("customer_id").agg(
        F.sum(F.when(dated, w * severity)).alias("_ws"), F.sum(F.when(dated, w)).alias("_w"), F.count_if(dated).alias("n_rows")
    )
    inv = (
        current_invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(F.datediff(F.col("due_date"), F.lit(as_of))).alias("nearest_days_to_due"),
            F.sum("amount").alias("open_amount"),
        )
    )
    j = per.join(inv, "customer_id", "left")
    share = F.coalesce(F.try_divide(F.col("_ws"), F.col("_w")), F.lit(0.0))
    urgency = F.when(F.col("nearest_days_to_due").isNull(), F.lit(0.0)).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.greatest(F.col("nearest_days_to_due"), F.lit(0)))
    )
    return j.select(
        "customer_id",
        "n_rows",
        F.round(share, 4).alias("weighted_late_share"),
        "nearest_days_to_due",
        F.round("open_amount", 2).alias("open_amount"),
        F.round(F.lit(100.0) * ((1 - urgency_weight) * share + urgency_weight * urgency), 2).alias("score"),
    )
