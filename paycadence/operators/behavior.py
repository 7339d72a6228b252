"""Payment behavior: per-key counts, rates, delay statistics and risk rules.

The aggregation is written once over any grouping key, so customers,
contracts and time slices share the same definitions. Spark runs it as a
partial aggregate before the shuffle, so a customer holding a large share of
the rows costs one partial row per input partition, not one hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import first_match, money, pct, round2

BEHAVIOR_COLUMNS = [
    "customer_id", "n_rows", "n_valid", "n_late", "n_early", "n_on_time", "n_partial", "n_overpaid",
    "n_rows_with_nulls", "n_null_fields", "late_pct", "avg_days_vs_due", "avg_days_late", "max_days_late",
    "max_days_early", "total_due", "total_paid", "balance", "payment_profile", "risk_level",
]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def behavior_aggregates() -> list[Column]:
    """Aggregate expressions over cleaned payment rows, before rounding and rules."""
    d = F.col("days_vs_due")
    return [
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("timing_status") != "no_payment").alias("n_valid"),
        F.sum("is_late").cast("bigint").alias("n_late"),
        F.sum("is_early").cast("bigint").alias("n_early"),
        F.sum("is_on_time").cast("bigint").alias("n_on_time"),
        F.sum("is_partial").cast("bigint").alias("n_partial"),
        F.sum("is_overpaid").cast("bigint").alias("n_overpaid"),
        _count_if(F.col("n_critical_nulls") > 0).alias("n_rows_with_nulls"),
        F.sum("n_critical_nulls").cast("bigint").alias("n_null_fields"),
        F.avg(d).alias("_avg_d"),
        F.avg(F.when(d > 0, d)).alias("_avg_late"),
        F.max("days_late").alias("_max_late"),
        F.max("days_early").alias("_max_early"),
        F.sum(money("amount_due")).alias("_sum_due"),
        F.sum(money("amount_paid")).alias("_sum_paid"),
    ]


def payment_profile(policy: P.RiskPolicy = P.RISK) -> Column:
    n_valid, n_late = F.col("n_valid"), F.col("n_late")
    late_pct = F.col("late_pct")
    return first_match(
        [
            (n_valid == 0, "unknown"),
            ((n_late == 0) & (F.col("n_early") >= F.col("n_on_time")), "early_payer"),
            (n_late == 0, "on_time_payer"),
            (late_pct < policy.low_delay_pct, "low_delay"),
            (late_pct < policy.moderate_delay_pct, "moderate_delay"),
        ],
        "high_delay",
    )


def risk_level(policy: P.RiskPolicy = P.RISK) -> Column:
    """Risk from the rounded metrics; the first rule that holds wins."""
    late_pct, avg_late, max_late = F.col("late_pct"), F.col("avg_days_late"), F.col("max_days_late")
    return first_match(
        [
            (F.col("n_valid") == 0, "unknown"),
            ((late_pct >= policy.high_late_pct) | (max_late >= policy.high_max_days_late), "high"),
            (
                (late_pct >= policy.medium_late_pct)
                | (avg_late >= policy.medium_avg_days_late)
                | (max_late >= policy.medium_max_days_late),
                "medium",
            ),
        ],
        "low",
    )


def finish_behavior(agg: DataFrame, keys: Sequence[str], policy: P.RiskPolicy = P.RISK) -> DataFrame:
    """Round the aggregates and apply the profile and risk rules."""
    rounded = agg.select(
        *keys,
        "n_rows", "n_valid", "n_late", "n_early", "n_on_time", "n_partial", "n_overpaid",
        "n_rows_with_nulls", "n_null_fields",
        F.coalesce(round2(pct("n_late", "n_valid")), F.lit(0.0)).alias("late_pct"),
        F.coalesce(round2("_avg_d"), F.lit(0.0)).alias("avg_days_vs_due"),
        F.coalesce(round2("_avg_late"), F.lit(0.0)).alias("avg_days_late"),
        F.coalesce(F.col("_max_late"), F.lit(0.0)).alias("max_days_late"),
        F.coalesce(F.col("_max_early"), F.lit(0.0)).alias("max_days_early"),
        F.round(F.col("_sum_due"), 2).cast("double").alias("total_due"),
        F.round(F.col("_sum_paid"), 2).cast("double").alias("total_paid"),
        F.round(F.col("_sum_paid") - F.col("_sum_due"), 2).cast("double").alias("balance"),
    )
    return rounded.withColumn("payment_profile", payment_profile(policy)).withColumn(
        "risk_level", risk_level(policy)
    )


def behavior_by(payments: DataFrame, keys: Sequence[str], policy: P.RiskPolicy = P.RISK) -> DataFrame:
    """Behavior metrics and labels per value of the given keys, over cleaned payment rows."""
    agg = payments.groupBy(*keys).agg(*behavior_aggregates())
    return finish_behavior(agg, keys, policy)


def customer_behavior(payments: DataFrame, policy: P.RiskPolicy = P.RISK) -> DataFrame:
    """One behavior row per customer id, the pseudo customer -1 included."""
    return behavior_by(payments, ["customer_id"], policy).select(*BEHAVIOR_COLUMNS)


def contract_behavior(payments: DataFrame, policy: P.RiskPolicy = P.RISK) -> DataFrame:
    """The same behavior metrics per (customer, loan contract)."""
    return behavior_by(payments, ["customer_id", "contract_id"], policy).select(
        "customer_id", "contract_id", "n_rows", "n_valid", "n_late", "late_pct", "avg_days_late",
        "max_days_late", "total_due", "total_paid", "risk_level",
    )


RISK_REASONS = [
    "no_valid_payments", "late_pct_ge_30", "max_days_late_ge_30", "late_pct_ge_10", "avg_days_late_ge_5",
    "max_days_late_ge_10",
]


def explain_risk(behavior: DataFrame, policy: P.RiskPolicy = P.RISK) -> DataFrame:
    """Every risk condition that holds per customer, in rule order."""
    late_pct, avg_late, max_late = F.col("late_pct"), F.col("avg_days_late"), F.col("max_days_late")
    conds = [
        F.col("n_valid") == 0,
        late_pct >= policy.high_late_pct,
        max_late >= policy.high_max_days_late,
        late_pct >= policy.medium_late_pct,
        avg_late >= policy.medium_avg_days_late,
        max_late >= policy.medium_max_days_late,
    ]
    items = F.array(*[F.when(c, F.lit(name)) for c, name in zip(conds, RISK_REASONS)])
    reasons = F.filter(items, lambda x: x.isNotNull())
    return behavior.select(
        "customer_id",
        "risk_level",
        reasons.alias("reasons"),
        F.when(F.size(reasons) == 0, F.lit("none")).otherwise(F.array_join(reasons, ", ")).alias("reason_text"),
    )


def estimate_instalment(behavior: DataFrame, policy: P.ReminderPolicy = P.REMINDER) -> DataFrame:
    """Typical instalment: total due over valid rows, clamped to the plausible range."""
    raw_mean = F.coalesce(F.try_divide(F.col("total_due"), F.col("n_valid").cast("double")), F.lit(0.0))
    clamped = F.least(F.greatest(raw_mean, F.lit(policy.min_instalment)), F.lit(policy.max_instalment))
    return behavior.select("customer_id", "n_valid", "total_due", round2(clamped).alias("estimated_amount"))
