"""Payment history over time and at finer grains: instalments, periods, trends, backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paycadence.functions.expr import money, pct, period_of_day, round2
from paycadence.operators.behavior import behavior_by
from paycadence.operators.frames import conform_columns, first_per_key, normalize_percent, select_existing

RAW_PAYMENT_COLUMNS = [
    "SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
]


def _count_if(cond):
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def dedupe_payments(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (nulls equal), with its number of copies."""
    return raw.groupBy(*RAW_PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def instalment_settlement(raw: DataFrame) -> DataFrame:
    """One row per instalment, merging the distinct rows that paid it."""
    distinct = raw.select(*RAW_PAYMENT_COLUMNS).distinct()
    keyed = distinct.select(
        F.coalesce("SK_ID_CURR", F.lit(-1).cast("bigint")).alias("customer_id"),
        F.coalesce("SK_ID_PREV", F.lit(-1).cast("bigint")).alias("contract_id"),
        F.coalesce("NUM_INSTALMENT_VERSION", F.lit(0.0)).alias("version"),
        F.coalesce("NUM_INSTALMENT_NUMBER", F.lit(0)).alias("instalment_number"),
        "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
    )
    agg = keyed.groupBy("customer_id", "contract_id", "version", "instalment_number").agg(
        F.count(F.lit(1)).alias("n_payment_rows"),
        F.min("DAYS_INSTALMENT").alias("due_day"),
        F.max("AMT_INSTALMENT").alias("amount_due"),
        F.coalesce(F.sum(money("AMT_PAYMENT")), F.lit(0).cast("decimal(38,6)")).alias("_paid"),
        F.min("DAYS_ENTRY_PAYMENT").alias("first_paid_day"),
        F.max("DAYS_ENTRY_PAYMENT").alias("last_paid_day"),
    )
    late = F.col("last_paid_day") - F.col("due_day")
    return agg.select(
        "customer_id", "contract_id", "version", "instalment_number", "n_payment_rows", "due_day", "amount_due",
        F.col("_paid").cast("double").alias("amount_paid"), "first_paid_day", "last_paid_day",
        F.coalesce(F.col("_paid") >= money("amount_due"), F.lit(False)).alias("is_settled"),
        F.when(late.isNotNull(), F.greatest(late, F.lit(0.0))).alias("final_days_late"),
    )


def with_due_period(payments_full: DataFrame, length: int = 30) -> DataFrame:
    """Cleaned rows with a known raw due day, tagged with their due period."""
    return payments_full.where(F.col("null_due_day") == 0).withColumn("period", period_of_day("due_day", length))


def late_rate_by_due_period(payments_full: DataFrame) -> DataFrame:
    d = F.col("days_vs_due")
    return with_due_period(payments_full).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("timing_status") != "no_payment").alias("n_valid"),
        F.sum("is_late").cast("bigint").alias("n_late"),
        F.avg(F.when(d > 0, d)).alias("_avg_late"),
        F.round(F.sum(money("amount_due")), 2).cast("double").alias("total_due"),
    ).select(
        "period", "n_rows", "n_valid", "n_late",
        F.coalesce(round2(pct("n_late", "n_valid")), F.lit(0.0)).alias("late_pct"),
        F.coalesce(round2("_avg_late"), F.lit(0.0)).alias("avg_days_late"),
        "total_due",
    )


def rolling_late_rate(payments_full: DataFrame, periods: int = 12) -> DataFrame:
    """Each customer's late rate over the current and previous periods-1 due periods.

    Rows are counted per (customer, period) first, so the window per customer
    sorts at most one row per period however many payments the customer has.
    """
    per = with_due_period(payments_full).groupBy("customer_id", "period").agg(
        _count_if(F.col("timing_status") != "no_payment").alias("_valid"),
        F.sum("is_late").cast("bigint").alias("_late"),
    )
    w = Window.partitionBy("customer_id").orderBy("period").rangeBetween(-(periods - 1), 0)
    return (
        per.withColumn("n_valid_12", F.sum("_valid").over(w).cast("bigint"))
        .withColumn("n_late_12", F.sum("_late").over(w).cast("bigint"))
        .where(F.col("_valid") > 0)
        .select(
            "customer_id", "period", "n_valid_12", "n_late_12",
            round2(pct("n_late_12", "n_valid_12")).alias("rolling_late_pct"),
        )
    )


def _split_risk(payments_full: DataFrame, cutoff: float) -> DataFrame:
    known = payments_full.where(F.col("null_due_day") == 0)
    return known.withColumn("part", F.when(F.col("due_day") < cutoff, "earlier").otherwise("recent"))


def risk_trend(payments_full: DataFrame, cutoff: float = -365.0) -> DataFrame:
    """Customers per pair of (risk on earlier rows, risk on recent rows)."""
    risks = behavior_by(_split_risk(payments_full, cutoff), ["customer_id", "part"])
    per_customer = risks.groupBy("customer_id").agg(
        F.max(F.when(F.col("part") == "earlier", F.col("risk_level"))).alias("risk_earlier"),
        F.max(F.when(F.col("part") == "recent", F.col("risk_level"))).alias("risk_recent"),
    )
    return (
        per_customer.select(
            F.coalesce("risk_earlier", F.lit("none")).alias("risk_earlier"),
            F.coalesce("risk_recent", F.lit("none")).alias("risk_recent"),
        )
        .groupBy("risk_earlier", "risk_recent")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )


def risk_backtest(payments_full: DataFrame, cutoff: float = -365.0) -> DataFrame:
    """Risk from rows due before the cutoff against lateness on rows due from it on."""
    split = _split_risk(payments_full, cutoff)
    before = behavior_by(split.where(F.col("part") == "earlier"), ["customer_id"]).select(
        "customer_id", F.col("risk_level").alias("risk_before")
    )
    after = (
        split.where(F.col("part") == "recent")
        .groupBy("customer_id")
        .agg(
            _count_if(F.col("timing_status") != "no_payment").alias("n_valid_after"),
            F.sum("is_late").cast("bigint").alias("n_late_after"),
        )
        .where(F.col("n_valid_after") > 0)
    )
    j = after.join(before, "customer_id", "left").withColumn("risk_before", F.coalesce("risk_before", F.lit("none")))
    return j.groupBy("risk_before").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n_valid_after").cast("bigint").alias("n_valid_after"),
        F.sum("n_late_after").cast("bigint").alias("n_late_after"),
        _count_if(F.col("n_late_after") > 0).alias("_any_late"),
    ).select(
        "risk_before", "n_customers", "n_valid_after", "n_late_after",
        round2(pct("n_late_after", "n_valid_after")).alias("late_pct_after"),
        round2(pct("_any_late", "n_customers")).alias("pct_customers_late"),
    )


#: Columns of a history extract that the decision rules read: always there, under one of these names
HISTORY_NAMES = {
    "late_pct": ["late_pct"], "avg_days_late": ["avg_days_late", "mean_days_late"], "max_days_late": ["max_days_late"],
    "n_unpaid": ["n_unpaid"], "open_amount": ["open_amount"],
}
HISTORY_NAME_TYPES = {"late_pct": "double", "avg_days_late": "double", "max_days_late": "double", "n_unpaid": "bigint", "open_amount": "double"}
#: Columns that are kept if the extract has them
HISTORY_EXTRAS = ["n_rows", "n_late", "n_early", "n_on_time", "early_pct", "on_time_pct", "total_due", "total_paid"]


def load_history_extract(extract: DataFrame) -> DataFrame:
    """A customer history from another system in the layout of the decision rules, one row for each customer_id.

    Missing columns of the rules are null, unknown ones are dropped, and shares given as fractions become percentages.
    Of the rows of a repeated customer the one whose values sort first stays.
    """
    named = conform_columns(extract, HISTORY_NAMES, HISTORY_NAME_TYPES)
    known = select_existing(named, ["customer_id", *HISTORY_NAMES, *HISTORY_EXTRAS])
    shares = normalize_percent(known, [c for c in known.columns if c.endswith("_pct")])
    return first_per_key(shares, "customer_id", [F.col(c) for c in shares.columns if c != "customer_id"])
