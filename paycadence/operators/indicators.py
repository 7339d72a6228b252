"""Gold indicators: behavior enriched from the registry, with contact decisions.

Both inputs hold one row per customer and are hash-partitioned on
customer_id by the aggregation and the registry window that build them, so
the left join is a sort-merge join with no further exchange of either side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import band_lower, band_upper, first_match, stable_hash
from paycadence.operators.behavior import BEHAVIOR_COLUMNS
from paycadence.operators.cleaning import latest_registry_row

INDICATOR_COLUMNS = [
    "customer_id", "risk_level", "payment_profile", "late_pct", "avg_days_late", "max_days_late", "total_due",
    "is_registered", "registry_status", "age_years", "income", "age_band", "income_band", "contact_channel",
    "contact_priority", "is_prioritized", "contact_action", "business_group", "prioritized_amount",
]

# Registry attributes carried into the indicators for segment reports.
REGISTRY_ATTRIBUTES = [
    "past_default", "contract_type", "gender", "income_type", "education", "family_status", "housing",
    "occupation", "age_years", "income", "credit", "annuity", "has_email", "has_mobile",
    "has_reachable_mobile", "has_phone",
]

# What the indicators carry beside their own columns: the rest of the behavior and of the registry attributes.
INDICATOR_DETAILS = [c for c in dict.fromkeys(BEHAVIOR_COLUMNS + REGISTRY_ATTRIBUTES) if c not in INDICATOR_COLUMNS]

AGE_EDGES = (25, 35, 45, 60)
INCOME_EDGES = (30000, 60000, 120000, 240000)


def age_band(c: str = "age_years") -> F.Column:
    return band_lower(c, AGE_EDGES, P.AGE_BANDS[:5], "age_unknown")


def income_band(c: str = "income") -> F.Column:
    return band_upper(c, INCOME_EDGES, P.INCOME_BANDS[:5], "income_unknown")


def contact_channel() -> F.Column:
    def on(c):
        return F.coalesce(F.col(c), F.lit(0)) == 1

    return first_match(
        [
            (F.col("is_registered") == 0, "unavailable"),
            (on("has_email"), "email"),
            (on("has_reachable_mobile") | on("has_mobile"), "mobile"),
            (on("has_phone"), "phone"),
        ],
        "unidentified",
    )


def contact_priority(policy: P.RiskPolicy = P.RISK) -> F.Column:
    risk = F.col("risk_level")
    return first_match(
        [
            ((risk == "high") & (F.col("max_days_late") >= policy.top_priority_max_days_late), "top"),
            (risk == "high", "high"),
            (risk == "medium", "medium"),
            (risk == "unknown", "review"),
        ],
        "low",
    )


def contact_action() -> F.Column:
    risk = F.col("risk_level")
    return first_match(
        [
            (risk == "high", "reinforced_reminder"),
            (risk == "medium", "standard_reminder"),
            ((risk == "low") & (F.col("payment_profile") == "early_payer"), "relationship_message"),
            (risk == "low", "gentle_reminder"),
        ],
        "review_payment_data",
    )


def business_group() -> F.Column:
    risk = F.col("risk_level")
    return first_match([(risk.isin("high", "medium"), "priority"), (risk == "unknown", "review")], "monitoring")


def customer_indicators_full(behavior: DataFrame, customers: DataFrame, policy: P.RiskPolicy = P.RISK) -> DataFrame:
    """Every behavior row, left-joined to its chosen registry row, with all derived labels.

    Keeps the behavior counts and the registry attributes next to the
    indicator columns so later stages and reports read them without
    joining again.
    """
    registry = latest_registry_row(customers).select(
        "customer_id", *REGISTRY_ATTRIBUTES, F.lit(1).alias("_matched")
    )
    joined = behavior.join(registry, "customer_id", "left")
    risk = F.col("risk_level")
    return (
        joined.withColumn("is_registered", F.coalesce(F.col("_matched"), F.lit(0)))
        .drop("_matched")
        .withColumn(
            "registry_status",
            F.when(F.col("is_registered") == 1, F.lit("registered")).otherwise(F.lit("unregistered")),
        )
        .withColumn("age_band", age_band())
        .withColumn("income_band", income_band())
        .withColumn("contact_channel", contact_channel())
        .withColumn("contact_priority", contact_priority(policy))
        .withColumn("is_prioritized", F.when(risk.isin("high", "medium", "unknown"), 1).otherwise(0))
        .withColumn("contact_action", contact_action())
        .withColumn("business_group", business_group())
        .withColumn(
            "prioritized_amount",
            F.when(risk.isin("high", "medium"), F.col("total_due")).otherwise(F.lit(0.0)),
        )
    )


def customer_indicators(behavior: DataFrame, customers: DataFrame, policy: P.RiskPolicy = P.RISK) -> DataFrame:
    """The published gold indicator columns."""
    return customer_indicators_full(behavior, customers, policy).select(*INDICATOR_COLUMNS)


def assign_contact_slot(
    indicators: DataFrame,
    as_of: date = P.DEFAULT_AS_OF,
    policy: P.ReminderPolicy = P.REMINDER,
) -> DataFrame:
    """Spread customers over contact days with a stable hash, in a range set by risk."""
    h = stable_hash("customer_id")
    cases = []
    for level, (first, width) in policy.slot_ranges.items():
        cases.append((F.col("risk_level") == level, F.lit(first) + F.pmod(F.col("hash_value"), F.lit(width))))
    slot = first_match(cases, F.lit(policy.slot_default_day).cast("bigint")).cast("int")
    return (
        indicators.select("customer_id", "risk_level", h.alias("hash_value"))
        .withColumn("slot_day", slot)
        .withColumn("contact_date", F.date_add(F.lit(as_of), F.col("slot_day")))
    )
