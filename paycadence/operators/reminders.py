"""Reminder candidates: open invoices judged against the customer's indicators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import band_upper, first_match, format_money

REMINDER_COLUMNS = [
    "invoice_id", "customer_id", "due_date", "amount", "days_to_due", "due_band", "risk_level",
    "payment_profile", "registry_status", "contact_channel", "contact_priority", "is_prioritized",
    "send_urgency", "eligibility_status", "is_eligible", "template", "reminder_text",
]

# Indicator columns that travel with each reminder for the decision layers.
CARRIED_INDICATORS = [
    "is_registered", "contact_action", "business_group", "late_pct", "avg_days_late", "max_days_late",
    "n_rows", "n_valid", "total_due", "total_paid",
]

# Draft reminder wording per template.
REMINDER_TEMPLATES = {
    "high_risk": "Your invoice is due soon. Paying by the due date avoids late fees and interest.",
    "medium_risk": "Your invoice is due in the next few days. Paying on time keeps your account in good standing.",
    "low_early_payer": "Your next invoice comes up in a few days. You usually settle well before the date, so this is only a heads-up.",
    "low_risk": "A friendly note: your next invoice is due in a few days.",
    "review": "Review the payment data of this customer before sending any reminder.",
}


def latest_invoice_versions(invoices: DataFrame) -> DataFrame:
    """One current row per invoice: the version with the largest updated_at.

    Copies share (invoice_id, updated_at), so the distinct update times count
    the distinct versions. Both aggregates are partial, so an invoice with a
    long revision history does not make a hot task.
    """
    latest = F.max_by(F.struct("customer_id", "due_date", "amount", "updated_at"), F.col("updated_at"))
    return (
        invoices.groupBy("invoice_id")
        .agg(latest.alias("_v"), F.count_distinct("updated_at").alias("n_versions"))
        .select("invoice_id", "_v.customer_id", "_v.due_date", "_v.amount", "_v.updated_at", "n_versions")
    )


def due_band() -> F.Column:
    return band_upper("days_to_due", (1, 3, 5), P.DUE_BANDS, P.DUE_BANDS[3])


def send_urgency() -> F.Column:
    pr = F.col("contact_priority")
    return first_match(
        [(pr.isin("top", "high"), "high"), (pr == "medium", "medium"), (pr == "review", "review_first")], "low"
    )


def eligibility_status(policy: P.ReminderPolicy = P.REMINDER) -> F.Column:
    days = F.col("days_to_due")
    return first_match(
        [
            (F.col("registry_status") == "unregistered", "unregistered"),
            (F.col("contact_channel").isin("unidentified", "unavailable"), "no_channel"),
            (F.col("risk_level") == "unknown", "unknown_risk"),
            (days.between(policy.window_first_day, policy.window_last_day), "eligible"),
        ],
        "outside_window",
    )


def template() -> F.Column:
    risk = F.col("risk_level")
    return first_match(
        [
            (risk == "high", "high_risk"),
            (risk == "medium", "medium_risk"),
            ((risk == "low") & (F.col("payment_profile") == "early_payer"), "low_early_payer"),
            (risk == "low", "low_risk"),
        ],
        "review",
    )


def reminder_base_full(
    indicators_full: DataFrame,
    invoices: DataFrame,
    as_of: date = P.DEFAULT_AS_OF,
    policy: P.ReminderPolicy = P.REMINDER,
) -> DataFrame:
    """One candidate per current invoice with a customer, with carried indicator columns.

    ``invoices`` is the raw change feed; it is reduced to current versions
    first. An invoice whose customer has no indicators is treated as unknown
    risk and unregistered, so every rule downstream blocks it for review.
    """
    current = latest_invoice_versions(invoices).where(F.col("customer_id").isNotNull())
    ind = indicators_full.select(
        "customer_id", "risk_level", "payment_profile", "registry_status", "contact_channel",
        "contact_priority", "is_prioritized", *CARRIED_INDICATORS,
    )
    joined = current.join(ind, "customer_id", "left")
    tmpl = F.col("template")
    text = first_match([(tmpl == k, v) for k, v in REMINDER_TEMPLATES.items()])
    return (
        joined.withColumn("risk_level", F.coalesce("risk_level", F.lit("unknown")))
        .withColumn("registry_status", F.coalesce("registry_status", F.lit("unregistered")))
        .withColumn("contact_channel", F.coalesce("contact_channel", F.lit("unavailable")))
        .withColumn("is_prioritized", F.coalesce("is_prioritized", F.lit(0)))
        .withColumn("is_registered", F.coalesce("is_registered", F.lit(0)))
        .withColumn("days_to_due", F.datediff(F.col("due_date"), F.lit(as_of)))
        .withColumn("due_band", due_band())
        .withColumn("send_urgency", send_urgency())
        .withColumn("eligibility_status", eligibility_status(policy))
        .withColumn("is_eligible", F.when(F.col("eligibility_status") == "eligible", 1).otherwise(0))
        .withColumn("template", template())
        .withColumn("reminder_text", text)
    )


def reminder_base(
    indicators_full: DataFrame,
    invoices: DataFrame,
    as_of: date = P.DEFAULT_AS_OF,
    policy: P.ReminderPolicy = P.REMINDER,
) -> DataFrame:
    return reminder_base_full(indicators_full, invoices, as_of, policy).select(*REMINDER_COLUMNS)


def channel_messages(recommendations: DataFrame, reminders: DataFrame) -> DataFrame:
    """One reminder for each customer who may be reminded automatically, about all their eligible invoices.

    The mobile text stays below 160 characters: only its amount and number of invoices vary.
    """
    ready = recommendations.where(F.col("automation_status") == "ready").select("customer_id", F.col("final_channel").alias("channel"))
    owed = reminders.where((F.col("is_eligible") == 1) & (F.col("amount") > 0)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_invoices"), (F.sum(F.round(F.col("amount") * 100, 0).cast("bigint")) / 100.0).alias("total_amount"),
        F.min("due_date").alias("first_due_date"),
    )
    several = F.col("n_invoices") > 1
    total, day = format_money("total_amount"), F.date_format("first_due_date", "dd/MM/yyyy")
    number = F.format_string("%d", "n_invoices")
    what = F.when(several, F.concat(number, F.lit(" faturas em aberto, total "), total, F.lit(", a primeira vence em "), day)).otherwise(
        F.concat(F.lit("uma fatura de "), total, F.lit(" que vence em "), day)
    )
    short = F.concat(F.lit("Lembrete: você tem "), what, F.lit(". Já pagou? Ignore."))
    letter = F.concat(
        F.lit("Olá!\n\nLembramos que você tem "), what, F.lit(".\n\nSe você já pagou, pode ignorar esta mensagem. Em caso de dúvida, basta responder.\n\nObrigado!")
    )
    script = F.concat(
        F.lit("Bom dia! Ligamos apenas para lembrar que você tem "), what, F.lit(". Se já pagou, pode ignorar este aviso. Podemos ajudar em algo?")
    )
    channel = F.col("channel")
    subject = F.when(several, F.concat(F.lit("Suas próximas faturas: "), total)).otherwise(F.concat(F.lit("Sua fatura vence em "), day))
    return ready.join(owed, "customer_id").select(
        "customer_id", "channel", "n_invoices", "total_amount", "first_due_date", F.when(channel == "email", subject).alias("subject"),
        first_match([(channel == "mobile", short), (channel == "email", letter)], script).alias("body"),
    )
