"""Decision layers: one decision row per invoiced customer, then the final recommendation.

Every rule is a column expression; the stage is one partial aggregation to
pick each customer's invoice followed by projections, with no Python
evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import first_match, format_money
from paycadence.operators.frames import booleans, conform_columns, first_per_key

DECISION_COLUMNS = [
    "customer_id", "invoice_id", "due_date", "days_to_due", "amount", "risk_level", "payment_profile",
    "contact_channel", "contact_action", "business_group", "is_registered", "is_eligible", "is_prioritized",
    "avg_days_late", "max_days_late", "history_profile", "severity", "is_blocked", "block_reason",
    "base_priority",
]

DECISION_FULL_COLUMNS = [
    "customer_id", "invoice_id", "days_to_due", "risk_level", "late_pct", "n_unpaid", "open_amount",
    "avg_days_late", "max_days_late", "history_profile", "severity", "is_blocked", "block_reason",
    "base_priority",
]

RECOMMEND_COLUMNS = [
    "customer_id", "invoice_id", "days_to_due", "risk_level", "base_priority", "block_reason",
    "automation_status", "needs_review", "final_priority", "final_channel", "final_action", "message",
    "justification",
]

RECOMMEND_FULL_COLUMNS = [
    "customer_id", "base_priority", "final_priority", "automation_status", "final_channel", "final_action",
]

HISTORY_COLUMNS = ["late_pct", "n_unpaid", "open_amount", "avg_days_late", "max_days_late"]

# Where each history column comes from. "minimal" connects only the two delay
# columns the indicators publish, so late rate, unpaid count and open amount
# read as missing; "full" connects all of them from the behavior metrics.
HISTORY_PRESETS = {
    "minimal": {
        "late_pct": ["history_late_pct"],
        "n_unpaid": ["history_n_unpaid"],
        "open_amount": ["history_open_amount"],
        "avg_days_late": ["avg_days_late"],
        "max_days_late": ["max_days_late"],
    },
    "full": {
        "late_pct": ["late_pct"],
        "n_unpaid": ["n_unpaid"],
        "open_amount": ["open_amount"],
        "avg_days_late": ["avg_days_late"],
        "max_days_late": ["max_days_late"],
    },
}
HISTORY_TYPES = {
    "late_pct": "double", "n_unpaid": "bigint", "open_amount": "double",
    "avg_days_late": "double", "max_days_late": "double",
}


def choose_invoice(reminders_full: DataFrame) -> DataFrame:
    """One candidate per customer: eligible invoices first, then earliest due date, then invoice id."""
    order = [
        F.col("is_eligible") != 1,
        F.col("due_date").isNull(),
        F.col("due_date"),
        F.col("invoice_id"),
    ]
    return first_per_key(reminders_full, "customer_id", order)


def history_profile(policy: P.DecisionPolicy = P.DECISION) -> F.Column:
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return first_match(
        [
            ((z("n_unpaid") > 0) | (z("open_amount") > 0), "delinquent"),
            (
                (z("late_pct") >= policy.recurrent_late_pct)
                | (z("avg_days_late") > policy.recurrent_avg_days_late)
                | (z("max_days_late") >= policy.recurrent_max_days_late),
                "recurrent_late",
            ),
            (z("late_pct") >= policy.irregular_late_pct, "irregular"),
        ],
        "good",
    )


def severity() -> F.Column:
    hp = F.col("history_profile")
    return first_match(
        [(hp == "good", "low"), (hp == "irregular", "medium"), (hp.isin("recurrent_late", "delinquent"), "high")],
        "medium",
    )


def block_reason() -> F.Column:
    return first_match(
        [
            (~F.col("is_registered"), "unregistered"),
            (F.col("risk_level") == "unknown", "unknown_risk"),
            (~F.col("is_eligible"), "not_eligible"),
        ],
        "not_applicable",
    )


def days_or_missing(policy: P.DecisionPolicy = P.DECISION) -> F.Column:
    return F.coalesce(F.col("days_to_due"), F.lit(policy.missing_days))


def base_priority(policy: P.DecisionPolicy = P.DECISION) -> F.Column:
    days = days_or_missing(policy)
    risk, sev = F.col("risk_level"), F.col("severity")
    return first_match(
        [
            (F.col("is_blocked"), "blocked"),
            ((days <= policy.high_priority_days) & ((risk == "high") | (sev == "high")), "high"),
            ((days <= policy.medium_high_days) & (risk.isin("high", "medium") | (sev == "high")), "medium_high"),
            ((days <= policy.medium_days) | F.col("is_prioritized"), "medium"),
        ],
        "low",
    )


def decide(reminders_full: DataFrame, history: str = "minimal", policy: P.DecisionPolicy = P.DECISION) -> DataFrame:
    """Decision rows with every column the recommendation needs."""
    chosen = choose_invoice(reminders_full)
    if history == "full":
        chosen = chosen.withColumn("n_unpaid", F.col("n_rows") - F.col("n_valid")).withColumn(
            "open_amount",
            F.when(
                F.col("total_due").isNotNull() & F.col("total_paid").isNotNull(),
                F.greatest(F.col("total_due") - F.col("total_paid"), F.lit(0.0)),
            ),
        )
    hist = conform_columns(chosen, HISTORY_PRESETS[history], HISTORY_TYPES)
    flags = booleans(hist, ["is_registered", "is_eligible", "is_prioritized"])
    return (
        flags.withColumn("history_profile", history_profile(policy))
        .withColumn("severity", severity())
        .withColumn("block_reason", block_reason())
        .withColumn("is_blocked", F.col("block_reason") != "not_applicable")
        .withColumn("base_priority", base_priority(policy))
    )


def decision_input(reminders_full: DataFrame, policy: P.DecisionPolicy = P.DECISION) -> DataFrame:
    return decide(reminders_full, "minimal", policy).select(*DECISION_COLUMNS)


def decision_input_full_history(reminders_full: DataFrame, policy: P.DecisionPolicy = P.DECISION) -> DataFrame:
    return decide(reminders_full, "full", policy).select(*DECISION_FULL_COLUMNS)


# Staff notes per block reason and customer reminders per final priority.
STAFF_NOTES = {
    "unregistered": "Hold: the customer has no registry record. Review the registry before any contact.",
    "unknown_risk": "Hold: the customer has no usable payment history, so the risk rules cannot rate it. Review manually.",
    "not_eligible": "Hold: the invoice is outside the send window or has no usable channel. Assess manually.",
}
STAFF_NOTE_DEFAULT = "Hold: review this customer manually before any contact."

REMINDERS = {
    "high": "Your invoice {invoice} is due {days}. Please pay by the due date to avoid late fees. We will also reach you by {channel}.",
    "medium_high": "Your invoice {invoice} is due {days}. Paying on time keeps your account in good standing. We will also reach you by {channel}.",
    "medium": "A friendly reminder: your invoice {invoice} is due {days}.",
}
REMINDER_DEFAULT = "Invoice {invoice} comes up {days}. Please have the amount ready by then."


def _days_text() -> F.Column:
    d = F.col("days_to_due")
    return first_match(
        [
            (d.isNull(), "soon"),
            (d == 0, "today"),
            (d == 1, "in 1 day"),
            (d > 1, F.format_string("in %d days", d)),
            (d == -1, "since 1 day ago"),
        ],
        F.format_string("since %d days ago", -d),
    )


def _fill(template: str) -> F.Column:
    return F.format_string(
        template.replace("{invoice}", "%1$s").replace("{days}", "%2$s").replace("{channel}", "%3$s"),
        F.coalesce(F.col("invoice_id"), F.lit("(no id)")),
        _days_text(),
        F.coalesce(F.col("final_channel"), F.lit("the usual channel")),
    )


def final_priority(policy: P.DecisionPolicy = P.DECISION, escalate: bool = False) -> F.Column:
    base = F.col("base_priority")
    days = days_or_missing(policy)
    cases = [
        (base.isin("blocked", "high", "medium_high"), base),
        ((days <= policy.escalate_days) & (F.col("severity") == "high"), F.lit("medium_high")),
    ]
    if escalate:
        cases.append(
            (
                (F.coalesce(F.col("late_pct"), F.lit(0.0)) >= policy.escalate_late_pct)
                | (F.coalesce(F.col("n_unpaid"), F.lit(0)) > 0),
                F.lit("medium_high"),
            )
        )
    cases.append((base == "medium", F.lit("medium")))
    return first_match(cases, "low")


def final_channel() -> F.Column:
    ch = F.col("contact_channel")
    pr = F.col("final_priority")
    return first_match(
        [
            (F.col("automation_status") == "blocked", "none"),
            (F.length(F.trim(F.coalesce(ch, F.lit("")))) > 0, ch),
            (pr.isin("high", "medium_high"), "whatsapp"),
            (pr == "medium", "sms"),
        ],
        "app",
    )


def final_action() -> F.Column:
    reason, pr = F.col("block_reason"), F.col("final_priority")
    blocked = F.col("automation_status") == "blocked"
    return first_match(
        [
            (blocked & (reason == "unregistered"), "registry_review"),
            (blocked & (reason == "unknown_risk"), "risk_rule_review"),
            (blocked & (reason == "not_eligible"), "manual_assessment"),
            (blocked, "manual_review"),
            (pr == "high", "reinforced_reminder"),
            (pr == "medium_high", "preventive_reminder"),
            (pr == "medium", "gentle_reminder"),
            (F.col("contact_action") == "relationship_message", "relationship_contact"),
        ],
        "gentle_reminder",
    )


def message() -> F.Column:
    reason, pr = F.col("block_reason"), F.col("final_priority")
    blocked = F.col("automation_status") == "blocked"
    cases = [(blocked & (reason == k), F.lit(v)) for k, v in STAFF_NOTES.items()]
    cases.append((blocked, F.lit(STAFF_NOTE_DEFAULT)))
    cases += [(pr == k, _fill(v)) for k, v in REMINDERS.items()]
    return first_match(cases, _fill(REMINDER_DEFAULT))


def _words(c: str) -> F.Column:
    return F.coalesce(F.regexp_replace(F.col(c), "_", " "), F.lit("not informed"))


def justification() -> F.Column:
    blocked = F.col("automation_status") == "blocked"
    late = F.when(F.col("late_pct").isNull(), F.lit("not informed")).otherwise(
        F.concat(F.format_number(F.col("late_pct"), 2), F.lit("%"))
    )
    ready = F.format_string(
        "Priority %s, due %s; risk %s, group %s, history %s; late rate %s; open amount %s; invoice amount %s.",
        _words("final_priority"),
        _days_text(),
        _words("risk_level"),
        _words("business_group"),
        _words("history_profile"),
        late,
        format_money("open_amount"),
        format_money("amount"),
    )
    return F.when(
        blocked,
        F.format_string("Blocked for review: %s.", _words("block_reason")),
    ).otherwise(ready)


def recommend(decisions: DataFrame, escalate: bool = False, policy: P.DecisionPolicy = P.DECISION) -> DataFrame:
    """Final recommendation columns over decision rows (all columns kept)."""
    df = decisions
    for c in ("late_pct", "n_unpaid", "open_amount"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(HISTORY_TYPES[c]))
    return (
        df.withColumn("automation_status", F.when(F.col("is_blocked"), "blocked").otherwise("ready"))
        .withColumn(
            "needs_review",
            F.col("is_blocked") | F.col("block_reason").isin("unregistered", "unknown_risk", "not_eligible"),
        )
        .withColumn("final_priority", final_priority(policy, escalate))
        .withColumn("final_channel", final_channel())
        .withColumn("final_action", final_action())
        .withColumn("message", message())
        .withColumn("justification", justification())
    )


def recommend_contacts(reminders_full: DataFrame, policy: P.DecisionPolicy = P.DECISION) -> DataFrame:
    return recommend(decide(reminders_full, "minimal", policy), False, policy).select(*RECOMMEND_COLUMNS)


def recommend_contacts_full_history(reminders_full: DataFrame, policy: P.DecisionPolicy = P.DECISION) -> DataFrame:
    return recommend(decide(reminders_full, "full", policy), True, policy).select(*RECOMMEND_FULL_COLUMNS)
