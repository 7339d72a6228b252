"""What became of the reminders sent: payments that followed, promises made, and cases to escalate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycadence.functions.expr import clean_text, first_match, pct, round2, utc_date
from paycadence.operators.postings import cents, settled_invoices

ACCENTED, PLAIN = "áàâãäéèêëíìîïóòôõöúùûüç", "aaaaaeeeeiiiiooooouuuuc"
WORD_START, WORD_END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
PROMISE = rf"(?<!{WORD_START}nao ){WORD_START}(?:vou pagar|pagarei|prometo pagar){WORD_END}"
PROMISED_DAY = WORD_START + r"dia (\d\d/\d\d(?:/\d{4})?)(?![\d/])"


def sent_once(reminders: DataFrame) -> DataFrame:
    """Each logged reminder once, its channel trimmed and lower-cased; a missing channel stays null."""
    channel = F.when(F.col("channel").isNotNull(), clean_text("channel"))
    return reminders.dropDuplicates(["send_id"]).withColumn("channel", channel)


def contact_history(reminders: DataFrame, once: DataFrame) -> DataFrame:
    """Per customer and channel: reminders, invoices they were about, and how many a payment followed.

    A payment follows a reminder if it was made later for the same invoice,
    so the latest payment of each invoice decides.
    """
    paid = once.where((F.col("amount") > 0) & F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.max("paid_at").alias("_last_paid_at")
    )
    sent = sent_once(reminders).where(F.col("customer_id").isNotNull()).join(paid, "invoice_id", "left")
    return sent.groupBy("customer_id", "channel").agg(
        F.count(F.lit(1)).alias("n_reminders"),
        F.count_distinct("invoice_id").alias("n_invoices"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count_if(F.col("_last_paid_at") > F.col("sent_at")).alias("n_followed"),
    )


def channel_effectiveness(reminders: DataFrame, current_invoices: DataFrame, once: DataFrame, as_of: date) -> DataFrame:
    """Per channel and priority: invoices reminded before they were due or settled, and the share paid in time.

    Only invoices due before as_of count, as the outcome of others is open.
    """
    due = current_invoices.where((F.col("amount") > 0) & (F.col("due_date") < F.lit(as_of)))
    settled = settled_invoices(due, once).select("invoice_id", "settled_at")
    outcome = due.select("invoice_id", "due_date").join(settled, "invoice_id", "left")
    in_time = F.coalesce(utc_date("settled_at") <= F.col("due_date"), F.lit(False))
    reminded = (
        sent_once(reminders)
        .join(outcome, "invoice_id")
        .where((utc_date("sent_at") <= F.col("due_date")) & (F.col("settled_at").isNull() | (F.col("settled_at") > F.col("sent_at"))))
        .select("channel", "priority", "invoice_id", in_time.alias("_in_time"))
        .distinct()
    )
    return (
        reminded.groupBy("channel", "priority")
        .agg(F.count(F.lit(1)).alias("n_invoices"), F.count_if("_in_time").alias("n_paid_in_time"))
        .withColumn("paid_pct", round2(pct("n_paid_in_time", "n_invoices")))
    )


def promised_date(note: str, written_at: str) -> Column:
    """The first existing date after a promise to pay, or null.

    A date without a year is its next occurrence from the day of writing on;
    nine years ahead always include a 29 February.
    """
    text = F.translate(F.lower(F.col(note)), ACCENTED, PLAIN)
    text = F.regexp_replace(F.regexp_replace(text, r"\p{M}", ""), r"[\s\p{Z}]+", " ")
    days = F.regexp_extract_all(F.regexp_extract(text, f"{PROMISE}(.*)$", 1), F.lit(PROMISED_DAY), 1)
    written = utc_date(written_at)

    def existing(day: Column) -> Column:
        month_day = F.concat(F.lit("-"), F.substring(day, 4, 2), F.lit("-"), F.substring(day, 1, 2))
        with_year = F.concat(F.substring(day, 7, 4), month_day).try_cast("date")
        coming = F.transform(
            F.sequence(F.lit(0), F.lit(8)), lambda i: F.concat((F.year(written) + i).cast("string"), month_day).try_cast("date")
        )
        return F.when(F.length(day) > 5, with_year).otherwise(F.get(F.filter(coming, lambda d: d >= written), F.lit(0)))

    return F.get(F.filter(F.transform(days, existing), lambda d: d.isNotNull()), F.lit(0))


def promises_to_pay(notes: DataFrame, current_invoices: DataFrame, once: DataFrame, as_of: date) -> DataFrame:
    """Payer notes that promise a date, with what was owed then, what was paid by that date, and the outcome."""
    promised = (
        notes.dropDuplicates(["note_id"])
        .withColumn("promised_date", promised_date("note", "written_at"))
        .where(F.col("promised_date").isNotNull())
        .select("note_id", "customer_id", "invoice_id", "written_at", "promised_date")
    )
    payments = once.where(F.col("invoice_id").isNotNull()).select("invoice_id", "paid_at", cents().alias("_cents"))
    before = F.col("paid_at") < F.col("written_at")
    sums = (
        promised.join(payments, "invoice_id")
        .groupBy("note_id")
        .agg(
            F.sum(F.when(before, F.col("_cents"))).alias("_before"),
            F.sum(F.when(~before & (utc_date("paid_at") <= F.col("promised_date")), F.col("_cents"))).alias("_kept"),
        )
    )
    invoices = current_invoices.select("invoice_id", cents().alias("_amount"))
    owed = F.col("_amount") - F.coalesce("_before", F.lit(0))
    paid = F.coalesce("_kept", F.lit(0))
    status = first_match(
        [
            (owed.isNull(), "unknown"),
            (owed <= 0, "nothing_owed"),
            (paid >= owed, "kept"),
            (F.col("promised_date") >= F.lit(as_of), "open"),
        ],
        "broken",
    )
    return promised.join(invoices, "invoice_id", "left").join(sums, "note_id", "left").select(
        "note_id", "customer_id", "invoice_id", "promised_date", (owed / 100.0).alias("owed"), (paid / 100.0).alias("paid"),
        status.alias("status"),
    )


def overdue_followup(
    payment_status: DataFrame, indicators: DataFrame, reminders: DataFrame, notes: DataFrame, as_of: date
) -> DataFrame:
    """Overdue invoices with money owed, the customer's risk, reminders sent and whether the customer wrote since."""
    sent = sent_once(reminders).where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("_sent"), F.max("sent_at").alias("last_sent_at")
    )
    answers = notes.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.max("written_at").alias("last_note_at"))
    return (
        payment_status.where((F.col("due_date") < F.lit(as_of)) & (F.col("remaining") > 0))
        .join(indicators.select("customer_id", "risk_level", "max_days_late"), "customer_id", "left")
        .join(sent, "invoice_id", "left")
        .join(answers, "invoice_id", "left")
        .select(
            "invoice_id", "customer_id", "due_date", F.datediff(F.lit(as_of), "due_date").alias("days_overdue"), "remaining",
            F.coalesce("risk_level", F.lit("unknown")).alias("risk_level"), F.col("max_days_late").cast("double").alias("max_days_late"),
            F.coalesce("_sent", F.lit(0)).alias("n_reminders"), "last_sent_at", "last_note_at",
            F.coalesce(F.col("last_note_at") > F.col("last_sent_at"), F.lit(False)).alias("has_answered"),
        )
    )
