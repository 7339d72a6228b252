"""Money owed: what was open and overdue, what is likely to come in, what unassigned payments settle, how lateness moves."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import band_lower, pct, round2, utc_date
from paycadence.operators.postings import cents, settled_invoices

OVERDUE_BANDS = ("1_29", "30_59", "60_89", "90_plus")


def calendar(df: DataFrame, name: str, first: date, last: date) -> DataFrame:
    """One row for each day from first to last."""
    return df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def receivables_by_day(invoices: DataFrame, once: DataFrame, as_of: date = P.DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Open and overdue receivables at the end of each of the days before as_of, as the books stood then.

    invoices: the feed of invoice versions; once: each posting once. An invoice's balance only changes on days with a
    new version or payment. Each such day adds the new balance and takes it off again where the next one begins, and
    running sums over the days give the totals, so no invoice is repeated for every day.
    """
    first, last = as_of - timedelta(days=days), as_of - timedelta(days=1)
    day_of = lambda at: F.greatest(utc_date(at), F.lit(first))
    version = F.struct("updated_at", cents().alias("owed"), "due_date")
    changes = invoices.select("invoice_id", day_of("updated_at").alias("day"), version.alias("version"), F.lit(0).cast("long").alias("paid"))
    payments = once.where(F.col("invoice_id").isNotNull()).select("invoice_id", day_of("received_at").alias("day"), F.lit(None).alias("version"), cents().alias("paid"))
    by_day = changes.unionByName(payments).where(F.col("day") <= F.lit(last)).groupBy("invoice_id", "day").agg(
        F.max_by("version", "version.updated_at").alias("version"), F.sum("paid").alias("paid")
    )
    over = Window.partitionBy("invoice_id").orderBy("day")
    known = F.last("version", ignorenulls=True).over(over)
    states = by_day.select(
        "day", F.coalesce(F.lead("day").over(over), F.lit(as_of)).alias("until"), known.due_date.alias("due_date"),
        (known.owed - F.sum("paid").over(over)).alias("balance"),
    ).where(F.col("balance") > 0)
    late_from = F.greatest("day", "due_date")
    is_late = F.col("due_date").isNotNull() & (late_from < F.col("until"))

    def step(day: Column, sign: int, kind: str) -> Column:
        return F.struct(day.alias("day"), F.lit(sign).alias("sign"), F.lit(kind).alias("kind"))

    steps = F.array(step(F.col("day"), 1, "open"), step(F.col("until"), -1, "open"))
    late = F.array(step(late_from, 1, "overdue"), step(F.col("until"), -1, "overdue"))
    moves = states.select("balance", F.inline(F.when(is_late, F.concat(steps, late)).otherwise(steps)))
    sums = [
        e for kind in ("open", "overdue") for e in (
            F.sum(F.when(F.col("kind") == kind, F.col("sign"))).alias(f"n_{kind}"),
            F.sum(F.when(F.col("kind") == kind, F.col("sign") * F.col("balance"))).alias(f"{kind}_amount"),
        )
    ]
    # One row for each day from here on
    joined = calendar(invoices, "day", first, last).join(moves.groupBy("day").agg(*sums), "day", "left")
    total = lambda c: F.coalesce(F.sum(c).over(Window.orderBy("day")), F.lit(0))
    return joined.select(
        "day", total("n_open").alias("n_open"), (total("open_amount") / 100.0).alias("open_amount"),
        total("n_overdue").alias("n_overdue"), (total("overdue_amount") / 100.0).alias("overdue_amount"),
    )


def allocate_payments(payments: DataFrame, payment_status: DataFrame) -> DataFrame:
    """Money of unassigned payments, applied to the payer's open invoices, oldest due date first.

    Payments and invoices each lie end to end on one scale of money for a customer. Wherever a payment or an invoice
    ends, a stretch ends that belongs to one payment and one invoice: one row. Money beyond the last invoice, or of
    payments that name no customer, has a null invoice.
    """
    paid = payments.where(F.col("amount") > 0).withColumn("_cents", cents())
    owed = payment_status.where(F.col("customer_id").isNotNull() & (F.col("remaining") > 0)).withColumn("_cents", cents("remaining"))
    owed = owed.join(paid.select("customer_id").distinct(), "customer_id", "left_semi")
    end = lambda *order: F.sum("_cents").over(Window.partitionBy("customer_id").orderBy(*order)).alias("end")
    none = F.lit(None)
    ends = paid.where(F.col("customer_id").isNotNull()).select("customer_id", end("paid_at", "posting_id"), "posting_id", none.cast("string").alias("invoice_id")).unionByName(
        owed.select("customer_id", end(F.col("due_date").asc_nulls_last(), "invoice_id"), none.cast("bigint").alias("posting_id"), "invoice_id")
    )
    # From the far end backwards, the last payment and invoice passed are those that a stretch lies in
    back = Window.partitionBy("customer_id").orderBy(F.desc("end"))
    stretches = ends.select(
        F.last("posting_id", ignorenulls=True).over(back).alias("posting_id"), F.last("invoice_id", ignorenulls=True).over(back).alias("invoice_id"),
        "customer_id", (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("_cents"),
    ).where(F.col("posting_id").isNotNull() & (F.col("_cents") > 0))
    nameless = paid.where(F.col("customer_id").isNull()).select("posting_id", none.cast("string").alias("invoice_id"), "customer_id", "_cents")
    return stretches.unionByName(nameless).select("posting_id", "invoice_id", "customer_id", (F.col("_cents") / 100.0).alias("applied"))


def collection_forecast(payment_status: DataFrame, payments: DataFrame, behavior: DataFrame, as_of: date = P.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """What is due and what is expected to come in on each day from as_of on.

    An open invoice is paid as late as customers of the same risk paid so far, given that it is unpaid until as_of.
    Invoices are summed by risk and due date first, and delays counted by risk, so the join is between small tables.
    """
    known = behavior.where(F.col("risk_level").isin("low", "medium", "high")).select("customer_id", "risk_level")
    delays = payments.where(F.col("days_vs_due").isNotNull()).groupBy("customer_id", F.col("days_vs_due").cast("int").alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    # Every delay counts for "any" risk, and for that of its customer
    groups = F.filter(F.array(F.lit("any"), F.col("risk_level")), lambda g: g.isNotNull())
    delays = delays.join(known, "customer_id", "left").select(F.explode(groups).alias("_group"), "delay", "n").groupBy("_group", "delay").agg(F.sum("n").alias("n"))
    owed = payment_status.where(F.col("due_date").isNotNull() & (F.col("remaining") > 0)).join(known, "customer_id", "left")
    owed = owed.groupBy(F.coalesce("risk_level", F.lit("any")).alias("_group"), "due_date").agg((F.sum(cents("remaining")) / 100.0).alias("_owed"))
    paid_on = F.date_add("due_date", F.col("delay"))
    possible = owed.join(delays, "_group").withColumn("forecast_date", paid_on).where(F.col("forecast_date") >= F.lit(as_of))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("_group", "due_date"))
    expected = possible.withColumn("_expected", F.col("_owed") * share).groupBy("forecast_date").agg(F.sum("_expected").alias("_expected"))
    due = owed.groupBy(F.col("due_date").alias("forecast_date")).agg(F.sum("_owed").alias("_due"))
    horizon = calendar(payments, "forecast_date", as_of, as_of + timedelta(days=days - 1))
    return horizon.join(due, "forecast_date", "left").join(expected, "forecast_date", "left").select(
        "forecast_date", F.coalesce("_due", F.lit(0.0)).alias("due_amount"), F.coalesce("_expected", F.lit(0.0)).alias("expected_amount")
    )


def reminder_payment_curve(reminders: DataFrame, current_invoices: DataFrame, once: DataFrame, behavior: DataFrame, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    """Share of reminded invoices still unpaid by full days since the first reminder, for each risk level.

    A survival curve: invoices still unpaid at as_of count as waiting for as long as they were watched.
    """
    now = F.timestamp_micros(F.unix_date(F.lit(as_of)).cast("long") * 86_400_000_000)
    started = reminders.where(F.col("invoice_id").isNotNull() & (F.col("sent_at") < now)).groupBy("invoice_id").agg(F.min("sent_at").alias("_start"))
    invoices = current_invoices.where(F.col("amount") > 0)
    settled = settled_invoices(invoices, once).select("invoice_id", "settled_at")
    watched = invoices.select("invoice_id", "customer_id").join(started, "invoice_id").join(settled, "invoice_id", "left")
    watched = watched.where(F.col("settled_at").isNull() | (F.col("settled_at") > F.col("_start")))
    is_paid = F.coalesce(F.col("settled_at") < now, F.lit(False))
    until = F.when(is_paid, F.col("settled_at")).otherwise(now)
    day = F.floor((F.unix_micros(until) - F.unix_micros("_start")) / 86_400_000_000).cast("int")
    counts = (
        watched.join(behavior.select("customer_id", "risk_level"), "customer_id", "left")
        .groupBy(F.coalesce("risk_level", F.lit("unknown")).alias("risk_level"), day.alias("day"))
        .agg(F.count(F.lit(1)).alias("_left"), F.count_if(is_paid).alias("n_paid"))
    )
    # At most one row for each risk level and day from here on
    every = counts.groupBy("risk_level").agg(F.max("day").alias("_last")).select("risk_level", F.explode(F.sequence(F.lit(0), "_last")).alias("day"))
    filled = every.join(counts, ["risk_level", "day"], "left").fillna(0, ["_left", "n_paid"])
    later = Window.partitionBy("risk_level").orderBy(F.desc("day"))
    so_far = Window.partitionBy("risk_level").orderBy("day")
    waiting = filled.withColumn("n_waiting", F.sum("_left").over(later))
    return waiting.select("risk_level", "day", "n_waiting", "n_paid", F.product(1 - F.col("n_paid") / F.col("n_waiting")).over(so_far).alias("unpaid_share"))


def roll_rates(raw_payments: DataFrame, every: int = 30) -> DataFrame:
    """How customers move between bands of days overdue from one checkpoint to the next, every so many days back from day 0.

    Only checkpoints at which a customer was overdue become rows. Moves from current to current are what is left of
    the moves in the time that a customer was observed.
    """
    due, paid = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    rows = raw_payments.where(due.isNotNull() & paid.isNotNull()).select(F.coalesce("SK_ID_CURR", F.lit(-1)).alias("customer_id"), due.alias("due"), paid.alias("paid"))
    step = F.lit(every)
    seen = rows.groupBy("customer_id").agg(
        (F.ceil(F.min("due") / step) * step).alias("first"),
        (F.floor(F.least(F.max(F.greatest("due", "paid")), F.lit(0.0)) / step) * step).alias("last"),
    )
    first, last = (F.floor(F.col("due") / step) + 1) * step, F.least((F.ceil(F.col("paid") / step) - 1) * step, F.lit(0))
    overdue = rows.where(first <= last).select("customer_id", "due", F.explode(F.sequence(first, last, step.cast("long"))).alias("at"))
    bands = overdue.groupBy("customer_id", "at").agg(F.min("due").alias("due")).withColumn("band", band_lower(F.col("at") - F.col("due"), (30, 60, 90), OVERDUE_BANDS, "current"))
    over = Window.partitionBy("customer_id").orderBy("at")
    beside = lambda f, gap: F.when(f("at").over(over) == F.col("at") + gap, f("band").over(over)).otherwise("current")
    late = bands.select("customer_id", "at", "band", beside(F.lag, -every).alias("before"), beside(F.lead, every).alias("after")).join(seen, "customer_id")
    leaving = late.where(F.col("at") + every <= F.col("last")).select(F.col("band").alias("from_band"), F.col("after").alias("to_band"))
    entering = late.where((F.col("at") - every >= F.col("first")) & (F.col("before") == "current")).select(F.col("before").alias("from_band"), F.col("band").alias("to_band"))
    moves = leaving.unionByName(entering).groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("n_moves"))
    all_moves = seen.where(F.col("last") > F.col("first")).agg(F.sum((F.col("last") - F.col("first")) / step).cast("long").alias("_all"))
    rest = all_moves.crossJoin(moves.agg(F.coalesce(F.sum("n_moves"), F.lit(0)).alias("_late"))).select(
        F.lit("current").alias("from_band"), F.lit("current").alias("to_band"), (F.col("_all") - F.col("_late")).alias("n_moves")
    )
    every_move = moves.unionByName(rest.where(F.col("n_moves") > 0))
    return every_move.withColumn("share_pct", round2(pct("n_moves", F.sum("n_moves").over(Window.partitionBy("from_band")))))
