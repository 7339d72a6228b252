"""Portfolio reports over the layers.

Reports aggregate first and only then order or rank, so every sort or
global window runs over a result bounded by the number of labels, segments
or requested rows, never over the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import money, pct, round2, stable_hash
from paycadence.operators.cleaning import signed_delay


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _rank(order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w)


def _long_form(df: DataFrame, dims: Sequence[str], with_all: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, dimension): (dimension, value) plus the kept columns."""
    items = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    if with_all:
        items.append(F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")))
    return df.select(*keep, F.inline(F.array(*items)))


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float], weight: str | None = None, buckets: int = 64
) -> DataFrame:
    """Exact percentiles with linear interpolation at position (n - 1) * q, one row per group and q.

    Values are first counted per (group, value), so a value repeated on many
    rows is one row. Each group is cut into ``buckets`` value ranges at its
    approximate quantiles; running counts are taken per bucket (a few rows
    per group) and inside each bucket (many small sorts), so no task holds
    a whole group. The two order statistics around each position are then
    picked from the counted values and interpolated.
    """
    g = list(group)
    w = F.col(weight) if weight else F.lit(1)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.sum(w).cast("bigint").alias("_c"))
    edges = [i / buckets for i in range(1, buckets)]
    bounds = df.where(F.col(value).isNotNull()).groupBy(*g).agg(
        F.percentile_approx(value, edges, 10 * buckets).alias("_b")
    )
    cb = counts.join(bounds, g).withColumn(
        "_bucket", F.size(F.filter(F.col("_b"), lambda b: b < F.col(value)))
    ).drop("_b")
    per_bucket = cb.groupBy(*g, "_bucket").agg(F.sum("_c").alias("_bc"))
    w_off = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_n = Window.partitionBy(*g)
    offsets = per_bucket.select(
        *g, "_bucket", F.coalesce(F.sum("_bc").over(w_off), F.lit(0)).alias("_off"), F.sum("_bc").over(w_n).alias("_n")
    )
    w_in = Window.partitionBy(*g, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        cb.withColumn("_cum", F.sum("_c").over(w_in))
        .join(offsets, [*g, "_bucket"])
        .select(*g, value, (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_start"), (F.col("_off") + F.col("_cum")).alias("_end"), "_n")
    )
    targets = ranked.select(*g, "_n").distinct().select(
        *g, F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"), "_n"
    ).withColumn("_pos", (F.col("_n") - 1).cast("double") * F.col("q"))
    targets = targets.withColumn("_lo", F.floor("_pos").cast("bigint")).withColumn("_hi", F.ceil("_pos").cast("bigint"))
    hits = ranked.drop("_n").join(targets, g).where(
        ((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_end")))
        | ((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_end")))
    )
    picked = hits.groupBy(*g, "q", "_pos", "_lo", "_hi", "_n").agg(
        F.max(F.when((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_end")), F.col(value))).alias("_vlo"),
        F.max(F.when((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_end")), F.col(value))).alias("_vhi"),
    )
    interp = F.when(F.col("_hi") == F.col("_lo"), F.col("_vlo")).otherwise(
        (F.col("_hi").cast("double") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo").cast("double")) * F.col("_vhi")
    )
    return picked.select(*g, "q", interp.cast("double").alias("value"), F.col("_n").alias("n"))


def _wide(pcts: DataFrame, group: Sequence[str], names: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """One column per percentile from exact_percentiles rows."""
    return pcts.groupBy(*group).agg(
        *[F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(n) for q, n in zip(qs, names)]
    )


# --- raw payment delay -------------------------------------------------------

def describe_delay(raw: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes, exact quartiles and the late share of the delay.

    Delays are whole days, so the exact percentile's partial value counts stay
    as small as the range of days, however many rows there are.
    """
    d = signed_delay()
    q = F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return raw.agg(
        F.count(d).alias("n_delay"),
        F.avg(d).alias("mean_delay"),
        F.stddev_samp(d).alias("stddev_delay"),
        F.min(d).alias("min_delay"),
        q.alias("_q"),
        F.max(d).alias("max_delay"),
        F.try_divide(_count_if(d > 0).cast("double"), F.count(F.lit(1)).cast("double")).alias("late_share"),
    ).select(
        "n_delay", "mean_delay", "stddev_delay", "min_delay",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75"),
        "max_delay", "late_share",
    )


def delay_histogram(raw: DataFrame) -> DataFrame:
    """Raw payments per signed delay, ranked by frequency."""
    counts = (
        raw.select(signed_delay().alias("delay_days"))
        .where(F.col("delay_days").isNotNull())
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.withColumn("rank", _rank([F.desc("n_rows"), F.asc("delay_days")]))


def preview_payments(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first n raw rows in a fixed total order (nulls first)."""
    order = [
        "SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT",
        "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
    ]
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


# --- one-row summaries -------------------------------------------------------

def payment_summary(payments: DataFrame) -> DataFrame:
    return payments.agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("n_critical_nulls") > 0).alias("n_rows_with_nulls"),
        F.coalesce(F.sum("n_critical_nulls").cast("bigint"), F.lit(0).cast("bigint")).alias("n_null_fields"),
        _count_if(F.col("has_negative_amount") == 1).alias("n_negative"),
        F.coalesce(F.sum("is_partial").cast("bigint"), F.lit(0).cast("bigint")).alias("n_partial"),
        F.coalesce(F.sum("is_overpaid").cast("bigint"), F.lit(0).cast("bigint")).alias("n_overpaid"),
        F.coalesce(F.sum("is_late").cast("bigint"), F.lit(0).cast("bigint")).alias("n_late"),
    ).withColumn("late_pct_all", round2(pct("n_late", "n_rows")))


def financial_summary(behavior: DataFrame) -> DataFrame:
    return behavior.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.round(F.sum(money("total_due")), 2).cast("double").alias("total_due"),
        F.round(F.sum(money("total_paid")), 2).cast("double").alias("total_paid"),
        F.round(F.sum(money("balance")), 2).cast("double").alias("balance"),
        F.sum("n_partial").cast("bigint").alias("n_partial"),
        F.sum("n_overpaid").cast("bigint").alias("n_overpaid"),
        F.sum("n_rows_with_nulls").cast("bigint").alias("n_rows_with_nulls"),
    )


def portfolio_kpis(indicators: DataFrame) -> DataFrame:
    return indicators.agg(
        F.count(F.lit(1)).alias("n_customers"),
        _count_if(F.col("is_registered") == 1).alias("n_registered"),
        _count_if(F.col("is_registered") == 0).alias("n_unregistered"),
        _count_if(F.col("is_prioritized") == 1).alias("n_prioritized"),
        F.round(F.sum(money("prioritized_amount")), 2).cast("double").alias("prioritized_amount"),
        _count_if(F.col("risk_level") == "high").alias("n_high_risk"),
        _count_if(F.col("risk_level") == "medium").alias("n_medium_risk"),
    ).select(
        "n_customers", "n_registered", "n_unregistered",
        round2(pct("n_registered", "n_customers")).alias("registered_pct"),
        "n_prioritized", "prioritized_amount", "n_high_risk", "n_medium_risk",
    )


def reminder_summary(reminders: DataFrame) -> DataFrame:
    return reminders.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        _count_if(F.col("is_eligible") == 1).alias("n_eligible"),
        _count_if(~F.col("is_eligible").eqNullSafe(F.lit(1))).alias("n_not_eligible"),
        F.round(F.sum(money("amount")), 2).cast("double").alias("total_amount"),
    )


# --- grouped reports ---------------------------------------------------------

def exposure_by_risk(indicators: DataFrame) -> DataFrame:
    """Customers, prioritized customers and money per risk level, largest level first."""
    agg = indicators.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("n_customers"),
        _count_if(F.col("is_prioritized") == 1).alias("n_prioritized"),
        F.round(F.sum(money("total_due")), 2).cast("double").alias("total_due"),
        F.round(F.sum(money("prioritized_amount")), 2).cast("double").alias("prioritized_amount"),
    )
    return agg.withColumn("rank", _rank([F.desc("n_customers"), F.asc("risk_level")]))


SEGMENT_DIMENSIONS = [
    "risk_level", "payment_profile", "registry_status", "contact_priority", "contact_action", "business_group",
    "age_band", "income_band", "contact_channel",
]


def segment_breakdown(indicators: DataFrame, filters: Mapping[str, object] | None = None) -> DataFrame:
    """Customers and prioritized amount per value of each segment dimension, plus an 'all' row."""
    df = indicators
    for c, v in (filters or {}).items():
        df = df.where(F.col(c) == F.lit(v))
    long = _long_form(df, SEGMENT_DIMENSIONS, True, ["is_prioritized", "prioritized_amount"])
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_customers"),
        _count_if(F.col("is_prioritized") == 1).alias("n_prioritized"),
        F.round(F.sum(money("prioritized_amount")), 2).cast("double").alias("prioritized_amount"),
    )
    total = F.sum("n_customers").over(Window.partitionBy("dimension"))
    return agg.withColumn("share_pct", pct(F.col("n_customers"), total))


def top_late_customers(indicators: DataFrame, k: int = 20, metric: str = "max_days_late", high_only: bool = False) -> DataFrame:
    """The k customers with the worst delay metric."""
    if metric not in ("max_days_late", "late_pct", "avg_days_late"):
        raise ValueError(f"unknown metric {metric}")
    df = indicators.where(F.col("risk_level") == "high") if high_only else indicators
    top = df.orderBy(F.desc(metric), F.asc("customer_id")).limit(k)
    return top.select(
        _rank([F.desc(metric), F.asc("customer_id")]).alias("rank"),
        "customer_id", "max_days_late", "late_pct", "avg_days_late", "risk_level", "registry_status",
    )


PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def income_counts(customers: DataFrame) -> DataFrame:
    """How many registry rows of each income type, and of all, have each income."""
    types = F.array(F.struct(F.col("income_type").alias("income_type")), F.struct(F.lit("all").alias("income_type")))
    rows = customers.where(F.col("income").isNotNull()).select("income", F.inline(types))
    return rows.groupBy("income_type", "income").agg(F.count(F.lit(1)).alias("n"))


def income_percentiles(counts: DataFrame) -> DataFrame:
    """Exact income percentiles overall and per income type, from income_counts."""
    names = ["p10", "p25", "median", "p75", "p90"]
    stats = counts.groupBy("income_type").agg(
        F.sum("n").alias("n_customers"), (F.sum(F.col("income") * F.col("n")) / F.sum("n")).alias("mean_income"), F.max("income").alias("max_income")
    )
    pcts = _wide(exact_percentiles(counts, ["income_type"], "income", PERCENTILES, weight="n"), ["income_type"], names, PERCENTILES)
    return stats.join(pcts, "income_type").select(
        "income_type", "n_customers", "mean_income", *names, "max_income"
    )


def eligibility_by_segment(reminders_full: DataFrame) -> DataFrame:
    long = _long_form(reminders_full, ["risk_level", "contact_action", "due_band"], False, ["is_eligible"])
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), _count_if(F.col("is_eligible") == 1).alias("n_eligible")
    ).withColumn("eligible_pct", round2(pct("n_eligible", "n_rows")))


PRIORITY_ORDER = {"high": 1, "medium_high": 2, "medium": 3, "low": 4}


def ready_work_queue(recommendations: DataFrame, n: int = 10) -> DataFrame:
    """The ready recommendations, most urgent first."""
    urgency = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in PRIORITY_ORDER.items() for x in (F.lit(k), F.lit(v))]), F.col("final_priority")),
        F.lit(99),
    )
    order = [F.col("_p").asc(), F.col("days_to_due").asc_nulls_last(), F.col("customer_id").asc()]
    top = recommendations.where(F.col("automation_status") == "ready").withColumn("_p", urgency).orderBy(*order).limit(n)
    return top.select(
        _rank(order).alias("position"),
        "customer_id", "invoice_id", "days_to_due", "risk_level", "final_priority", "final_channel", "final_action",
        "message",
    )


def blocked_work_queue(recommendations: DataFrame, n: int = 10) -> DataFrame:
    top = recommendations.where(F.col("automation_status") == "blocked").orderBy("block_reason", "customer_id").limit(n)
    return top.select(
        _rank([F.asc("block_reason"), F.asc("customer_id")]).alias("position"),
        "customer_id", "invoice_id", "risk_level", "block_reason", "final_action",
    )


def lookup_customer(recommendations: DataFrame, indicators: DataFrame, customer_id: int) -> DataFrame:
    """Everything the decision layers hold for one customer; the filter reaches both scans."""
    rec = recommendations.where(F.col("customer_id") == F.lit(customer_id)).select(
        "customer_id", "invoice_id", "days_to_due", "risk_level", "block_reason", "final_priority", "final_action"
    )
    ind = indicators.where(F.col("customer_id") == F.lit(customer_id)).select(
        "customer_id", "payment_profile", "late_pct", "max_days_late", "contact_channel"
    )
    return rec.join(ind, "customer_id", "left").select(
        "customer_id", "invoice_id", "days_to_due", "risk_level", "payment_profile", "late_pct", "max_days_late",
        "contact_channel", "block_reason", "final_priority", "final_action",
    )


def value_counts(df: DataFrame, columns: Sequence[str], top: int | None = None) -> DataFrame:
    """Rows per value of each column, largest first, null as its own value; top-k per column if asked.

    All columns are counted in one aggregation over (column, value) pairs;
    the per-column ranking runs over the counted values only.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", _rank([F.desc("n"), F.col("value").asc_nulls_last()], ["column"]))
    return ranked.where(F.col("rank") <= top) if top else ranked


def label_value_counts(columns: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows per label value of every named label column, ranked within the column.

    ``columns`` maps a layer name to the layer and the label columns to count.
    Each layer is scanned once for all of its columns.
    """
    out = None
    for layer, (df, cols) in columns.items():
        long = df.select(
            F.inline(F.array(*[F.struct(F.lit(f"{layer}.{c}").alias("label_column"), F.col(c).cast("string").alias("value")) for c in cols]))
        )
        part = long.groupBy("label_column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
        out = part if out is None else out.unionByName(part)
    total = F.sum("n_rows").over(Window.partitionBy("label_column"))
    return out.withColumn("share_pct", pct(F.col("n_rows"), total)).withColumn(
        "rank", _rank([F.desc("n_rows"), F.col("value").asc_nulls_last()], ["label_column"])
    )


def unregistered_payers(behavior: DataFrame, raw_registry: DataFrame) -> DataFrame:
    keys = raw_registry.select(F.col("SK_ID_CURR").alias("customer_id")).where(F.col("customer_id").isNotNull())
    return behavior.join(keys, "customer_id", "left_anti").select("customer_id", "n_rows", "total_due", "risk_level")


def overdue_exposure(current_invoices: DataFrame, indicators: DataFrame, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    overdue = current_invoices.where(F.col("due_date") < F.lit(as_of)).withColumn(
        "days_overdue", F.datediff(F.lit(as_of), F.col("due_date"))
    )
    j = overdue.join(indicators.select("customer_id", "risk_level"), "customer_id", "left")
    band = F.when(F.col("days_overdue") <= 7, "1_7_days").when(F.col("days_overdue") <= 30, "8_30_days").otherwise("31_plus_days")
    return (
        j.withColumn("risk_level", F.coalesce("risk_level", F.lit("unknown")))
        .withColumn("overdue_band", band)
        .groupBy("risk_level", "overdue_band")
        .agg(
            F.count(F.lit(1)).alias("n_invoices"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.round(F.sum(money("amount")), 2).cast("double").alias("amount"),
        )
    )


REGISTRY_DIMENSIONS = [
    "contract_type", "gender", "income_type", "education", "family_status", "housing", "occupation", "age_band",
    "income_band",
]


def late_rate_by_registry_segment(indicators_full: DataFrame) -> DataFrame:
    reg = indicators_full.where(F.col("is_registered") == 1)
    long = _long_form(reg, REGISTRY_DIMENSIONS, False, ["n_valid", "n_late", "risk_level"])
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        _count_if(F.col("risk_level") == "high").alias("n_high_risk"),
    ).select(
        "dimension", "value", "n_customers", "n_valid", "n_late",
        F.coalesce(round2(pct("n_late", "n_valid")), F.lit(0.0)).alias("pooled_late_pct"), "n_high_risk",
    )


def default_rate_by_risk(indicators_full: DataFrame) -> DataFrame:
    reg = indicators_full.where(F.col("is_registered") == 1)
    return reg.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("past_default").alias("n_labelled"),
        _count_if(F.col("past_default") == 1).alias("n_past_default"),
    ).withColumn("default_pct", round2(pct("n_past_default", "n_labelled")))


def customer_profile_wide(
    raw_registry: DataFrame,
    behavior: DataFrame,
    indicators: DataFrame,
    current_invoices: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    """One row per known customer; every side is reduced to one row per customer before the joins."""
    reg = raw_registry.where(F.col("SK_ID_CURR").isNotNull()).select(F.col("SK_ID_CURR").alias("customer_id")).distinct().withColumn("_reg", F.lit(True))
    beh = behavior.select("customer_id", "risk_level", "payment_profile", "late_pct", F.lit(True).alias("_pay"))
    ind = indicators.select("customer_id", "contact_channel")
    inv = current_invoices.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_open_invoices"), F.sum(money("amount")).alias("_open")
    )
    rec = recommendations.select("customer_id", "final_priority", "final_action")
    ids = reg.select("customer_id").unionByName(beh.select("customer_id")).unionByName(inv.select("customer_id")).distinct()
    j = ids.join(reg, "customer_id", "left").join(beh, "customer_id", "left").join(ind, "customer_id", "left")
    j = j.join(inv, "customer_id", "left").join(rec, "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce("_reg", F.lit(False)).alias("in_registry"),
        F.coalesce("_pay", F.lit(False)).alias("has_payments"),
        F.coalesce("n_open_invoices", F.lit(0).cast("bigint")).alias("n_open_invoices"),
        F.coalesce(F.round("_open", 2).cast("double"), F.lit(0.0)).alias("open_amount"),
        "risk_level", "payment_profile", "late_pct", "contact_channel", "final_priority", "final_action",
    )


def channel_daily_plan(recommendations_full: DataFrame) -> DataFrame:
    ready = recommendations_full.where(F.col("automation_status") == "ready")
    return ready.groupBy("final_channel", "due_date", "final_priority").agg(
        F.count(F.lit(1)).alias("n_messages"), F.round(F.sum(money("amount")), 2).cast("double").alias("amount")
    )


def invoices_without_history(current_invoices: DataFrame, behavior: DataFrame, raw_registry: DataFrame) -> DataFrame:
    payers = behavior.select("customer_id")
    no_hist = current_invoices.join(payers, "customer_id", "left_anti")
    reg = raw_registry.where(F.col("SK_ID_CURR").isNotNull()).select(F.col("SK_ID_CURR").alias("customer_id")).distinct().withColumn("_r", F.lit(True))
    return no_hist.join(reg, "customer_id", "left").select(
        "invoice_id", "customer_id", "due_date", "amount", F.coalesce("_r", F.lit(False)).alias("in_registry")
    )


DEFAULT_SAMPLE_RATES = {"high": 1.0, "unknown": 1.0, "medium": 0.1, "low": 0.01}


def review_sample_by_risk(behavior: DataFrame, rates: Mapping[str, float] | None = None) -> DataFrame:
    """A stable risk-stratified sample: a customer is in or out by its own hash alone."""
    rates = dict(DEFAULT_SAMPLE_RATES if rates is None else rates)
    rate = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))]), F.col("risk_level")),
        F.lit(0.0),
    )
    h = stable_hash("customer_id")
    return behavior.select("customer_id", "risk_level", h.alias("hash_value")).where(
        F.pmod(F.col("hash_value"), F.lit(10000)).cast("double") < rate * F.lit(10000.0)
    )


def delay_percentiles_by_risk(payments: DataFrame, behavior: DataFrame) -> DataFrame:
    """Days late of late payments per risk level, with exact percentiles.

    Late rows are first counted per (customer, delay), which partial
    aggregation does before the shuffle, so a customer with a large share of
    the rows reaches the join as a handful of rows. Percentiles then weight
    each delay by its count.
    """
    late = (
        payments.where(F.col("days_vs_due") > 0)
        .groupBy("customer_id", "days_vs_due")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    j = late.join(behavior.select("customer_id", "risk_level"), "customer_id")
    q = F.percentile("days_vs_due", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), F.col("_n"))
    return j.groupBy("risk_level").agg(
        F.sum("_n").cast("bigint").alias("n_late_rows"), q.alias("_q"), F.max("days_vs_due").alias("max_days_late")
    ).select(
        "risk_level", "n_late_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"), "max_days_late",
    )


# --- extracts and what-if reports ------------------------------------------------

VALUE_RANGE_COLUMNS = ["income", "credit", "annuity", "age_years", "credit_income_ratio", "annuity_income_ratio"]


def registry_value_ranges(customers: DataFrame) -> DataFrame:
    """Count, extremes and negative values of each numeric registry column; nulls and NaN are no values."""
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in VALUE_RANGE_COLUMNS}
    row = customers.agg(
        *[
            F.struct(
                F.lit(c).alias("column"), F.count(v).alias("n_values"), F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                F.count_if(v < 0).alias("n_negative"),
            ).alias(c)
            for c, v in values.items()
        ]
    )
    return row.select(F.inline(F.array(*VALUE_RANGE_COLUMNS)))


SHARED_LABELS = [
    "risk_level", "contact_priority", "contact_action", "registry_status", "contact_channel", "age_band", "income_band",
]


def shareable_indicators(indicators: DataFrame, k: int = 10) -> DataFrame:
    """Totals of customer groups, none of fewer than k customers.

    Smaller groups are merged per risk level with their other labels withheld;
    a merged group that is still too small is left out.
    """
    sums = ["n_customers", "total_due", "prioritized_amount"]
    groups = indicators.groupBy(*SHARED_LABELS).agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("total_due").alias("total_due"),
        F.sum("prioritized_amount").alias("prioritized_amount"),
    )
    small = F.col("n_customers") < k
    labels = [F.when(small, F.lit("withheld")).otherwise(F.col(c)).alias(c) for c in SHARED_LABELS[1:]]
    merged = groups.select("risk_level", *labels, small.alias("_small"), *sums).groupBy(*SHARED_LABELS, "_small")
    return merged.agg(*[F.sum(c).alias(c) for c in sums]).where(F.col("n_customers") >= k).drop("_small")


CAMPAIGN_REACHES = ["high", "medium_high", "medium", "low"]


def campaign_simulation(recommendations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Messages, money covered and money expected late for campaigns that reach ever less urgent customers.

    The late rate is that of the indicators, as recommendations made without full history carry none.
    """
    amount = F.coalesce("amount", F.lit(0.0))
    late = F.coalesce(F.col("amount") * F.col("late_pct") / 100.0, F.lit(0.0))

    def total(x, reached):
        return F.coalesce(F.sum(F.when(reached, x)), F.lit(0.0))

    structs = []
    for i, reach in enumerate(CAMPAIGN_REACHES):
        reached = F.col("final_priority").isin(CAMPAIGN_REACHES[: i + 1])
        structs.append(
            F.struct(
                F.lit(reach).alias("reach"), F.count_if(reached).alias("n_messages"), total(amount, reached).alias("amount"),
                total(late, reached).alias("late_amount"),
            ).alias(reach)
        )
    ready = recommendations.where(F.col("automation_status") == "ready").select("customer_id", "final_priority", "amount")
    row = ready.join(indicators.select("customer_id", "late_pct"), "customer_id", "left").agg(*structs)
    out = row.select(F.col("low.late_amount").alias("_all"), F.inline(F.array(*CAMPAIGN_REACHES)))
    share = F.try_divide(F.col("late_amount") * 100.0, F.col("_all"))
    return out.select("reach", "n_messages", "amount", "late_amount", share.alias("late_share_pct"))


COMPARED = {
    "invoice_id": "invoice_id", "status": "automation_status", "priority": "final_priority", "channel": "final_channel",
    "action": "final_action",
}


def recommendation_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers that entered or left the recommendations, or whose invoice, status, priority, channel or action changed."""

    def side(df, prefix):
        return df.select("customer_id", F.lit(True).alias(f"_{prefix}"), *[F.col(c).alias(f"{prefix}_{n}") for n, c in COMPARED.items()])

    both = side(previous, "old").join(side(current, "new"), "customer_id", "full")
    same = F.lit(True)
    for n in COMPARED:
        same = same & F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "customer_id", "change", *[f"{p}_{n}" for n in COMPARED for p in ("old", "new")]
    )
