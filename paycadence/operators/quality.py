"""Data-quality checks that return report rows instead of printing.

A suite is a list of (check, column, violation condition). All conditions of
a suite are counted in one aggregation over one scan, and the single result
row is unpivoted into (check, column, violations) rows, so adding a check
never adds a pass over the data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import clean_text

REPORT_SCHEMA = "check string, column string, violations bigint"


class SchemaCheckError(ValueError):
    """A table does not have the columns or column names it must have."""


def check_columns(df: DataFrame, expected: Sequence[str], allow_extra: bool = False) -> None:
    """Fail when expected columns are missing, or extra ones appear."""
    have = set(df.columns)
    missing = sorted(set(expected) - have)
    extra = sorted(have - set(expected))
    if missing or (extra and not allow_extra):
        raise SchemaCheckError(f"missing columns {missing}, unexpected columns {extra}")


def check_names(df: DataFrame, pattern: str = r"^[a-z0-9_]+$") -> None:
    """Fail when a column name does not match the naming rule."""
    bad = [c for c in df.columns if not re.match(pattern, c)]
    if bad:
        raise SchemaCheckError(f"column names break the naming rule {pattern}: {bad}")


def check_layer(df: DataFrame, expected: Sequence[str], pattern: str = r"^[a-z0-9_]+$") -> None:
    """Fail unless a layer has exactly the expected columns, with or without its source and processing stamps."""
    check_columns(df.drop("source", "processed_at"), expected)
    check_names(df, pattern)


def count_if(cond: Column) -> Column:
    """Rows where the condition holds; unknown counts as not holding."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def run_checks(df: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count every check's violations in one aggregation and return one row per check."""
    aggs = [F.coalesce(expr, F.lit(0)).cast("bigint").alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)]
    row = df.agg(*aggs)
    items = F.array(
        *[
            F.struct(F.lit(ch).alias("check"), F.lit(co).alias("column"), F.col(f"_c{i}").alias("violations"))
            for i, (ch, co, _) in enumerate(checks)
        ]
    )
    return row.select(F.inline(items))


def duplicate_key_count(key: str) -> Column:
    """Rows minus distinct non-null keys: repeats and null keys both count."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(key))


def out_of_domain(c: str, allowed: Sequence[str]) -> Column:
    return count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)))


def not_lower(c: str) -> Column:
    return count_if(F.col(c) != F.lower(F.col(c)))


def not_flag(c: str) -> Column:
    return count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1))


# --- silver payments ---------------------------------------------------------

def validate_payments(payments_full: DataFrame) -> DataFrame:
    """Raw nulls, negative amounts, delay sign against flags, label case."""
    from paycadence.operators.cleaning import NULL_FLAG_COLUMNS, PAYMENT_COLUMNS

    check_layer(payments_full, PAYMENT_COLUMNS + list(NULL_FLAG_COLUMNS.values()))
    d = F.col("days_vs_due")
    checks = [("raw_null", raw, F.sum(flag_col).cast("bigint")) for raw, flag_col in NULL_FLAG_COLUMNS.items()]
    checks += [
        ("negative_amount", "*", count_if(F.col("has_negative_amount") == 1)),
        ("flag_mismatch", "is_late", count_if((d > 0) & (F.col("is_late") != 1))),
        ("flag_mismatch", "is_early", count_if((d < 0) & (F.col("is_early") != 1))),
        ("flag_mismatch", "is_on_time", count_if((d == 0) & (F.col("is_on_time") != 1))),
        ("not_lower_case", "timing_status", not_lower("timing_status")),
        ("not_lower_case", "amount_status", not_lower("amount_status")),
    ]
    return run_checks(payments_full, checks)


# --- silver customers --------------------------------------------------------

CUSTOMER_FLAGS = ["past_default", "owns_car", "owns_property", "has_email", "has_mobile", "has_reachable_mobile", "has_phone"]


def validate_customers(customers: DataFrame) -> DataFrame:
    """Columns, key, critical nulls, label case, flags, age range and negative amounts."""
    from paycadence.operators.cleaning import CUSTOMER_COLUMNS, CUSTOMER_DETAILS

    check_layer(customers, CUSTOMER_COLUMNS + CUSTOMER_DETAILS)
    checks = [("duplicate_key", "customer_id", duplicate_key_count("customer_id"))]
    checks += [("null", c, count_if(F.col(c).isNull())) for c in ["customer_id", "income", "credit", "annuity", "age_years"]]
    checks += [("not_lower_case", c, not_lower(c)) for c in P.CATEGORY_COLUMNS.values()]
    checks += [("not_flag", c, not_flag(c)) for c in CUSTOMER_FLAGS]
    checks += [
        ("age_out_of_range", "age_years", count_if((F.col("age_years") < 18) | (F.col("age_years") > 100))),
        ("negative_amount", "*", count_if(F.col("has_negative_amount") == 1)),
    ]
    return run_checks(customers, checks)


# --- behavior ----------------------------------------------------------------

BEHAVIOR_COUNTS = ["n_rows", "n_valid", "n_late", "n_early", "n_on_time", "n_partial", "n_overpaid", "n_rows_with_nulls", "n_null_fields"]


def validate_behavior(behavior: DataFrame, customers: DataFrame) -> DataFrame:
    """Columns, key, domains and ranges of behavior, plus registry coverage of payers."""
    from paycadence.operators.behavior import BEHAVIOR_COLUMNS

    check_layer(behavior, BEHAVIOR_COLUMNS)
    keys = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("_reg", F.lit(1))
    b = behavior.join(keys, "customer_id", "left")
    checks = [
        ("duplicate_key", "customer_id", duplicate_key_count("customer_id")),
        ("out_of_domain", "risk_level", out_of_domain("risk_level", P.RISK_LEVELS)),
        ("out_of_domain", "payment_profile", out_of_domain("payment_profile", P.PAYMENT_PROFILES)),
    ]
    checks += [("negative", c, count_if(F.col(c) < 0)) for c in BEHAVIOR_COUNTS + ["max_days_late", "max_days_early"]]
    checks += [
        ("late_pct_range", "late_pct", count_if((F.col("late_pct") < 0) | (F.col("late_pct") > 100))),
        ("valid_over_total", "n_valid", count_if(F.col("n_valid") > F.col("n_rows"))),
        ("unregistered", "customer_id", count_if(F.col("_reg").isNull())),
        ("registered", "customer_id", count_if(F.col("_reg") == 1)),
    ]
    return run_checks(b, checks)


# --- indicators --------------------------------------------------------------

def validate_indicators(indicators: DataFrame, behavior: DataFrame) -> DataFrame:
    """Columns, key, domains, agreement of the business rules, and rows against behavior."""
    from paycadence.operators.indicators import INDICATOR_COLUMNS, INDICATOR_DETAILS

    check_layer(indicators, INDICATOR_COLUMNS + INDICATOR_DETAILS)
    risk = F.col("risk_level")
    pri = F.col("is_prioritized")
    checks = [
        ("duplicate_key", "customer_id", duplicate_key_count("customer_id")),
        ("out_of_domain", "risk_level", out_of_domain("risk_level", P.RISK_LEVELS)),
        ("out_of_domain", "payment_profile", out_of_domain("payment_profile", P.PAYMENT_PROFILES)),
        ("out_of_domain", "registry_status", out_of_domain("registry_status", P.REGISTRY_STATUSES)),
        ("out_of_domain", "contact_priority", out_of_domain("contact_priority", P.CONTACT_PRIORITIES)),
        ("out_of_domain", "contact_action", out_of_domain("contact_action", P.CONTACT_ACTIONS)),
        ("out_of_domain", "business_group", out_of_domain("business_group", P.BUSINESS_GROUPS)),
        ("not_flag", "is_registered", not_flag("is_registered")),
        ("not_flag", "is_prioritized", not_flag("is_prioritized")),
        ("rule", "high_or_medium_prioritized", count_if(risk.isin("high", "medium") & (pri == 0))),
        ("rule", "low_not_prioritized", count_if((risk == "low") & (pri == 1))),
        (
            "rule",
            "high_or_medium_amount",
            count_if(risk.isin("high", "medium") & ~F.col("prioritized_amount").eqNullSafe(F.col("total_due"))),
        ),
        ("rule", "low_amount", count_if((risk == "low") & ~F.col("prioritized_amount").eqNullSafe(F.lit(0.0)))),
        ("rule", "registered_status", count_if((F.col("is_registered") == 1) & ~F.col("registry_status").eqNullSafe(F.lit("registered")))),
        ("rule", "unregistered_status", count_if((F.col("is_registered") == 0) & ~F.col("registry_status").eqNullSafe(F.lit("unregistered")))),
    ]
    report = run_checks(indicators, checks)
    n_ind = indicators.agg(F.count(F.lit(1)).alias("a"))
    n_beh = behavior.agg(F.count(F.lit(1)).alias("b"))
    diff = n_ind.crossJoin(n_beh).select(
        F.lit("row_difference").alias("check"), F.lit("*").alias("column"), F.abs(F.col("a") - F.col("b")).alias("violations")
    )
    return report.unionByName(diff)


def join_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """How many left rows find a right row on key: total, matched, unmatched and the matched share."""
    keys = right.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_m", F.lit(1))
    j = left.select(key).join(keys, key, "left")
    return j.agg(
        F.count(F.lit(1)).alias("n_total"),
        count_if(F.col("_m") == 1).alias("n_matched"),
        count_if(F.col("_m").isNull()).alias("n_unmatched"),
    ).withColumn("matched_pct", F.try_divide(F.col("n_matched") * F.lit(100.0), F.col("n_total").cast("double")))


def batch_stamp(df: DataFrame, column: str = "processed_at") -> DataFrame:
    """Smallest and largest processing stamp and how many distinct stamps a table holds."""
    return df.agg(
        F.min(column).alias("first_processed_at"),
        F.max(column).alias("last_processed_at"),
        F.count_distinct(column).alias("n_stamps"),
    )


# --- decision layers ---------------------------------------------------------

def validate_decision_input(decisions: DataFrame) -> DataFrame:
    from paycadence.operators.decisions import DECISION_COLUMNS

    check_columns(decisions, DECISION_COLUMNS, allow_extra=True)
    blocked, reason, prio = F.col("is_blocked"), F.col("block_reason"), F.col("base_priority")
    checks = [
        ("duplicate_key", "customer_id", duplicate_key_count("customer_id")),
        ("out_of_domain", "history_profile", out_of_domain("history_profile", P.HISTORY_PROFILES)),
        ("out_of_domain", "severity", out_of_domain("severity", P.SEVERITIES)),
        ("out_of_domain", "block_reason", out_of_domain("block_reason", P.BLOCK_REASONS)),
        ("out_of_domain", "base_priority", out_of_domain("base_priority", P.BASE_PRIORITIES)),
        ("null", "customer_id", count_if(F.col("customer_id").isNull())),
        (
            "rule",
            "blocked_reason",
            count_if((blocked & (reason == "not_applicable")) | (~blocked & (reason != "not_applicable"))),
        ),
        ("rule", "blocked_priority", count_if((blocked & (prio != "blocked")) | (~blocked & (prio == "blocked")))),
    ]
    return run_checks(decisions, checks)


FINAL_CHANNEL_DOMAIN = P.FINAL_CHANNELS + ("whatsapp", "sms", "app")


def validate_recommendations(recommendations: DataFrame, decisions: DataFrame) -> DataFrame:
    from paycadence.operators.decisions import RECOMMEND_COLUMNS

    check_columns(recommendations, RECOMMEND_COLUMNS, allow_extra=True)
    blocked = F.col("automation_status") == "blocked"
    ready = F.col("automation_status") == "ready"
    checks = [
        ("duplicate_key", "customer_id", duplicate_key_count("customer_id")),
        ("out_of_domain", "automation_status", out_of_domain("automation_status", P.AUTOMATION_STATUSES)),
        ("out_of_domain", "final_priority", out_of_domain("final_priority", P.BASE_PRIORITIES)),
        ("out_of_domain", "final_channel", out_of_domain("final_channel", FINAL_CHANNEL_DOMAIN)),
        ("out_of_domain", "final_action", out_of_domain("final_action", P.FINAL_ACTIONS)),
        ("rule", "blocked_no_channel", count_if(blocked & (F.col("final_channel") != "none"))),
        ("rule", "blocked_needs_review", count_if(blocked & ~F.col("needs_review"))),
        ("rule", "ready_has_channel", count_if(ready & (F.col("final_channel") == "none"))),
        ("rule", "message_present", count_if(F.col("message").isNull() | (F.col("message") == ""))),
    ]
    report = run_checks(recommendations, checks)
    a = recommendations.agg(F.count(F.lit(1)).alias("a"))
    b = decisions.agg(F.count(F.lit(1)).alias("b"))
    diff = a.crossJoin(b).select(
        F.lit("row_difference").alias("check"), F.lit("*").alias("column"), F.abs(F.col("a") - F.col("b")).alias("violations")
    )
    return report.unionByName(diff)


# --- raw sources -------------------------------------------------------------

def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of each raw table (NaN is not null), one scan per table."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_n")] + [
            F.sum(F.col(c).isNull().cast("int")).cast("bigint").alias(f"_c{i}") for i, c in enumerate(df.columns)
        ]
        row = df.agg(*aggs)
        items = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_c{i}"), F.lit(0).cast("bigint")).alias("n_null"))
              for i, c in enumerate(df.columns)]
        )
        part = row.select(F.lit(name).alias("source"), F.col("_n").alias("n_rows"), F.inline(items)).select(
            "source", "column_name", "n_rows", "n_null",
            F.try_divide(F.col("n_null") * F.lit(100.0), F.col("n_rows").cast("double")).alias("null_pct"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def validate_bronze(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each source: position, name, Spark SQL type and the row count."""
    from pyspark.sql import Row

    out = None
    for name, df in tables.items():
        spark = df.sparkSession
        cols = spark.createDataFrame(
            [Row(position=i + 1, column_name=f.name, data_type=f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "position int, column_name string, data_type string",
        )
        n = df.agg(F.count(F.lit(1)).alias("n_rows"))
        part = cols.crossJoin(n).select(F.lit(name).alias("source"), "position", "column_name", "data_type", "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_registry_keys(raw_registry: DataFrame) -> DataFrame:
    """Registry ids on more than one row, with how many distinct versions they have.

    Distinct rows are counted first (partial aggregation per row), then per
    key, so a key with very many rows never lands in one task whole.
    """
    versions = raw_registry.groupBy(*raw_registry.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(F.col("SK_ID_CURR").alias("customer_id"))
        .agg(F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .withColumn("is_conflict", F.col("n_versions") > 1)
    )


def registry_category_audit(raw_registry: DataFrame) -> DataFrame:
    """Raw category values the recoding does not know, with the known value they resemble."""
    items = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in P.CATEGORY_COLUMNS]
    )
    long = raw_registry.select(F.inline(items))
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    known_rows = [(c, v, v.strip().lower()) for c, vals in P.KNOWN_CATEGORIES.items() for v in vals]
    known = raw_registry.sparkSession.createDataFrame(known_rows, "column_name string, known string, known_key string")
    unknown = counts.join(F.broadcast(known.select("column_name", F.col("known").alias("raw_value"), F.lit(1).alias("_k"))),
                          ["column_name", "raw_value"], "left").where(F.col("_k").isNull()).drop("_k")
    near = unknown.withColumn("known_key", clean_text(F.col("raw_value"))).join(
        F.broadcast(known), ["column_name", "known_key"], "left"
    )
    return near.select(
        "column_name", "raw_value", "n_rows", F.col("raw_value").isNull().alias("is_null"),
        F.when(F.col("raw_value").isNotNull(), F.col("known")).alias("near_known"),
    )


def quarantine_payments(raw: DataFrame) -> DataFrame:
    """Every raw payment row with the first reason it is unfit for metrics, or null.

    Equal rows are collapsed with their copy count first, then re-expanded:
    the first copy keeps its own reason and the others read 'repeat'. A group
    of identical rows is expanded in chunks spread over tasks.
    """
    from paycadence.operators.rows import replicate

    cols = raw.columns
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    base = first_reason_payment()
    groups = groups.withColumn("_reason", base)
    first = groups.select(*cols, F.col("_reason").alias("reason"))
    rest = replicate(
        groups.where(F.col("_n") > 1).withColumn("_extra", F.col("_n") - 1), "_extra"
    ).select(*cols, F.coalesce(F.col("_reason"), F.lit("repeat")).alias("reason"))
    return first.unionByName(rest).withColumn("is_quarantined", F.col("reason").isNotNull())


def first_reason_payment() -> Column:
    from paycadence.functions.expr import first_match

    return first_match(
        [
            (F.col("SK_ID_CURR").isNull(), F.lit("null_customer")),
            (F.col("DAYS_INSTALMENT").isNull(), F.lit("null_due_day")),
            ((F.col("AMT_INSTALMENT") < 0) | (F.col("AMT_PAYMENT") < 0), F.lit("negative_amount")),
        ]
    )


def quarantine_registry(raw_registry: DataFrame) -> DataFrame:
    """Every raw registry row with the first reason it cannot reach the join, or null."""
    from paycadence.functions.expr import first_match
    from paycadence.operators.cleaning import age_years
    from paycadence.operators.rows import replicate

    cols = raw_registry.columns
    groups = raw_registry.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    versions = groups.groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias("_versions"))
    g = groups.join(versions, "SK_ID_CURR", "left")
    age = age_years()
    reason_row = first_match(
        [
            (F.col("SK_ID_CURR").isNull(), F.lit("null_key")),
            (F.col("_versions") > 1, F.lit("conflicting_key")),
        ]
    )
    reason_later = first_match(
        [
            ((age < 18) | (age > 100), F.lit("age_out_of_range")),
            (
                (F.col("AMT_CREDIT") < 0) | (F.col("AMT_ANNUITY") < 0) | (F.col("AMT_INCOME_TOTAL") < 0)
                | (F.col("AMT_GOODS_PRICE") < 0),
                F.lit("negative_amount"),
            ),
        ]
    )
    g = g.withColumn("_r0", reason_row).withColumn("_r2", reason_later)
    first = g.select(F.col("SK_ID_CURR").alias("customer_id"), F.coalesce("_r0", "_r2").alias("reason"))
    rest = replicate(g.where(F.col("_n") > 1).withColumn("_extra", F.col("_n") - 1), "_extra").select(
        F.col("SK_ID_CURR").alias("customer_id"), F.coalesce(F.col("_r0"), F.lit("repeat")).alias("reason")
    )
    return first.unionByName(rest).withColumn("is_quarantined", F.col("reason").isNotNull())


# --- feeds -------------------------------------------------------------------

def validate_invoice_feed(invoices: DataFrame, registry: DataFrame, payments: DataFrame, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    from paycadence.operators.reminders import latest_invoice_versions

    rows = run_checks(
        invoices,
        [
            ("null", "customer_id", count_if(F.col("customer_id").isNull())),
            ("null", "due_date", count_if(F.col("due_date").isNull())),
            ("null", "amount", count_if(F.col("amount").isNull())),
            ("non_positive_amount", "amount", count_if(F.col("amount") <= 0)),
        ],
    )
    distinct_rows = invoices.distinct()
    repeat = invoices.agg(F.count(F.lit(1)).alias("a")).crossJoin(distinct_rows.agg(F.count(F.lit(1)).alias("b"))).select(
        F.lit("repeat").alias("check"), F.lit("*").alias("column"), (F.col("a") - F.col("b")).alias("violations")
    )
    revised = (
        distinct_rows.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n")).agg(count_if(F.col("n") > 1).alias("violations"))
        .select(F.lit("revised").alias("check"), F.lit("invoice_id").alias("column"), F.coalesce("violations", F.lit(0).cast("bigint")).alias("violations"))
    )
    latest = latest_invoice_versions(invoices)
    known = (
        registry.select(F.col("SK_ID_CURR").alias("customer_id"))
        .unionByName(payments.select(F.col("SK_ID_CURR").alias("customer_id")))
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(1))
    )
    lat = latest.join(known, "customer_id", "left")
    latest_rows = run_checks(
        lat,
        [
            ("overdue", "due_date", count_if(F.col("due_date") < F.lit(as_of))),
            ("unknown_customer", "customer_id", count_if(F.col("customer_id").isNotNull() & F.col("_known").isNull())),
        ],
    )
    return rows.unionByName(repeat).unionByName(revised).unionByName(latest_rows)


def validate_posting_feed(postings: DataFrame) -> DataFrame:
    from paycadence.operators.postings import dedupe_postings

    redelivered = postings.agg(
        (F.count(F.lit(1)) - F.count_distinct("posting_id")).alias("violations")
    ).select(F.lit("redelivered").alias("check"), F.lit("posting_id").alias("column"), "violations")
    once = dedupe_postings(postings)
    lag = F.unix_micros("received_at") - F.unix_micros("paid_at")
    m = clean_text("method")
    checks = [
        ("null", "invoice_id", count_if(F.col("invoice_id").isNull())),
        ("null", "customer_id", count_if(F.col("customer_id").isNull())),
        ("late_arrival", "received_at", count_if(lag > F.lit(48 * 3600 * 1_000_000))),
        ("received_before_paid", "received_at", count_if(F.col("received_at") < F.col("paid_at"))),
        ("non_positive_amount", "amount", count_if(F.col("amount") <= 0)),
        ("unnormalized_method", "method", count_if(m != F.col("method"))),
        ("unknown_method", "method", count_if(~m.isin(list(P.PAYMENT_METHODS)))),
    ]
    return redelivered.unionByName(run_checks(once, checks))


def lineage_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Rows per (layer, source, processing stamp) of stamped tables."""
    out = None
    for name, df in layers.items():
        part = df.groupBy("source", "processed_at").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("layer"), "source", "processed_at", "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
