"""Every branch and threshold of the rules, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paycadence.functions.expr import format_money, parse_boolean, round2
from paycadence.operators import behavior as B
from paycadence.operators import cleaning as C
from paycadence.operators import decisions as D
from paycadence.operators import indicators as G
from paycadence.operators import reminders as R
from paycadence.operators.frames import append_aligned, conform_columns, normalize_percent
from paycadence.sources.tables import INVOICES_SCHEMA, PAYMENTS_SCHEMA, REGISTRY_SCHEMA


def payments(spark, rows):
    """Raw payment rows: (customer, contract, due_day, paid_day, due_amount, paid_amount)."""
    full = [(c, k, 1.0, 1, due, paid, a_due, a_paid) for c, k, due, paid, a_due, a_paid in rows]
    return spark.createDataFrame(full, PAYMENTS_SCHEMA)


def test_timing_and_amount_status(spark):
    raw = payments(
        spark,
        [
            (1, 10, -100.0, None, 100.0, None),
            (1, 10, -100.0, None, 100.0, 100.0),
            (1, 10, None, -90.0, 100.0, 100.0),
            (1, 10, -100.0, -105.0, 100.0, 99.99),
            (1, 10, -100.0, -100.0, None, None),
            (1, 10, -100.0, -90.0, 100.0, 120.0),
        ],
    )
    got = [(r.timing_status, r.amount_status, r.days_late, r.days_early, r.is_late) for r in C.clean_payments(raw).collect()]
    assert got == [
        ("no_payment", "paid_missing", 0.0, 0.0, 0),
        ("paid_day_unknown", "full", 0.0, 0.0, 0),
        ("due_day_unknown", "full", 0.0, 0.0, 0),
        ("early", "partial", 0.0, 5.0, 0),
        ("on_time", "paid_missing", 0.0, 0.0, 0),
        ("late", "overpaid", 10.0, 0.0, 1),
    ]
    b = B.customer_behavior(C.clean_payments_full(raw)).first()
    assert b.n_rows == 6 and b.n_valid == 5 and b.n_late == 1


def test_nulls_fill_but_delay_stays_unknown(spark):
    raw = payments(spark, [(None, None, None, None, None, None)])
    r = C.clean_payments(raw).first()
    assert (r.customer_id, r.contract_id, r.due_day, r.amount_gap, r.n_critical_nulls) == (-1, -1, 0.0, 0.0, 6)
    assert r.days_vs_due is None and r.days_late == 0.0


def behavior_of(spark, rows):
    df = spark.createDataFrame(
        rows, "n_valid bigint, n_late bigint, n_early bigint, n_on_time bigint, late_pct double, avg_days_late double, max_days_late double"
    )
    return [(r.p, r.r) for r in df.select(B.payment_profile().alias("p"), B.risk_level().alias("r")).collect()]


def test_profile_and_risk_thresholds(spark):
    got = behavior_of(
        spark,
        [
            (0, 0, 0, 0, 0.0, 0.0, 0.0),
            (4, 0, 2, 2, 0.0, 0.0, 0.0),
            (4, 0, 1, 3, 0.0, 0.0, 0.0),
            (100, 1, 0, 0, 9.99, 1.0, 9.0),
            (100, 1, 0, 0, 10.0, 1.0, 1.0),
            (100, 1, 0, 0, 29.99, 1.0, 1.0),
            (100, 1, 0, 0, 30.0, 1.0, 1.0),
            (100, 1, 0, 0, 5.0, 1.0, 10.0),
            (100, 1, 0, 0, 5.0, 1.0, 29.0),
            (100, 1, 0, 0, 5.0, 1.0, 30.0),
            (20, 1, 0, 0, 5.0, 5.0, 5.0),
        ],
    )
    assert got == [
        ("unknown", "unknown"),
        ("early_payer", "low"),
        ("on_time_payer", "low"),
        ("low_delay", "low"),
        ("moderate_delay", "medium"),
        ("moderate_delay", "medium"),
        ("high_delay", "high"),
        ("low_delay", "medium"),
        ("low_delay", "medium"),
        ("low_delay", "high"),
        ("low_delay", "medium"),
    ]


def test_rounding_comes_before_the_rule(spark):
    rows = [(7, 1, -100.0, -99.0, 10.0, 10.0)] * 200 + [(7, 1, -100.0, -100.0, 10.0, 10.0)] * 1801
    b = B.customer_behavior(C.clean_payments_full(payments(spark, rows))).first()
    assert b.late_pct == 10.0 and b.risk_level == "medium"


def test_round2_is_half_away_from_zero_on_the_binary_value(spark):
    vals = [0.125, -0.125, 2.675, 1.005, 12.5]
    got = [r.x for r in spark.createDataFrame([(v,) for v in vals], "v double").select(round2("v").alias("x")).collect()]
    assert got == [0.13, -0.13, 2.68, 1.0, 12.5]


def registry_row(spark, **over):
    base = {f.name: None for f in REGISTRY_SCHEMA.fields}
    base.update(over)
    return spark.createDataFrame([tuple(base[f.name] for f in REGISTRY_SCHEMA.fields)], REGISTRY_SCHEMA)


def test_registry_cleaning(spark):
    a = C.clean_customers(registry_row(spark, SK_ID_CURR=1, DAYS_BIRTH=-8948, AMT_INCOME_TOTAL=0.0, AMT_CREDIT=5.0,
                                       NAME_TYPE_SUITE="Spouse, partner", NAME_CONTRACT_TYPE=" Cash loans ",
                                       CODE_GENDER="F", FLAG_OWN_CAR="Y", FLAG_OWN_REALTY="x", DAYS_EMPLOYED=365243)).first()
    assert (a.age_years, a.credit_income_ratio, a.suite, a.contract_type, a.gender) == (24, None, "spouse_partner", "not_informed", "female")
    assert (a.owns_car, a.owns_property, a.employment_years) == (1, None, None)
    b = C.clean_customers(registry_row(spark, DAYS_BIRTH=-8949, DAYS_EMPLOYED=-1000, OCCUPATION_TYPE="Waiters/barmen staff")).first()
    assert (b.age_years, b.employment_years, b.occupation, b.n_critical_nulls) == (25, 2.74, "waiters_barmen_staff", 4)


def test_bands(spark):
    df = spark.createDataFrame([(25, 30000.0), (24, 30000.01), (None, None), (60, 240001.0)], "age_years int, income double")
    got = [(r.a, r.i) for r in df.select(G.age_band().alias("a"), G.income_band().alias("i")).collect()]
    assert got == [("25_34", "to_30k"), ("under_25", "30k_60k"), ("age_unknown", "income_unknown"), ("60_plus", "over_240k")]


def test_instalment_estimate_is_clamped(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (2, 2, 50000.0), (3, 4, 1000.0)], "customer_id bigint, n_valid bigint, total_due double")
    got = [r.estimated_amount for r in B.estimate_instalment(df).orderBy("customer_id").collect()]
    assert got == [50.0, 20000.0, 250.0]


def test_send_window_and_precedence(spark):
    base = dict(registry_status="registered", contact_channel="email", risk_level="low")
    rows = [dict(base, days_to_due=d) for d in (0, 1, 7, 8, None)]
    rows.append(dict(registry_status="registered", contact_channel="unidentified", risk_level="unknown", days_to_due=3))
    df = spark.createDataFrame(rows, "registry_status string, contact_channel string, risk_level string, days_to_due int")
    got = [r.s for r in df.select(R.eligibility_status().alias("s")).collect()]
    assert got == ["outside_window", "eligible", "eligible", "outside_window", "outside_window", "no_channel"]
    blocked = df.where(F.col("risk_level") == "unknown").select(
        F.lit(True).alias("is_registered"), "risk_level", F.lit(False).alias("is_eligible")
    ).select(D.block_reason().alias("b")).first()
    assert blocked.b == "unknown_risk"


def test_history_profile_boundaries(spark):
    df = spark.createDataFrame(
        [(None, None, None, 5.0, 0.0), (None, None, None, 5.01, 0.0), (None, None, None, 0.0, 14.0),
         (None, None, None, 0.0, 15.0), (None, None, None, None, None), (12.0, 0, 0.0, 0.0, 0.0), (0.0, 1, 0.0, 0.0, 0.0)],
        "late_pct double, n_unpaid bigint, open_amount double, avg_days_late double, max_days_late double",
    )
    got = [r.h for r in df.select(D.history_profile().alias("h")).collect()]
    assert got == ["good", "recurrent_late", "good", "recurrent_late", "good", "irregular", "delinquent"]


def test_percent_scale_uses_the_column_maximum(spark):
    df = spark.createDataFrame([(1, 0.33, 0.33, None), (2, 1.5, 1.51, None)], "k int, a double, b double, c double")
    got = [tuple(r) for r in normalize_percent(df, ["a", "b", "c"]).orderBy("k").collect()]
    assert got == [(1, 33.0, 0.33, None), (2, 150.0, 1.51, None)]


def test_boolean_parsing(spark):
    nums = spark.createDataFrame([(1.0,), (2.0,), (None,)], "v double")
    assert [r.b for r in nums.select(parse_boolean("v", "double").alias("b")).collect()] == [True, False, False]
    text = spark.createDataFrame([(" SIM ",), ("1.0",), (None,), ("\tyes",)], "v string")
    assert [r.b for r in text.select(parse_boolean("v", "string").alias("b")).collect()] == [True, False, False, True]


def test_money_text(spark):
    df = spark.createDataFrame([(1234567.5,), (None,)], "v double")
    assert [r.m for r in df.select(format_money("v").alias("m")).collect()] == ["R$ 1.234.567,50", "not informed"]


def test_conform_takes_first_existing_alias(spark):
    df = spark.createDataFrame([(1, None, 5)], "k int, a int, b int")
    out = conform_columns(df, {"x": ["missing", "a", "b"], "y": ["nope"]}, {"y": "double"}).first()
    assert out.x is None and out.y is None


def test_append_aligned_fills_and_drops(spark):
    df = spark.createDataFrame([(1, "a")], "k int, s string")
    rows = spark.createDataFrame([(2, 9.5)], "k int, extra double")
    got = [tuple(r) for r in append_aligned(df, rows).orderBy("k").collect()]
    assert got == [(1, "a"), (2, None)]


def reminder(spark, **over):
    """The reminder candidate of one customer, from raw rows made up for the test.

    Of five instalments, all paid in full, one came 12 days late: a late rate of 20 %, so medium risk. The registry
    knows a mobile phone. The invoice falls due three days after the reference day.
    """
    raw = payments(spark, [(5, 50, due, due + late, 200.0, 200.0) for due, late in ((-150.0, 0), (-120.0, 0), (-90.0, 12), (-60.0, 0), (-30.0, 0))])
    registry = spark.createDataFrame([{"SK_ID_CURR": 5, "FLAG_MOBIL": 1}], REGISTRY_SCHEMA)
    invoices = spark.createDataFrame([("INV-5", 5, dt.date(2026, 3, 5), 80.0, dt.datetime(2026, 2, 20))], INVOICES_SCHEMA)
    behavior = B.behavior_by(C.clean_payments_full(raw), ["customer_id"])
    df = R.reminder_base_full(G.customer_indicators_full(behavior, C.clean_customers(registry)), invoices)
    return df.withColumns({name: F.lit(value).cast(df.schema[name].dataType) for name, value in over.items()}) if over else df


def test_worked_case_ready_to_send(spark):
    r = D.recommend(D.decide(reminder(spark), "full"), escalate=True).first()
    assert (r.history_profile, r.severity, r.is_blocked, r.base_priority) == ("recurrent_late", "high", False, "medium_high")
    assert (r.block_reason, r.final_priority, r.final_action, r.automation_status) == (
        "not_applicable", "medium_high", "preventive_reminder", "ready"
    )
    assert r.final_channel == "mobile" and r.needs_review is False and "mobile" in r.message


def test_worked_case_unregistered(spark):
    r = D.recommend(D.decide(reminder(spark, is_registered=0, contact_channel="unavailable", is_eligible=0), "full")).first()
    assert (r.block_reason, r.final_priority, r.final_action, r.automation_status, r.needs_review) == (
        "unregistered", "blocked", "registry_review", "blocked", True
    )
    assert r.final_channel == "none"


def test_worked_case_unknown_risk(spark):
    r = D.recommend(D.decide(reminder(spark, risk_level="unknown", is_eligible=0), "full")).first()
    assert (r.block_reason, r.final_priority, r.final_action, r.automation_status) == (
        "unknown_risk", "blocked", "risk_rule_review", "blocked"
    )


@pytest.mark.parametrize("late_pct,expected", [(39.99, "low"), (40.0, "medium_high")])
def test_late_rate_escalation(spark, late_pct, expected):
    row = reminder(spark, late_pct=late_pct, days_to_due=7, risk_level="low", is_prioritized=0, avg_days_late=0.0, max_days_late=0.0)
    r = D.recommend(D.decide(row, "full"), escalate=True).first()
    assert r.base_priority == "low" and r.final_priority == expected


def test_minimal_history_ignores_rates(spark):
    r = D.recommend(D.decide(reminder(spark, days_to_due=6, avg_days_late=1.0, max_days_late=2.0), "minimal")).first()
    assert r.history_profile == "good" and r.late_pct is None and "not informed" in r.justification


def test_invoice_choice_prefers_eligible_then_earliest(spark):
    a = reminder(spark, invoice_id="B", is_eligible=1, due_date=dt.date(2026, 3, 8))
    b = reminder(spark, invoice_id="A", is_eligible=0, due_date=dt.date(2026, 2, 1))
    c = reminder(spark, invoice_id="C", is_eligible=1, due_date=None)
    d = reminder(spark, invoice_id="0", is_eligible=1, due_date=dt.date(2026, 3, 8))
    got = D.choose_invoice(a.unionByName(b).unionByName(c).unionByName(d)).first()
    assert got.invoice_id == "0"
