"""Checks find planted faults; approximate reports stay within their bounds; plans keep their shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paycadence.operators import quality as Q
from paycadence.operators import reports as M
from paycadence.plans import queries as QQ
from paycadence.plans.layers import Layers


def report(df):
    return {(r.check, r.column): r.violations for r in df.collect()}


def test_behavior_checks_find_planted_faults(spark, sf001):
    L = Layers(spark, sf001)
    clean = report(Q.validate_behavior(L.behavior, L.customers_full))
    assert all(v == 0 for (c, _), v in clean.items() if c not in ("registered", "unregistered"))
    one = L.behavior.limit(1)
    broken = L.behavior.unionByName(one).unionByName(
        one.withColumn("customer_id", F.lit(-999).cast("bigint")).withColumn("risk_level", F.lit("HIGH"))
        .withColumn("n_late", F.lit(-1).cast("bigint")).withColumn("late_pct", F.lit(101.0))
        .withColumn("n_valid", F.col("n_rows") + 1)
    )
    bad = report(Q.validate_behavior(broken, L.customers_full))
    assert bad[("duplicate_key", "customer_id")] == 1
    assert bad[("out_of_domain", "risk_level")] == 1
    assert bad[("negative", "n_late")] == 1
    assert bad[("late_pct_range", "late_pct")] == 1
    assert bad[("valid_over_total", "n_valid")] == 1


def test_payment_checks_find_flag_mismatch(spark, sf001):
    L = Layers(spark, sf001)
    assert report(Q.validate_payments(L.payments_full))[("flag_mismatch", "is_late")] == 0
    tampered = L.payments_full.withColumn("is_late", F.lit(0)).withColumn("timing_status", F.upper("timing_status"))
    bad = report(Q.validate_payments(tampered))
    n_late = L.payments_full.where(F.col("days_vs_due") > 0).count()
    assert bad[("flag_mismatch", "is_late")] == n_late > 0
    assert bad[("not_lower_case", "timing_status")] == L.payments_full.count()
    raw_nulls = L.raw_payments.where(F.col("AMT_PAYMENT").isNull()).count()
    assert bad[("raw_null", "AMT_PAYMENT")] == raw_nulls


def test_indicator_rules_find_planted_faults(spark, sf001):
    L = Layers(spark, sf001)
    ok = report(Q.validate_indicators(L.indicators_full, L.behavior))
    assert all(v == 0 for v in ok.values())
    bad_rows = L.indicators_full.withColumn(
        "is_prioritized", F.when(F.col("risk_level") == "high", 0).otherwise(F.col("is_prioritized"))
    )
    bad = report(Q.validate_indicators(bad_rows.limit(5), L.behavior))
    assert bad[("row_difference", "*")] == L.behavior.count() - 5


def test_decision_and_recommendation_checks_are_clean(spark, sf001):
    L = Layers(spark, sf001)
    assert all(v == 0 for v in report(Q.validate_decision_input(L.decisions)).values())
    assert all(v == 0 for v in report(Q.validate_recommendations(L.recommendations_full, L.decisions)).values())
    broken = L.recommendations_full.withColumn(
        "final_channel", F.when(F.col("automation_status") == "blocked", F.lit("email")).otherwise(F.col("final_channel"))
    )
    n_blocked = L.recommendations_full.where(F.col("automation_status") == "blocked").count()
    assert report(Q.validate_recommendations(broken, L.decisions))[("rule", "blocked_no_channel")] == n_blocked > 0


def test_quarantine_keeps_every_row_and_counts_repeats(spark, odd):
    L = Layers(spark, odd)
    q = Q.quarantine_payments(L.raw_payments)
    assert q.count() == L.raw_payments.count()
    repeats = L.raw_payments.count() - L.raw_payments.distinct().count()
    clean_repeats = q.where(F.col("reason") == "repeat").count()
    assert 0 < clean_repeats <= repeats
    reg = Q.quarantine_registry(L.raw_registry)
    assert reg.count() == L.raw_registry.count()
    accepted = reg.where(~F.col("is_quarantined"))
    assert accepted.count() == accepted.select("customer_id").distinct().count()


def test_approx_quantiles_are_actual_values_within_rank_bound(spark, sf001):
    L = Layers(spark, sf001)
    d = L.raw_payments.select((F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("d")).where(F.col("d").isNotNull())
    values = sorted(r.d for r in d.collect())
    n = len(values)
    for r in QQ.approx_delay_quantiles(spark, sf001).collect():
        target = math.ceil(r.q * n)
        lo = values.index(r.value) + 1
        hi = n - values[::-1].index(r.value)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert r.n_delay == n


def test_approx_distinct_payers_within_five_percent(spark, sf001):
    L = Layers(spark, sf001)
    rows = L.raw_payments.where(F.col("SK_ID_CURR").isNotNull() & F.col("DAYS_INSTALMENT").isNotNull())
    exact = {
        r.period: r.n
        for r in rows.groupBy(F.floor(F.col("DAYS_INSTALMENT") / 30).cast("bigint").alias("period"))
        .agg(F.count_distinct("SK_ID_CURR").alias("n")).collect()
    }
    exact[None] = rows.select("SK_ID_CURR").distinct().count()
    got = {r.period: r.est_customers for r in QQ.approx_distinct_payers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (5 if v < 100 else 0.05 * v)


def test_heavy_customers_include_the_hot_key(spark, sf001):
    got = {r.customer_id: r.est_share_pct for r in QQ.approx_heavy_customers(spark, sf001).collect()}
    assert 470001 in got and got[470001] > 5
    assert all(v >= 0.9 for v in got.values())


def test_review_sample_is_stable_per_customer(spark, sf001):
    L = Layers(spark, sf001)
    whole = {r.customer_id for r in M.review_sample_by_risk(L.behavior_full).collect()}
    half = L.behavior_full.where(F.col("customer_id") % 2 == 0)
    part = {r.customer_id for r in M.review_sample_by_risk(half).collect()}
    assert part == {c for c in whole if c % 2 == 0}
    high = {r.customer_id for r in L.behavior_full.where(F.col("risk_level").isin("high", "unknown")).collect()}
    assert high <= whole


def test_top_late_customers_are_ordered(spark, sf001):
    rows = QQ.top_late_customers(spark, sf001, k=5, metric="late_pct", high_only=True).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.risk_level == "high" for r in rows)
    keys = [(-r.late_pct, r.customer_id) for r in rows]
    assert keys == sorted(keys)


def test_default_model_beats_chance_on_holdout(spark):
    from conftest import data_root
    from paycadence.operators.models import default_risk_model

    L = Layers(spark, f"{data_root()}/sf0.1")
    scored, trained = default_risk_model(L.indicators_full, L.customers_full)
    assert trained.holdout_auc is not None and trained.holdout_auc >= 0.6
    s = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= s[0] <= s[1] <= 1.0


def test_late_payment_model_beats_chance_on_holdout(spark):
    from conftest import data_root
    from paycadence.operators.models import late_payment_model

    L = Layers(spark, f"{data_root()}/sf0.1")
    scored, trained, rule_auc = late_payment_model(L.payments_full, L.customers_full)
    assert trained.holdout_auc is not None and trained.holdout_auc >= 0.65


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_run_without_python_and_shuffle_payments_once(spark, sf001):
    L = Layers(spark, sf001)
    for df in (L.behavior, L.indicators, L.recommendations):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(L.behavior)
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert "partial_" in plan or "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(QQ.describe_delay(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "DAYS_INSTALMENT" in scan and "AMT_PAYMENT" not in scan


def test_lookup_pushes_the_customer_filter_to_the_scan(spark, sf001):
    plan = _plan(QQ.lookup_customer(spark, sf001, 470001))
    assert "PushedFilters: [IsNotNull(SK_ID_CURR), EqualTo(SK_ID_CURR,470001)]" in plan or "EqualTo(SK_ID_CURR,470001)" in plan


def test_value_counts_ranks_within_each_column(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", None), (None, None)], "c1 string, c2 string")
    got = {(r.column, r.value): (r.n, r.rank) for r in M.value_counts(df, ["c1", "c2"], top=2).collect()}
    assert got == {("c1", "a"): (2, 1), ("c1", "b"): (1, 2), ("c2", None): (3, 1), ("c2", "x"): (1, 2)}


def test_join_coverage_counts_matches(spark):
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k bigint")
    right = spark.createDataFrame([(1,), (1,), (3,)], "k bigint")
    r = Q.join_coverage(left, right, "k").first()
    assert (r.n_total, r.n_matched, r.n_unmatched, r.matched_pct) == (4, 2, 2, 50.0)


def _interp(values, q):
    pos = (len(values) - 1) * q
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] if lo == hi else (hi - pos) * values[lo] + (pos - lo) * values[hi]


def test_exact_percentiles_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    # Built rows: one group holds most rows and one value repeats heavily; one group has a single row.
    data = [("hot", float(rnd.randint(-50, 400))) for _ in range(3000)] + [("hot", 7.0)] * 2000
    data += [("small", float(v)) for v in (5, 1, 9, 3)] + [("one", 42.0), ("hot", None)]
    df = spark.createDataFrame(data, "g string, v double")
    qs = (0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0)
    got = {(r.g, r.q): r.value for r in M.exact_percentiles(df, ["g"], "v", qs, buckets=8).collect()}
    for g in ("hot", "small", "one"):
        vals = sorted(v for k, v in data if k == g and v is not None)
        for q in qs:
            assert math.isclose(got[(g, q)], _interp(vals, q), rel_tol=1e-12, abs_tol=1e-12), (g, q)


def test_suites_fail_on_missing_and_extra_columns(spark, sf001):
    L = Layers(spark, sf001)
    suites = [
        (L.payments_full, Q.validate_payments),
        (L.customers_full, Q.validate_customers),
        (L.behavior, lambda df: Q.validate_behavior(df, L.customers_full)),
        (L.indicators_full, lambda df: Q.validate_indicators(df, L.behavior)),
    ]
    for df, suite in suites:
        assert suite(df.withColumn("processed_at", F.current_timestamp())).columns == ["check", "column", "violations"]
        for drifted in (df.withColumn("more", F.lit(1)), df.drop("customer_id")):
            with pytest.raises(Q.SchemaCheckError):
                suite(drifted)


def test_ready_queue_by_hand(spark):
    rows = [(1, "ready", "low", 1), (2, "ready", "high", 5), (3, "ready", "high", None), (4, "blocked", "blocked", 0), (5, "ready", "high", 5), (6, "ready", "medium", 2)]
    df = spark.createDataFrame(rows, "customer_id bigint, automation_status string, final_priority string, days_to_due int").withColumns(
        {c: F.lit("x") for c in ("invoice_id", "risk_level", "final_channel", "final_action", "message")}
    )
    assert [(r.position, r.customer_id) for r in M.ready_work_queue(df, 4).collect()] == [(1, 2), (2, 5), (3, 3), (4, 6)]


def test_stored_columns_are_listed(spark):
    tables = {"a": spark.createDataFrame([(1, "x"), (2, None)], "id bigint, Name string"), "b": spark.createDataFrame([], "at date")}
    assert sorted(map(tuple, Q.validate_bronze(tables).collect())) == [("a", 1, "id", "bigint", 2), ("a", 2, "Name", "string", 2), ("b", 1, "at", "date", 0)]


def test_column_names_that_break_the_rule_raise(spark):
    Q.check_names(spark.createDataFrame([], "good_name1 int"))
    with pytest.raises(Q.SchemaCheckError, match="Bad name"):
        Q.check_names(spark.createDataFrame([], "good int, `Bad name` int"))


def test_lineage_counts_by_hand(spark):
    stamped = lambda rows: spark.createDataFrame(rows, "source string, processed_at string")
    got = Q.lineage_counts({"a": stamped([("x", "1"), ("x", "1"), ("y", "1")]), "b": stamped([("x", "2")])})
    assert sorted(map(tuple, got.collect())) == [("a", "x", "1", 2), ("a", "y", "1", 1), ("b", "x", "2", 1)]


def test_indicator_validation_reports_processing_times(spark, sf001, scratch):
    from paycadence.plans import queries

    assert queries.validate_indicators(spark, sf001, scratch).where("check != 'row_difference' and violations > 0").count() == 0
    times = spark.read.parquet(f"{scratch}/processing_times").first()
    assert times.n_stamps == 1 and times.first_processed_at == times.last_processed_at is not None
