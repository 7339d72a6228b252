"""Named jobs over a folder of raw tables.

Every function takes a SparkSession and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Layer jobs publish
their layer (and the layers below it) under the shared work folder before
returning it; report jobs compose the layers lazily and leave the plan to
Catalyst.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import utc_date
from paycadence.operators import approx as A
from paycadence.operators import behavior as B
from paycadence.operators import cleaning as C
from paycadence.operators import decisions as D
from paycadence.operators import followup as FU
from paycadence.operators import history as H
from paycadence.operators import indicators as G
from paycadence.operators import postings as PO
from paycadence.operators import quality as Q
from paycadence.operators import receivables as RC
from paycadence.operators import reminders as R
from paycadence.operators import reports as M
from paycadence.plans import pipeline
from paycadence.plans.layers import Layers
from paycadence.sources.sinks import write_table
from paycadence.sources.tables import read_table, table_path


# --- published layers ----------------------------------------------------------

def clean_payments(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.publish_layer(spark, base_dir, "clean_payments", work_dir).select(*C.PAYMENT_COLUMNS)


def clean_customers(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.publish_layer(spark, base_dir, "clean_customers", work_dir).select(*C.CUSTOMER_COLUMNS)


def customer_behavior(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.publish_layer(spark, base_dir, "customer_behavior", work_dir).select(*B.BEHAVIOR_COLUMNS)


def customer_indicators(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.publish_layer(spark, base_dir, "customer_indicators", work_dir).select(*G.INDICATOR_COLUMNS)


def reminder_base(spark: SparkSession, base_dir: str, work_dir: str | None = None, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    return pipeline.publish_layer(spark, base_dir, "reminder_base", work_dir, as_of).select(*R.REMINDER_COLUMNS)


def decision_input(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.publish_layer(spark, base_dir, "decision_input", work_dir).select(*D.DECISION_COLUMNS)


def recommend_contacts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.publish_layer(spark, base_dir, "recommend_contacts", work_dir).select(*D.RECOMMEND_COLUMNS)


def refresh_all_layers(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.refresh_all_layers(spark, base_dir, work_dir)


def ingest_bronze(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return pipeline.ingest_bronze(spark, base_dir, work_dir)


# --- lazily composed layers ----------------------------------------------------

def decision_input_full_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).decisions_full_history.select(*D.DECISION_FULL_COLUMNS)


def recommend_contacts_full_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers(spark, base_dir).recommendations_full_history.select(*D.RECOMMEND_FULL_COLUMNS)


def contract_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.contract_behavior(Layers(spark, base_dir).payments_full)


def explain_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.explain_risk(Layers(spark, base_dir).behavior_full)


def estimate_instalment(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.estimate_instalment(Layers(spark, base_dir).behavior_full)


def assign_contact_slot(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    return G.assign_contact_slot(Layers(spark, base_dir).indicators_full, as_of)


def latest_invoice_versions(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current invoices, upserted from the change feed read in batches."""
    return _upsert_current_invoices(spark, base_dir, work_dir)


def invoices_without_history(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return M.invoices_without_history(L.current_invoices, L.behavior_full, L.raw_registry)


# --- raw payment reports -------------------------------------------------------

def describe_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.describe_delay(Layers(spark, base_dir).raw_payments)


def delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.delay_histogram(Layers(spark, base_dir).raw_payments)


def preview_payments(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return M.preview_payments(Layers(spark, base_dir).raw_payments, n)


def dedupe_payments(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The deduplicated payments table, written to work_dir."""
    return _written(H.dedupe_payments(Layers(spark, base_dir).raw_payments), "deduplicated-payments", work_dir)


def instalment_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.instalment_settlement(Layers(spark, base_dir).raw_payments)


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_delay_quantiles(Layers(spark, base_dir).raw_payments)


def approx_distinct_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_distinct_payers(Layers(spark, base_dir).raw_payments)


def approx_heavy_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_heavy_customers(Layers(spark, base_dir).raw_payments)


# --- payment history -----------------------------------------------------------

def late_rate_by_due_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.late_rate_by_due_period(Layers(spark, base_dir).payments_full)


def rolling_late_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.rolling_late_rate(Layers(spark, base_dir).payments_full)


def risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.risk_trend(Layers(spark, base_dir).payments_full)


def risk_backtest(spark: SparkSession, base_dir: str, cutoff: float = -365.0) -> DataFrame:
    return H.risk_backtest(Layers(spark, base_dir).payments_full, cutoff)


def delay_percentiles_by_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return M.delay_percentiles_by_risk(L.payments_full, L.behavior_full)


def payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.payment_summary(Layers(spark, base_dir).payments_full)


def financial_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.financial_summary(Layers(spark, base_dir).behavior)


def review_sample_by_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.review_sample_by_risk(Layers(spark, base_dir).behavior_full)


def unregistered_payers(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return M.unregistered_payers(L.behavior_full, L.raw_registry)


# --- indicator reports ---------------------------------------------------------

def exposure_by_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.exposure_by_risk(Layers(spark, base_dir).indicators_full)


def portfolio_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.portfolio_kpis(Layers(spark, base_dir).indicators_full)


def segment_breakdown(spark: SparkSession, base_dir: str, filters: dict | None = None) -> DataFrame:
    return M.segment_breakdown(Layers(spark, base_dir).indicators_full, filters)


def top_late_customers(
    spark: SparkSession, base_dir: str, k: int = 20, metric: str = "max_days_late", high_only: bool = False
) -> DataFrame:
    return M.top_late_customers(Layers(spark, base_dir).indicators_full, k, metric, high_only)


def late_rate_by_registry_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.late_rate_by_registry_segment(Layers(spark, base_dir).indicators_full)


def default_rate_by_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.default_rate_by_risk(Layers(spark, base_dir).indicators_full)


def income_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles from incomes counted once, so the registry is read once."""
    return M.income_percentiles(_written(M.income_counts(Layers(spark, base_dir).customers_full), "income-counts", None))


def approx_income_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_income_percentiles(Layers(spark, base_dir).customers_full)


# --- reminder and decision reports ----------------------------------------------

def reminder_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.reminder_summary(Layers(spark, base_dir).reminders_full)


def eligibility_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.eligibility_by_segment(Layers(spark, base_dir).reminders_full)


def overdue_exposure(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    L = Layers(spark, base_dir, as_of)
    return M.overdue_exposure(L.current_invoices, L.indicators_full, as_of)


def ready_work_queue(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return M.ready_work_queue(Layers(spark, base_dir).recommendations_full, n)


def blocked_work_queue(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return M.blocked_work_queue(Layers(spark, base_dir).recommendations_full, n)


def lookup_customer(spark: SparkSession, base_dir: str, customer_id: int = 470001) -> DataFrame:
    L = Layers(spark, base_dir)
    return M.lookup_customer(L.recommendations_full, L.indicators_full, customer_id)


def channel_daily_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.channel_daily_plan(Layers(spark, base_dir).recommendations_full)


def customer_profile_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return M.customer_profile_wide(L.raw_registry, L.behavior_full, L.indicators_full, L.current_invoices, L.recommendations_full)


def label_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels counted from layers that are each written once and built on the one before."""
    L = Layers(spark, base_dir)
    L.behavior_full = _written(L.behavior_full, "labelled-behavior", None)
    L.indicators_full = _written(L.indicators_full, "labelled-indicators", None)
    L.reminders_full = _written(L.reminders_full, "labelled-reminders", None)
    return M.label_value_counts(
        {
            "clean_payments": (L.payments_full, ["timing_status", "amount_status"]),
            "customer_behavior": (L.behavior_full, ["risk_level", "payment_profile"]),
            "customer_indicators": (L.indicators_full, ["registry_status", "contact_priority", "contact_action"]),
            "reminder_base": (L.reminders_full, ["eligibility_status"]),
            "recommend_contacts": (L.recommendations_full, ["final_priority", "automation_status", "final_action"]),
        }
    )


def campaign_simulation(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return M.campaign_simulation(L.recommendations_full, L.indicators_full)


def shareable_indicators(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return M.shareable_indicators(Layers(spark, base_dir).indicators_full, k)


def recommendation_changes(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, as_of: date = P.DEFAULT_AS_OF, previous_as_of: date | None = None
) -> DataFrame:
    """Recommendations of as_of against those of previous_as_of (the day before), which sees only invoice versions of its time.

    Both runs read the same indicators, written once under work_dir.
    """
    previous_as_of = previous_as_of or as_of - timedelta(days=1)
    new, old = Layers(spark, base_dir, as_of), Layers(spark, base_dir, previous_as_of)
    new.indicators_full = old.indicators_full = _written(new.indicators_full, "recommendation-changes", work_dir)
    old.raw_invoices = new.raw_invoices.where(utc_date("updated_at") <= F.lit(previous_as_of))
    return M.recommendation_changes(old.recommendations_full, new.recommendations_full)


# --- reminders sent --------------------------------------------------------------

def customer_contact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return FU.contact_history(L.sources.sent_reminders(), L.postings_once)


def channel_effectiveness(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    L = Layers(spark, base_dir)
    return FU.channel_effectiveness(L.sources.sent_reminders(), L.current_invoices, L.postings_once, as_of)


def promise_to_pay_tracking(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    L = Layers(spark, base_dir)
    return FU.promises_to_pay(L.sources.payer_notes(), L.current_invoices, L.postings_once, as_of)


def overdue_followup(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    L = Layers(spark, base_dir)
    status = PO.invoice_payment_status(L.current_invoices, L.postings_once)
    return FU.overdue_followup(status, L.indicators_full, L.sources.sent_reminders(), L.sources.payer_notes(), as_of)


def channel_messages(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    """Reminders ready to send, from candidates written once, as recommendations are made from them too."""
    L = Layers(spark, base_dir, as_of)
    L.reminders_full = _written(L.reminders_full, "message-reminders", None)
    return R.channel_messages(L.recommendations_full, L.reminders_full)


# --- receivables -----------------------------------------------------------------

def receivables_by_day(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    L = Layers(spark, base_dir)
    return RC.receivables_by_day(L.raw_invoices, L.postings_once, as_of, days)


def allocate_suspense_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    status = PO.invoice_payment_status(L.current_invoices, L.postings_once)
    return RC.allocate_payments(PO.unmatched_postings(L.postings_once, L.raw_invoices), status)


def collection_forecast(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    L = Layers(spark, base_dir)
    L.behavior_full = _written(L.behavior_full, "forecast-behavior", None)
    status = PO.invoice_payment_status(L.current_invoices, L.postings_once)
    return RC.collection_forecast(status, L.payments_full, L.behavior_full, as_of, days)


def reminder_payment_curve(spark: SparkSession, base_dir: str, as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    L = Layers(spark, base_dir)
    return RC.reminder_payment_curve(L.sources.sent_reminders(), L.current_invoices, L.postings_once, L.behavior_full, as_of)


def roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return RC.roll_rates(Layers(spark, base_dir).raw_payments)


def load_history_extract(extract: DataFrame, work_dir: str | None = None) -> DataFrame:
    """The loaded history, written to work_dir; how many repeated customer ids were collapsed goes to a table beside it."""
    from paycadence.session import run_dir

    folder = work_dir or run_dir(extract.sparkSession, "history-extract")
    loaded = _written(H.load_history_extract(extract), "history", f"{folder}/history")
    write_table(extract.agg(F.count(F.lit(1)).alias("n_rows")).crossJoin(loaded.agg(F.count(F.lit(1)).alias("n_customers"))).withColumn(
        "n_collapsed", F.col("n_rows") - F.col("n_customers")), f"{folder}/collapsed")
    return loaded


# --- quality ---------------------------------------------------------------------

def validate_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """The columns of both sources as they are stored."""
    return Q.validate_bronze({name: read_table(spark, table_path(base_dir, name)) for name in ("instalment_payments", "applicants")})


def raw_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return Q.raw_null_profile({"instalment_payments": L.raw_payments, "applicants": L.raw_registry})


def validate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_payments(Layers(spark, base_dir).payments_full)


def validate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_customers(Layers(spark, base_dir).customers_full)


def registry_value_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.registry_value_ranges(Layers(spark, base_dir).customers_full)


def validate_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return Q.validate_behavior(L.behavior, L.customers_full)


def validate_indicators(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Checks of the indicators as they are stored; their first, last and number of processing times go to a table beside them."""
    from paycadence.session import run_dir

    folder = work_dir or run_dir(spark, "validate-indicators")
    L = Layers(spark, base_dir)
    L.behavior_full = _written(L.behavior_full, "behavior", f"{folder}/behavior")
    indicators = _written(L.indicators_full.withColumn("processed_at", F.current_timestamp()), "indicators", f"{folder}/indicators")
    write_table(Q.batch_stamp(indicators), f"{folder}/processing_times")
    return Q.validate_indicators(indicators, L.behavior)


def validate_decision_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_decision_input(Layers(spark, base_dir).decisions)


def validate_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return Q.validate_recommendations(L.recommendations_full, L.decisions)


def duplicate_registry_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.duplicate_registry_keys(Layers(spark, base_dir).raw_registry)


def registry_category_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.registry_category_audit(Layers(spark, base_dir).raw_registry)


def _written(df: DataFrame, name: str, work_dir: str | None, by: str | None = None) -> DataFrame:
    """Write df, as one table for each value of the column by if given, and return what was written."""
    from paycadence.session import run_dir

    spark = df.sparkSession
    folder = work_dir or run_dir(spark, name)
    write_table(df, folder, partition_by=[by] if by else None)
    return spark.read.schema(df.schema).parquet(folder).select(df.columns)


def quarantine_payments(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accepted and quarantined payment rows, each in a folder of its own under work_dir."""
    return _written(Q.quarantine_payments(Layers(spark, base_dir).raw_payments), "quarantine-payments", work_dir, "is_quarantined")


def quarantine_registry(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accepted and quarantined registry rows, each in a folder of its own under work_dir."""
    return _written(Q.quarantine_registry(Layers(spark, base_dir).raw_registry), "quarantine-registry", work_dir, "is_quarantined")


def validate_invoice_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return Q.validate_invoice_feed(L.raw_invoices, L.raw_registry, L.raw_payments)


def validate_posting_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.validate_posting_feed(Layers(spark, base_dir).raw_postings)


def lineage_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    from paycadence.session import run_dir

    work = work_dir or run_dir(spark, "lineage")
    customers = pipeline.publish_layer(spark, base_dir, "clean_customers", work)
    payments = pipeline.publish_layer(spark, base_dir, "clean_payments", work)
    return Q.lineage_counts({"clean_customers": customers, "clean_payments": payments})


# --- postings (batch) -------------------------------------------------------------

def invoice_payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    L = Layers(spark, base_dir)
    return PO.invoice_payment_status(L.current_invoices, L.postings_once)


# --- incremental tables ------------------------------------------------------------

def _upsert_current_invoices(spark: SparkSession, base_dir: str, work_dir: str | None = None, n_batches: int = 3) -> DataFrame:
    """Current invoices maintained by upserting the change feed in batches."""
    from paycadence.plans.incremental import apply_invoice_batches, file_batches
    from paycadence.session import run_dir

    path = work_dir or run_dir(spark, "current_invoices")
    return apply_invoice_batches(spark, path, file_batches(spark, base_dir, "open_invoices", n_batches, path))


def incremental_behavior_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None, n_batches: int = 3) -> DataFrame:
    """Behavior kept current by merging payment batches; equals the full recomputation."""
    from paycadence.plans.incremental import apply_payment_batches, file_batches, history_of
    from paycadence.session import run_dir

    path = history_of(spark, work_dir or run_dir(spark, "behavior_incremental"), base_dir, "instalment_payments", n_batches)
    out = apply_payment_batches(spark, path, file_batches(spark, base_dir, "instalment_payments", n_batches, path))
    return out.select(
        "customer_id", "n_rows", "n_valid", "n_late", "late_pct", "avg_days_late", "max_days_late", "total_due",
        "total_paid", "payment_profile", "risk_level",
    )


def export_contact_batches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sending batches, exported from recommendations that are written once and also counted there."""
    from paycadence.plans.export import BATCH_COLUMNS
    from paycadence.plans.export import export_contact_batches as export
    from paycadence.session import run_dir

    rows = Layers(spark, base_dir).recommendations_full.select("automation_status", "final_channel", "due_date", *BATCH_COLUMNS)
    return export(_written(rows, "contact_rows", None), out_dir or run_dir(spark, "contact_batches"))


def append_aligned_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reminder candidates plus, for manual review, current invoices that name no customer.

    Those invoices lack every indicator column, which the aligned append
    fills with nulls; their extra feed columns are dropped.
    """
    from paycadence.operators.frames import append_aligned

    L = Layers(spark, base_dir)
    orphans = L.current_invoices.where(F.col("customer_id").isNull()).withColumn(
        "eligibility_status", F.lit("unregistered")
    ).withColumn("is_eligible", F.lit(0))
    return append_aligned(L.reminders, orphans)


def weighted_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    from paycadence.operators.scoring import weighted_risk_score as score

    L = Layers(spark, base_dir)
    return score(L.payments_full, L.current_invoices)


# --- models --------------------------------------------------------------------------

def _save_model(spark: SparkSession, trained, path: str, extra: dict | None = None) -> None:
    trained.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(f,) for f in trained.features], "feature string").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/features"
    )
    metrics = {"holdout_auc": trained.holdout_auc, **(extra or {})}
    spark.createDataFrame([(k, v) for k, v in metrics.items()], "metric string, value double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{path}/metrics")


def default_risk_model(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Scores of past default for registered payers; the model, features and hold-out AUC are saved."""
    from paycadence.operators.models import default_risk_model as fit
    from paycadence.session import run_dir

    L = Layers(spark, base_dir)
    path = work_dir or run_dir(spark, "default_risk_model")
    # Indicators and features then come from the same registry row of each customer
    L.customers_full = _written(C.latest_registry_row(L.customers_full), "chosen-registry", f"{path}/registry")
    scored, trained = fit(L.indicators_full, L.customers_full, table=f"{path}/rows")
    _save_model(spark, trained, path)
    return scored


def late_payment_model(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Probability of paying later instalments late; hold-out AUC saved next to the rule's."""
    from paycadence.operators.models import late_payment_model as fit
    from paycadence.session import run_dir

    L = Layers(spark, base_dir)
    path = work_dir or run_dir(spark, "late_payment_model")
    scored, trained, rule_auc = fit(L.payments_full, L.customers_full, table=f"{path}/rows")
    _save_model(spark, trained, path, {"rule_late_pct_auc": rule_auc})
    return scored


def reminder_response_model(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, as_of: datetime = datetime(2026, 3, 2, tzinfo=timezone.utc)
) -> DataFrame:
    """Probability that each past reminder led to payment; the model, its hold-out AUC and a plan of the next reminders are saved."""
    from paycadence.operators import models
    from paycadence.session import run_dir

    path = work_dir or run_dir(spark, "reminder_response_model")
    L = Layers(spark, base_dir, as_of.date())
    registry = C.latest_registry_row(L.customers_full)
    L.behavior_full = _written(L.behavior_full, "behavior", f"{path}/behavior")
    customers = _written(
        L.behavior_full.select("customer_id", *models.BEHAVIOR_FEATURES).join(registry.select("customer_id", *models.REGISTRY_FEATURES), "customer_id", "full"), "customers", f"{path}/customers"
    )
    once = _written(L.postings_once, "postings", f"{path}/postings")
    feeds = L.sources.sent_reminders()
    rows = models.reminder_response_rows(feeds, L.raw_invoices, L.current_invoices, once, customers, as_of)
    scored, trained = models.reminder_response_model(rows, table=f"{path}/rows")
    _save_model(spark, trained, path)
    ready = L.recommendations_full.where(F.col("automation_status") == "ready").select("customer_id", "invoice_id")
    write_table(models.plan_reminders(trained, ready, L.raw_invoices, once, feeds, customers, as_of), f"{path}/plan")
    return scored


# --- streams --------------------------------------------------------------------------

def _stream(spark: SparkSession, base_dir: str, name: str, work_dir: str | None, source):
    from paycadence.streaming.postings import StreamRun, StreamSource

    return (source or StreamSource.table(base_dir)), StreamRun.open(spark, name, work_dir)


def stream_dedupe_postings(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_dedupe_postings", work_dir, source)
    return S.dedupe_postings(spark, src, run)


def stream_invoice_paid_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_invoice_paid_totals", work_dir, source)
    return S.invoice_paid_totals(spark, src, run)


def stream_customer_last_payment(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_customer_last_payment", work_dir, source)
    return S.customer_last_payment(spark, src, run)


def stream_daily_collections(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_daily_collections", work_dir, source)
    return S.daily_collections(spark, src, run)


def stream_hourly_collections(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_hourly_collections", work_dir, source)
    return S.hourly_collections(spark, src, run)


def stream_watermark_windows(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_watermark_windows", work_dir, source)
    return S.watermark_windows(spark, src, run)


def stream_late_postings(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_late_postings", work_dir, source)
    return S.late_postings(spark, src, run)


def stream_unmatched_postings(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_unmatched_postings", work_dir, source)
    return S.unmatched_postings(spark, src, run, Layers(spark, base_dir).raw_invoices)


def stream_settled_invoices(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_settled_invoices", work_dir, source)
    return S.settled_invoices(spark, src, run, Layers(spark, base_dir).current_invoices)


def stream_double_payments(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_double_payments", work_dir, source)
    return S.double_payments(spark, src, run)


def stream_suppress_paid_reminders(spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None) -> DataFrame:
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_suppress_paid_reminders", work_dir, source)
    ready = Layers(spark, base_dir).recommendations_full.where(F.col("automation_status") == "ready").select(
        "customer_id", "invoice_id", "amount", "final_priority", "final_channel"
    )
    return S.suppress_paid_reminders(spark, src, run, ready)


def stream_unanswered_reminders(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, source=None, as_of: datetime = datetime(2026, 3, 2, tzinfo=timezone.utc), wait_hours: int = 72
) -> DataFrame:
    """source names the feed of postings; reminders and notes stream in from the folder's tables."""
    from paycadence.streaming import postings as S

    src, run = _stream(spark, base_dir, "stream_unanswered_reminders", work_dir, source)
    reminders, notes = S.StreamSource.table(base_dir, "sent_reminders"), S.StreamSource.table(base_dir, "payer_notes")
    return S.unanswered_reminders(spark, reminders, src, notes, run, as_of, wait_hours)
