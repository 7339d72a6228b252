"""Learned scores: probability of past default, and of paying late on later instalments.

Both are Spark ML pipelines (imputation, scaling, logistic regression)
trained on a hold-out-aware split by a stable customer hash, so the same
customers are always held out and the same inputs give the same scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.functions.expr import stable_hash, utc_date
from paycadence.operators.behavior import behavior_by
from paycadence.operators.followup import sent_once
from paycadence.operators.postings import cents, settled_invoices

REGISTRY_FEATURES = [
    "income", "credit", "annuity", "goods_price", "age_years", "employment_years", "credit_income_ratio",
    "annuity_income_ratio", "n_children", "n_family_members", "car_age", "region_population", "region_rating",
    "region_city_rating", "ext_score_1", "ext_score_2", "ext_score_3", "social_obs_30", "social_def_30",
    "social_obs_60", "social_def_60", "days_last_phone_change", "bureau_req_hour", "bureau_req_day",
    "bureau_req_week", "bureau_req_month", "bureau_req_quarter", "bureau_req_year", "owns_car", "owns_property",
    "has_email", "has_mobile", "has_reachable_mobile", "has_phone",
]
BEHAVIOR_FEATURES = [
    "n_rows", "n_valid", "n_late", "n_early", "n_on_time", "n_partial", "n_overpaid", "late_pct",
    "avg_days_vs_due", "avg_days_late", "max_days_late", "max_days_early",
]


@dataclass
class TrainedModel:
    model: PipelineModel
    features: list[str]
    holdout_auc: float | None


def holdout_flag(key: str = "customer_id", folds: int = 5) -> F.Column:
    """Customers whose stable hash falls in fold 0 are never trained on."""
    return F.pmod(stable_hash(key), F.lit(folds)) == 0


def _pipeline(features: list[str], label: str) -> Pipeline:
    imputed = [f"_i_{c}" for c in features]
    return Pipeline(
        stages=[
            Imputer(inputCols=features, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=0.01, elasticNetParam=0.0),
        ]
    )


def _auc(scored: DataFrame, score: str, label: str) -> float | None:
    counts = scored.groupBy(label).count().collect()
    if len(counts) < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def fit_score(
    rows: DataFrame, features: list[str], label: str, table: str | None = None, keys: tuple[str, ...] = ("customer_id",)
) -> tuple[DataFrame, TrainedModel]:
    """Train on labelled rows outside the hold-out and score every row.

    With ``table`` the feature rows are written there first, so the passes
    of imputation, scaling and the solver read that table instead of
    re-running the plan that built the rows.
    """
    data = rows.select(
        *keys, *[F.col(c).cast("double").alias(c) for c in features],
        F.col(label).cast("double").alias(label), holdout_flag().alias("in_holdout"),
    )
    if table is not None:
        data.write.mode("overwrite").parquet(table)
        data = rows.sparkSession.read.parquet(table)
    train = data.where(~F.col("in_holdout") & F.col(label).isNotNull())
    model = _pipeline(features, label).fit(train)
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    hold = scored.where(F.col("in_holdout") & F.col(label).isNotNull())
    return scored, TrainedModel(model, features, _auc(hold, "score", label))


def default_risk_rows(indicators_full: DataFrame, customers_full: DataFrame) -> DataFrame:
    """Registered payers with behavior and the registry row the indicators chose."""
    from paycadence.operators.cleaning import latest_registry_row

    reg = latest_registry_row(customers_full).select("customer_id", *[c for c in REGISTRY_FEATURES if c not in ("income", "age_years")])
    ind = indicators_full.where(F.col("is_registered") == 1).select(
        "customer_id", "past_default", "income", "age_years", *BEHAVIOR_FEATURES
    )
    return ind.join(reg, "customer_id")


def default_risk_model(
    indicators_full: DataFrame, customers_full: DataFrame, table: str | None = None
) -> tuple[DataFrame, TrainedModel]:
    rows = default_risk_rows(indicators_full, customers_full)
    scored, trained = fit_score(rows, REGISTRY_FEATURES + BEHAVIOR_FEATURES, "past_default", table)
    return scored.select("customer_id", "score", "in_holdout"), trained


def late_payment_rows(payments_full: DataFrame, customers_full: DataFrame, cutoff: float = -365.0) -> DataFrame:
    """Customers with valid rows before and after the cutoff: history features and the later-lateness label."""
    from paycadence.operators.cleaning import latest_registry_row

    known = payments_full.where(F.col("null_due_day") == 0)
    before = behavior_by(known.where(F.col("due_day") < cutoff), ["customer_id"]).where(F.col("n_valid") > 0)
    after = (
        known.where(F.col("due_day") >= cutoff)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("timing_status") != "no_payment", 1).otherwise(0)).alias("_valid_after"),
            F.max(F.when((F.col("timing_status") != "no_payment") & (F.col("is_late") == 1), 1).otherwise(0)).alias("_late_after"),
        )
        .where(F.col("_valid_after") > 0)
    )
    reg = latest_registry_row(customers_full).select("customer_id", *REGISTRY_FEATURES)
    return (
        before.select("customer_id", *BEHAVIOR_FEATURES)
        .join(after, "customer_id")
        .join(reg, "customer_id", "left")
        .withColumn("label", F.col("_late_after") == 1)
    )


def late_payment_model(payments_full: DataFrame, customers_full: DataFrame, cutoff: float = -365.0, table: str | None = None):
    rows = late_payment_rows(payments_full, customers_full, cutoff)
    scored, trained = fit_score(rows, BEHAVIOR_FEATURES + REGISTRY_FEATURES, "label", table)
    hold = scored.where(F.col("in_holdout"))
    rule_auc = _auc(hold.withColumn("_rule", F.col("late_pct")), "_rule", "label")
    out = scored.select("customer_id", F.col("score").alias("p_late"), (F.col("label") == 1).alias("label"), "in_holdout")
    return out, trained, rule_auc


# --- response to reminders ---------------------------------------------------------

CHANNELS = {"email": ["has_email"], "mobile": ["has_reachable_mobile", "has_mobile"], "phone": ["has_phone"]}
#: Full days between a reminder and the due date that have a weight of their own; others count by their number
DUE_DAYS = range(-3, 8)
CUSTOMER_FEATURES = [*BEHAVIOR_FEATURES, "income", "credit", "annuity", "age_years", "ext_score_1", "ext_score_2", "ext_score_3"]
RESPONSE_FEATURES = [
    *(f"by_{c}" for c in CHANNELS), "days_to_due", *(f"due_in_{d}".replace("-", "minus_") for d in DUE_DAYS), "owed", "paid_share", "n_reminded", *CUSTOMER_FEATURES,
]
RESPONSE_DAYS = 7


def response_features(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """rows (customer_id, channel, days_to_due, owed, paid_share, n_reminded) with all features of the response model."""
    own = {f"by_{c}": F.coalesce(F.col("channel") == c, F.lit(False)).cast("double") for c in CHANNELS}
    own |= {f"due_in_{d}".replace("-", "minus_"): F.coalesce(F.col("days_to_due") == d, F.lit(False)).cast("double") for d in DUE_DAYS}
    return rows.withColumns(own).join(customers.select("customer_id", *CUSTOMER_FEATURES), "customer_id", "left")


def known_at(moments: DataFrame, invoices: DataFrame, once: DataFrame, reminders: DataFrame) -> DataFrame:
    """moments (id, invoice_id, at) with due_date, owed, paid_share and n_reminded of the invoice as they were known then."""
    none = F.lit(None)
    version = F.struct("updated_at", "due_date", "amount")
    events = (
        invoices.select("invoice_id", F.col("updated_at").alias("_when"), version.alias("_version"), none.cast("bigint").alias("_paid"), F.lit(0).alias("_sent"))
        .unionByName(once.select("invoice_id", F.col("received_at").alias("_when"), none.alias("_version"), cents().alias("_paid"), F.lit(0).alias("_sent")))
        .unionByName(sent_once(reminders).select("invoice_id", F.col("sent_at").alias("_when"), none.alias("_version"), none.cast("bigint").alias("_paid"), F.lit(1).alias("_sent")))
    )
    past = moments.join(events, "invoice_id").where(F.col("_when") < F.col("at")).groupBy("id").agg(
        F.max("_version").alias("_v"), F.coalesce(F.sum("_paid"), F.lit(0)).alias("_paid"), F.sum("_sent").alias("n_reminded")
    )
    return moments.join(past, "id", "left").select(
        *moments.columns, "_v.due_date", F.col("_v.amount").alias("owed"), F.try_divide(F.col("_paid") / 100.0, F.col("_v.amount")).alias("paid_share"), "n_reminded"
    )


def reminder_response_rows(
    reminders: DataFrame, invoices: DataFrame, current_invoices: DataFrame, once: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Reminders about invoices unpaid at the time, what was known then, and whether payment followed within a week."""
    owed = current_invoices.where(F.col("amount") > 0)
    settled = settled_invoices(owed, once).select("invoice_id", "settled_at")
    week = F.expr(f"INTERVAL {RESPONSE_DAYS} DAYS")
    sent = (
        sent_once(reminders).where(F.col("sent_at") + week <= F.lit(as_of)).join(owed.select("invoice_id"), "invoice_id", "left_semi")
        .join(settled, "invoice_id", "left").where(F.col("settled_at").isNull() | (F.col("settled_at") > F.col("sent_at")))
        .select("invoice_id", F.col("send_id").alias("id"), F.col("sent_at").alias("at"), F.coalesce("customer_id", F.lit(-1)).alias("customer_id"), "channel",
                F.coalesce(F.col("settled_at") <= F.col("sent_at") + week, F.lit(False)).alias("label"))
    )
    known = known_at(sent, invoices, once, reminders).withColumn("days_to_due", F.datediff("due_date", utc_date("at")))
    return response_features(known, customers).withColumnRenamed("id", "send_id")


def plan_reminders(trained: TrainedModel, ready: DataFrame, invoices: DataFrame, once: DataFrame, reminders: DataFrame, customers: DataFrame, as_of: datetime) -> DataFrame:
    """For each ready customer (customer_id, invoice_id) the reachable channel and day until the due date most likely to bring payment.

    At most three channels and the days of the sending window are tried for each customer. Ties go to the earlier day.
    """
    now = known_at(ready.select(F.col("customer_id").alias("id"), "customer_id", "invoice_id", F.lit(as_of).alias("at")), invoices, once, reminders)
    channels = F.array(*(F.when(F.array_contains(F.array(*flags), 1), c) for c, flags in CHANNELS.items()))
    reachable = F.filter(channels, lambda c: c.isNotNull())
    today = utc_date("at")
    tries = (
        now.where(F.col("due_date") >= today).join(customers.select("customer_id", reachable.alias("_channels")), "customer_id")
        .withColumn("send_date", F.explode(F.sequence(today, "due_date"))).withColumn("channel", F.explode("_channels"))
        .withColumn("days_to_due", F.datediff("due_date", "send_date"))
    )
    features = response_features(tries, customers).withColumns({f: F.col(f).cast("double") for f in trained.features})
    scored = trained.model.transform(features).withColumn("p_paid", vector_to_array("probability")[1])
    best = F.max_by(F.struct("invoice_id", "channel", "send_date", "p_paid"), F.struct("p_paid", F.col("days_to_due"), "channel"))
    return scored.groupBy("customer_id").agg(best.alias("_b")).select("customer_id", "_b.*")


def reminder_response_model(rows: DataFrame, table: str | None = None) -> tuple[DataFrame, TrainedModel]:
    """Each reminder's probability that payment follows within a week, from reminder_response_rows."""
    scored, trained = fit_score(rows, RESPONSE_FEATURES, "label", table, keys=("send_id", "customer_id"))
    return scored.select("send_id", F.col("score").alias("p_paid"), (F.col("label") == 1).alias("label"), "in_holdout"), trained
