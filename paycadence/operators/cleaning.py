"""Silver layer: cleaned payments and cleaned registry rows.

Both stages are single narrow projections: no row is dropped, merged or
reordered, so they run inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.functions.expr import any_null_count, first_match, flag, round2, snake_label

PAYMENT_COLUMNS = [
    "customer_id", "contract_id", "version", "instalment_number", "due_day", "paid_day", "amount_due",
    "amount_paid", "days_vs_due", "days_late", "days_early", "amount_gap", "timing_status", "amount_status",
    "is_late", "is_early", "is_on_time", "is_partial", "is_overpaid", "has_negative_amount", "n_critical_nulls",
]

CUSTOMER_COLUMNS = [
    "customer_id", "past_default", "contract_type", "gender", "income_type", "education", "family_status",
    "housing", "occupation", "owns_car", "owns_property", "income", "credit", "annuity", "age_years",
    "employment_years", "credit_income_ratio", "annuity_income_ratio", "has_email", "has_mobile",
    "has_reachable_mobile", "has_phone", "has_negative_amount", "n_critical_nulls",
]

# Registry columns that the customer layer also carries, for models and segment reports.
CUSTOMER_DETAILS = [
    "suite", "weekday", "goods_price", "has_employer_phone", "has_work_phone", "n_children", "n_family_members", "car_age",
    "region_population", "region_rating", "region_city_rating", "application_hour", "ext_score_1", "ext_score_2", "ext_score_3",
    "social_obs_30", "social_def_30", "social_obs_60", "social_def_60", "days_last_phone_change", "bureau_req_hour",
    "bureau_req_day", "bureau_req_week", "bureau_req_month", "bureau_req_quarter", "bureau_req_year",
]

PAYMENT_CRITICAL = [
    "SK_ID_CURR", "SK_ID_PREV", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
]


def signed_delay(paid_day: str = "DAYS_ENTRY_PAYMENT", due_day: str = "DAYS_INSTALMENT"):
    """Paid day minus due day; null when either is missing."""
    return F.col(paid_day) - F.col(due_day)


NULL_FLAG_COLUMNS = {
    "SK_ID_CURR": "null_customer_id",
    "SK_ID_PREV": "null_contract_id",
    "DAYS_INSTALMENT": "null_due_day",
    "DAYS_ENTRY_PAYMENT": "null_paid_day",
    "AMT_INSTALMENT": "null_amount_due",
    "AMT_PAYMENT": "null_amount_paid",
}


def clean_payments(raw: DataFrame) -> DataFrame:
    """The published silver payment columns."""
    return clean_payments_full(raw).select(*PAYMENT_COLUMNS)


def clean_payments_full(raw: DataFrame) -> DataFrame:
    """One cleaned row per raw payment row, with a null flag per critical raw column.

    Ids default to -1 and numbers to 0, but the delay, statuses and flags are
    computed from the raw values, so a missing day never looks like day 0.
    The null flags let later stages tell a real 0 from a missing value.
    """
    d = signed_delay()
    due_amt, paid_amt = F.col("AMT_INSTALMENT"), F.col("AMT_PAYMENT")
    paid_day, due_day = F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT")
    timing = first_match(
        [
            (paid_day.isNull() & paid_amt.isNull(), "no_payment"),
            (paid_day.isNull(), "paid_day_unknown"),
            (due_day.isNull(), "due_day_unknown"),
            (d < 0, "early"),
            (d == 0, "on_time"),
        ],
        "late",
    )
    amount_status = first_match(
        [
            (paid_amt.isNull(), "paid_missing"),
            (due_amt.isNull(), "due_missing"),
            (paid_amt < due_amt, "partial"),
            (paid_amt == due_amt, "full"),
        ],
        "overpaid",
    )
    cols = [
        F.coalesce(F.col("SK_ID_CURR"), F.lit(-1).cast("bigint")).alias("customer_id"),
        F.coalesce(F.col("SK_ID_PREV"), F.lit(-1).cast("bigint")).alias("contract_id"),
        F.coalesce(F.col("NUM_INSTALMENT_VERSION"), F.lit(0.0)).alias("version"),
        F.coalesce(F.col("NUM_INSTALMENT_NUMBER"), F.lit(0)).alias("instalment_number"),
        F.coalesce(due_day, F.lit(0.0)).alias("due_day"),
        F.coalesce(paid_day, F.lit(0.0)).alias("paid_day"),
        F.coalesce(due_amt, F.lit(0.0)).alias("amount_due"),
        F.coalesce(paid_amt, F.lit(0.0)).alias("amount_paid"),
        d.alias("days_vs_due"),
        F.when(d > 0, d).otherwise(F.lit(0.0)).alias("days_late"),
        F.when(d < 0, -d).otherwise(F.lit(0.0)).alias("days_early"),
        F.coalesce(paid_amt - due_amt, F.lit(0.0)).alias("amount_gap"),
        timing.alias("timing_status"),
        amount_status.alias("amount_status"),
        flag(d > 0).alias("is_late"),
        flag(d < 0).alias("is_early"),
        flag(d == 0).alias("is_on_time"),
        flag(paid_amt < due_amt).alias("is_partial"),
        flag(paid_amt > due_amt).alias("is_overpaid"),
        flag((due_amt < 0) | (paid_amt < 0)).alias("has_negative_amount"),
        any_null_count(PAYMENT_CRITICAL).alias("n_critical_nulls"),
    ]
    cols += [F.col(c).isNull().cast("int").alias(n) for c, n in NULL_FLAG_COLUMNS.items()]
    return raw.select(*cols)


def recode_category(raw_col: str) -> F.Column:
    """Known registry category -> snake_case label; anything else -> 'not_informed'."""
    known = list(P.KNOWN_CATEGORIES[raw_col])
    c = F.col(raw_col)
    if raw_col == "CODE_GENDER":
        value = F.when(c == "F", F.lit(P.GENDER_WORDS["F"])).when(c == "M", F.lit(P.GENDER_WORDS["M"]))
    else:
        value = F.when(c.isin(known), snake_label(c))
    return F.coalesce(value, F.lit(P.NOT_INFORMED))


def yes_no(c: str) -> F.Column:
    return F.when(F.col(c) == "Y", F.lit(1)).when(F.col(c) == "N", F.lit(0))


def age_years(days_birth: str = "DAYS_BIRTH") -> F.Column:
    """Whole years from a negative day offset, half away from zero."""
    return F.round(F.abs(F.col(days_birth)) / F.lit(365.25), 0).cast("int")


def clean_customers(raw: DataFrame) -> DataFrame:
    """One cleaned registry row per raw registry row, repeats and null keys kept.

    Produces the full silver registry: the columns the later layers read plus
    the remaining source attributes, renamed.
    """
    income, credit, annuity = F.col("AMT_INCOME_TOTAL"), F.col("AMT_CREDIT"), F.col("AMT_ANNUITY")
    emp = F.col("DAYS_EMPLOYED")
    cats = [recode_category(rc).alias(name) for rc, name in P.CATEGORY_COLUMNS.items()]
    return raw.select(
        F.col("SK_ID_CURR").alias("customer_id"),
        F.col("TARGET").alias("past_default"),
        *cats,
        yes_no("FLAG_OWN_CAR").alias("owns_car"),
        yes_no("FLAG_OWN_REALTY").alias("owns_property"),
        income.alias("income"),
        credit.alias("credit"),
        annuity.alias("annuity"),
        F.col("AMT_GOODS_PRICE").alias("goods_price"),
        age_years().alias("age_years"),
        F.when(emp.isNull() | (emp == P.NO_EMPLOYMENT_SENTINEL), F.lit(None).cast("double"))
        .otherwise(round2(F.abs(emp) / F.lit(365.25)))
        .alias("employment_years"),
        round2(F.try_divide(credit, income)).alias("credit_income_ratio"),
        round2(F.try_divide(annuity, income)).alias("annuity_income_ratio"),
        F.col("FLAG_EMAIL").alias("has_email"),
        F.col("FLAG_MOBIL").alias("has_mobile"),
        F.col("FLAG_CONT_MOBILE").alias("has_reachable_mobile"),
        F.col("FLAG_PHONE").alias("has_phone"),
        F.col("FLAG_EMP_PHONE").alias("has_employer_phone"),
        F.col("FLAG_WORK_PHONE").alias("has_work_phone"),
        flag(
            (income < 0) | (credit < 0) | (annuity < 0) | (F.col("AMT_GOODS_PRICE") < 0)
        ).alias("has_negative_amount"),
        any_null_count(["SK_ID_CURR", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH"]).alias(
            "n_critical_nulls"
        ),
        F.col("CNT_CHILDREN").alias("n_children"),
        F.col("CNT_FAM_MEMBERS").alias("n_family_members"),
        F.col("OWN_CAR_AGE").alias("car_age"),
        F.col("REGION_POPULATION_RELATIVE").alias("region_population"),
        F.col("REGION_RATING_CLIENT").alias("region_rating"),
        F.col("REGION_RATING_CLIENT_W_CITY").alias("region_city_rating"),
        F.col("HOUR_APPR_PROCESS_START").alias("application_hour"),
        F.col("EXT_SOURCE_1").alias("ext_score_1"),
        F.col("EXT_SOURCE_2").alias("ext_score_2"),
        F.col("EXT_SOURCE_3").alias("ext_score_3"),
        F.col("OBS_30_CNT_SOCIAL_CIRCLE").alias("social_obs_30"),
        F.col("DEF_30_CNT_SOCIAL_CIRCLE").alias("social_def_30"),
        F.col("OBS_60_CNT_SOCIAL_CIRCLE").alias("social_obs_60"),
        F.col("DEF_60_CNT_SOCIAL_CIRCLE").alias("social_def_60"),
        F.col("DAYS_LAST_PHONE_CHANGE").alias("days_last_phone_change"),
        F.col("AMT_REQ_CREDIT_BUREAU_HOUR").alias("bureau_req_hour"),
        F.col("AMT_REQ_CREDIT_BUREAU_DAY").alias("bureau_req_day"),
        F.col("AMT_REQ_CREDIT_BUREAU_WEEK").alias("bureau_req_week"),
        F.col("AMT_REQ_CREDIT_BUREAU_MON").alias("bureau_req_month"),
        F.col("AMT_REQ_CREDIT_BUREAU_QRT").alias("bureau_req_quarter"),
        F.col("AMT_REQ_CREDIT_BUREAU_YEAR").alias("bureau_req_year"),
    )


def latest_registry_row(customers: DataFrame) -> DataFrame:
    """One cleaned registry row per non-null customer id: the one with the largest income.

    Ties go by credit, then age; of rows still tied any may stay. The registry is shuffled once on customer_id, which
    is also the join key downstream, so the join reuses that partitioning.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy(
        F.col("income").desc_nulls_last(), F.col("credit").desc_nulls_last(), F.col("age_years").asc_nulls_last()
    )
    return (
        customers.where(F.col("customer_id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
