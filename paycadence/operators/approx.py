"""Approximate statistics for histories too large for exact answers.

Each uses a mergeable sketch (quantile summaries, HyperLogLog++) that Spark
builds per partition and merges after the shuffle, so memory per task is
fixed by the accuracy, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycadence.functions.expr import period_of_day
from paycadence.operators.cleaning import signed_delay
from paycadence.operators.reports import PERCENTILES

DELAY_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_delay_quantiles(raw: DataFrame, qs: Sequence[float] = DELAY_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the signed delay; rank error at most n / accuracy."""
    d = signed_delay()
    agg = raw.agg(
        F.percentile_approx(d, list(qs), accuracy).alias("_v"),
        F.count(d).alias("n_delay"),
    )
    return agg.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))),
        "n_delay",
    ).select("q", "value", "n_delay")


def approx_distinct_payers(raw: DataFrame, rsd: float = 0.01, length: int = 30) -> DataFrame:
    """Approximate distinct payers per due period, plus a total row with a null period."""
    rows = raw.where(F.col("SK_ID_CURR").isNotNull() & F.col("DAYS_INSTALMENT").isNotNull()).select(
        "SK_ID_CURR", period_of_day("DAYS_INSTALMENT", length).alias("period")
    )
    return rows.rollup("period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("SK_ID_CURR", rsd).alias("est_customers"),
    )


def approx_heavy_customers(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least min_share of all payment rows.

    Counting rows per customer is a partial aggregation whose shuffle carries
    one row per customer per partition, so the exact count costs no more than
    a frequency sketch would and reports the shares exactly.
    """
    counts = raw.groupBy(F.coalesce("SK_ID_CURR", F.lit(-1).cast("bigint")).alias("customer_id")).agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    total = raw.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("est_rows").cast("double") >= F.lit(min_share) * F.col("_n"))
        .select("customer_id", "est_rows", (F.col("est_rows") * F.lit(100.0) / F.col("_n")).alias("est_share_pct"))
    )


def approx_income_percentiles(customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = customers.where(F.col("income").isNotNull()).select(
        "income",
        F.inline(F.array(F.struct(F.col("income_type").alias("income_type")), F.struct(F.lit("all").alias("income_type")))),
    )
    agg = rows.groupBy("income_type").agg(
        F.count(F.lit(1)).alias("n_customers"), F.percentile_approx("income", list(PERCENTILES), accuracy).alias("_q")
    )
    return agg.select(
        "income_type", "n_customers",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p25", "median", "p75", "p90"])],
    )
