"""Lazy composition of the layers, from raw tables to recommendations.

Each property builds its layer's logical plan once, from the layers below
it. Nothing runs until an action; Catalyst then prunes the columns each
consumer does not read and pushes filters to the scans.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paycadence.functions import policy as P
from paycadence.operators import behavior as B
from paycadence.operators import cleaning as C
from paycadence.operators import decisions as D
from paycadence.operators import indicators as G
from paycadence.operators import reminders as R
from paycadence.operators.postings import dedupe_postings
from paycadence.sources.tables import Sources


class Layers:
    """The layers of one set of raw tables, built on demand."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        as_of: date = P.DEFAULT_AS_OF,
        processed_at: datetime | None = None,
    ):
        self.spark = spark
        self.sources = Sources(spark, base_dir)
        self.as_of = as_of
        self.processed_at = processed_at

    # raw
    @cached_property
    def raw_payments(self) -> DataFrame:
        return self.sources.payments()

    @cached_property
    def raw_registry(self) -> DataFrame:
        return self.sources.registry()

    @cached_property
    def raw_invoices(self) -> DataFrame:
        return self.sources.invoices()

    @cached_property
    def raw_postings(self) -> DataFrame:
        return self.sources.postings()

    # silver
    @cached_property
    def payments_full(self) -> DataFrame:
        return C.clean_payments_full(self.raw_payments)

    @cached_property
    def payments(self) -> DataFrame:
        return self.payments_full.select(*C.PAYMENT_COLUMNS)

    @cached_property
    def customers_full(self) -> DataFrame:
        return C.clean_customers(self.raw_registry)

    @cached_property
    def customers(self) -> DataFrame:
        return self.customers_full.select(*C.CUSTOMER_COLUMNS)

    @cached_property
    def behavior_full(self) -> DataFrame:
        return B.behavior_by(self.payments_full, ["customer_id"])

    @cached_property
    def behavior(self) -> DataFrame:
        return self.behavior_full.select(*B.BEHAVIOR_COLUMNS)

    # gold
    @cached_property
    def indicators_full(self) -> DataFrame:
        return G.customer_indicators_full(self.behavior_full, self.customers_full)

    @cached_property
    def indicators(self) -> DataFrame:
        return self.indicators_full.select(*G.INDICATOR_COLUMNS)

    @cached_property
    def current_invoices(self) -> DataFrame:
        return R.latest_invoice_versions(self.raw_invoices)

    @cached_property
    def reminders_full(self) -> DataFrame:
        return R.reminder_base_full(self.indicators_full, self.raw_invoices, self.as_of)

    @cached_property
    def reminders(self) -> DataFrame:
        return self.reminders_full.select(*R.REMINDER_COLUMNS)

    @cached_property
    def decisions_full(self) -> DataFrame:
        return D.decide(self.reminders_full, "minimal")

    @cached_property
    def decisions(self) -> DataFrame:
        return self.decisions_full.select(*D.DECISION_COLUMNS)

    @cached_property
    def recommendations_full(self) -> DataFrame:
        return D.recommend(self.decisions_full, escalate=False)

    @cached_property
    def recommendations(self) -> DataFrame:
        return self.recommendations_full.select(*D.RECOMMEND_COLUMNS)

    @cached_property
    def decisions_full_history(self) -> DataFrame:
        return D.decide(self.reminders_full, "full")

    @cached_property
    def recommendations_full_history(self) -> DataFrame:
        return D.recommend(self.decisions_full_history, escalate=True)

    # postings
    @cached_property
    def postings_once(self) -> DataFrame:
        return dedupe_postings(self.raw_postings)
