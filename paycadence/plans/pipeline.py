"""Layered refresh: raw sources to recommendations, validated and published layer by layer.

Each layer is built from the *published* table of the layer below, so every
layer is computed once and the lineage of each job stays short. A layer is
written to a staging folder, checked there, and renamed into place; its
quality report is written next to it. A run keeps its processing time and
as-of date in a small run record, so a rerun in the same folder resumes at
the first layer that is not yet published and ends with the same tables.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycadence.functions import policy as P
from paycadence.operators import behavior as B
from paycadence.operators import cleaning as C
from paycadence.operators import decisions as D
from paycadence.operators import indicators as G
from paycadence.operators import quality as Q
from paycadence.operators import reminders as R
from paycadence.plans.layers import Layers
from paycadence.session import run_dir
from paycadence.sources.sinks import PublishError, exists, publish, read_text, with_lineage, write_table, write_text
from paycadence.sources.tables import SCHEMAS, MissingSourceError, read_csv, read_source, table_path

LAYER_ORDER = [
    "ingest_bronze", "clean_payments", "clean_customers", "customer_behavior", "customer_indicators",
    "reminder_base", "decision_input", "recommend_contacts",
]


# Published table -> the lazily built layer that stands in for it when a
# single layer is published straight from the raw tables.
LAZY_INPUTS = {
    "bronze_payments": "raw_payments",
    "bronze_registry": "raw_registry",
    "silver_payments": "payments_full",
    "silver_customers": "customers_full",
    "behavior": "behavior",
    "indicators": "indicators_full",
    "reminders": "reminders_full",
    "decisions": "decisions_full",
}


@dataclass
class Run:
    spark: SparkSession
    base_dir: str
    work_dir: str
    as_of: date
    processed_at: datetime
    layers: Layers | None = None

    def path(self, table: str) -> str:
        return f"{self.work_dir}/{table}"

    def read(self, table: str) -> DataFrame:
        """A layer's published table."""
        return self.spark.read.parquet(self.path(table))

    def input(self, table: str, reused: bool = False) -> DataFrame:
        """The input a builder reads: the published table, or its lazy plan when publishing one layer.

        An input the builder reads more than once (``reused``) is written to
        the run folder first, so its plan runs once and the checks read a
        table instead of recomputing the layers below it.
        """
        if self.layers is None:
            return self.read(table)
        df = getattr(self.layers, LAZY_INPUTS[table])
        if not reused:
            return df
        path = self.path(f"_inputs/{table}")
        if not exists(self.spark, path):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def source_fingerprint(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A digest of the sources' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, n))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            raise MissingSourceError(f"source table not found: {p}")
        summary = fs.getContentSummary(p)
        parts.append(f"{p}:{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


def open_run(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    as_of: date = P.DEFAULT_AS_OF,
    processed_at: datetime | None = None,
) -> Run:
    """Start a run, or resume the run recorded in work_dir.

    Without work_dir a fresh folder is taken under the shared folder; pass the
    same work_dir again to resume a stopped run. If the sources or as_of have
    changed since, the run gets a folder of its own within work_dir.
    """
    fp = source_fingerprint(spark, base_dir, ["instalment_payments", "applicants", "open_invoices"])
    if work_dir is None:
        work_dir = run_dir(spark, f"refresh-{fp}")
    inputs = {"as_of": as_of.isoformat(), "sources": fp}
    for folder in (work_dir, f"{work_dir}/{as_of.isoformat()}-{fp}"):
        text = read_text(spark, f"{folder}/_run.json")
        if text is None:
            break
        saved = json.loads(text)
        if inputs.items() <= saved.items():
            return Run(spark, base_dir, folder, as_of, datetime.fromisoformat(saved["processed_at"]))
    work_dir = folder
    at = processed_at or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    write_text(spark, f"{work_dir}/_run.json", json.dumps(inputs | {"processed_at": at.isoformat()}))
    return Run(spark, base_dir, work_dir, as_of, at)


def _unique(key: str) -> Callable[[DataFrame], None]:
    def check(staged: DataFrame) -> None:
        row = staged.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("k"), F.count(key).alias("nn")).first()
        if row["n"] != row["k"] or row["nn"] != row["n"]:
            raise PublishError(f"{key} is not a unique, non-null key: {row['n']} rows, {row['k']} keys")
    return check


def _schema(expected: list[str], names: str = r"^[a-z0-9_]+$") -> Callable[[DataFrame], None]:
    def check(staged: DataFrame) -> None:
        Q.check_columns(staged, expected)
        Q.check_names(staged, names)
    return check


def _all(*checks: Callable[[DataFrame], None]) -> Callable[[DataFrame], None]:
    def check(staged: DataFrame) -> None:
        for c in checks:
            c(staged)
    return check


LINEAGE = ["source", "processed_at"]
STAMP = ["processed_at"]


def _drop(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.drop(*[c for c in cols if c in df.columns])


def _publish_layer(run: Run, table: str, df: DataFrame, check, report: Callable[[DataFrame], DataFrame] | None,
                   compression: str | None = None) -> DataFrame:
    """Check the staged table and write its quality report; only then it takes the place of the published one."""

    def judge(staged: DataFrame) -> None:
        check(staged)
        if report is not None:
            write_table(report(staged).coalesce(1), run.path(f"{table}_checks"))

    return publish(run.spark, df, run.path(table), compression=compression, check=judge)


def build_ingest_bronze(run: Run) -> DataFrame:
    """Copy both raw sources unchanged, read with their declared schemas."""
    out = []
    for source, table in (("instalment_payments", "bronze_payments"), ("applicants", "bronze_registry")):
        df = read_source(run.spark, run.base_dir, source)
        expected = [f.name for f in SCHEMAS[source].fields]
        pub = _publish_layer(run, table, df, _schema(expected, r"^[A-Z0-9_]+$"), None)
        out.append((source, pub))
    return out


def ingest_csv(spark: SparkSession, payments_csv: str, registry_csv: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load both sources from CSV exports into bronze tables and return the payments and the registry table.

    A missing file, another header or a value of the wrong type stops the
    load and leaves the earlier bronze table in place.
    """
    sources = [(payments_csv, "instalment_payments", "bronze_payments"), (registry_csv, "applicants", "bronze_registry")]
    frames = [(read_csv(spark, path, SCHEMAS[source]), table) for path, source, table in sources]
    payments, registry = (publish(spark, df, f"{work_dir}/{table}") for df, table in frames)
    return payments, registry


def ingest_report(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(src).alias("source"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for src, df in tables
    ]
    return parts[0].unionByName(parts[1])


def build_clean_payments(run: Run) -> DataFrame:
    df = with_lineage(C.clean_payments_full(run.input("bronze_payments")), "instalment_payments", run.processed_at)
    expected = C.PAYMENT_COLUMNS + list(C.NULL_FLAG_COLUMNS.values()) + LINEAGE
    return _publish_layer(run, "silver_payments", df, _schema(expected, r"^[^A-Z\s]+$"), Q.validate_payments)


def build_clean_customers(run: Run) -> DataFrame:
    df = with_lineage(C.clean_customers(run.input("bronze_registry")), "applicants", run.processed_at)
    return _publish_layer(run, "silver_customers", df, _schema(C.CUSTOMER_COLUMNS + C.CUSTOMER_DETAILS + LINEAGE), Q.validate_customers)


def build_customer_behavior(run: Run) -> DataFrame:
    df = B.customer_behavior(run.input("silver_payments")).withColumn("processed_at", F.lit(run.processed_at).cast("timestamp"))
    customers = run.input("silver_customers")
    return _publish_layer(
        run, "behavior", df, _all(_schema(B.BEHAVIOR_COLUMNS + STAMP), _unique("customer_id")),
        lambda t: Q.validate_behavior(t, customers),
    )


def build_customer_indicators(run: Run) -> DataFrame:
    behavior = _drop(run.input("behavior", reused=True), STAMP)
    customers = _drop(run.input("silver_customers"), LINEAGE)
    df = G.customer_indicators_full(behavior, customers).withColumn("processed_at", F.lit(run.processed_at).cast("timestamp"))
    n_behavior = behavior.count()

    def same_rows(staged: DataFrame) -> None:
        n = staged.count()
        if n != n_behavior:
            raise PublishError(f"indicators have {n} rows, behavior has {n_behavior}")

    def report(staged: DataFrame) -> DataFrame:
        write_table(Q.batch_stamp(staged).coalesce(1), run.path("indicators_stamps"))
        return Q.validate_indicators(staged, behavior)

    return _publish_layer(
        run, "indicators", df, _all(_schema(G.INDICATOR_COLUMNS + G.INDICATOR_DETAILS + STAMP), _unique("customer_id"), same_rows),
        report,
    )


def build_reminder_base(run: Run) -> DataFrame:
    indicators = _drop(run.input("indicators"), STAMP)
    invoices = read_source(run.spark, run.base_dir, "open_invoices")
    df = R.reminder_base_full(indicators, invoices, run.as_of).withColumn(
        "processed_at", F.lit(run.processed_at).cast("timestamp")
    )
    return _publish_layer(run, "reminders", df, _all(_schema(df.columns), _unique("invoice_id")), None, "zstd")


def build_decision_input(run: Run) -> DataFrame:
    reminders = _drop(run.input("reminders", reused=True), STAMP)
    df = D.decide(reminders, "minimal").withColumn("processed_at", F.lit(run.processed_at).cast("timestamp"))
    collapsed = reminders.agg((F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("n_collapsed_rows"))
    pub = _publish_layer(run, "decisions", df, _all(_schema(df.columns), _unique("customer_id")), Q.validate_decision_input)
    write_table(collapsed.coalesce(1), run.path("decisions_collapsed"))
    return pub


def build_recommend_contacts(run: Run) -> DataFrame:
    decisions = _drop(run.input("decisions", reused=True), STAMP)
    df = D.recommend(decisions, escalate=False).withColumn("processed_at", F.lit(run.processed_at).cast("timestamp"))

    def blocked_rules(staged: DataFrame) -> None:
        bad = staged.where(
            (F.col("automation_status") == "blocked") & ((F.col("final_channel") != "none") | ~F.col("needs_review"))
        ).limit(1).count()
        if bad:
            raise PublishError("a blocked recommendation has a channel or skips review")

    return _publish_layer(
        run, "recommendations", df, _all(_schema(df.columns), _unique("customer_id"), blocked_rules),
        lambda t: Q.validate_recommendations(t, decisions),
    )


BUILDERS = {
    "clean_payments": ("silver_payments", build_clean_payments),
    "clean_customers": ("silver_customers", build_clean_customers),
    "customer_behavior": ("behavior", build_customer_behavior),
    "customer_indicators": ("indicators", build_customer_indicators),
    "reminder_base": ("reminders", build_reminder_base),
    "decision_input": ("decisions", build_decision_input),
    "recommend_contacts": ("recommendations", build_recommend_contacts),
}


def run_layers(run: Run, upto: str | None = None, fail_at: str | None = None) -> list[tuple[str, int]]:
    """Publish every layer in order up to ``upto``, skipping layers already published.

    ``fail_at`` makes the named layer fail before it publishes, to exercise
    recovery; the published layers below it stay as they are.
    """
    counts = []
    for layer in LAYER_ORDER:
        if layer == "ingest_bronze":
            tables = ("bronze_payments", "bronze_registry")
            if not all(exists(run.spark, run.path(t)) for t in tables):
                if fail_at == layer:
                    raise PublishError(f"layer {layer} stopped on request")
                build_ingest_bronze(run)
            n = sum(run.read(t).count() for t in tables)
        else:
            table, build = BUILDERS[layer]
            if not exists(run.spark, run.path(table)):
                if fail_at == layer:
                    raise PublishError(f"layer {layer} stopped on request")
                build(run)
            n = run.read(table).count()
        counts.append((layer, n))
        if layer == upto:
            break
    return counts


def refresh_all_layers(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    as_of: date = P.DEFAULT_AS_OF,
    fail_at: str | None = None,
) -> DataFrame:
    """Rebuild (or resume) every layer; one row per layer with the rows written."""
    run = open_run(spark, base_dir, work_dir, as_of)
    counts = run_layers(run, fail_at=fail_at)
    return spark.createDataFrame(counts, "layer string, n_rows bigint")


def publish_layer(
    spark: SparkSession,
    base_dir: str,
    layer: str,
    work_dir: str | None = None,
    as_of: date = P.DEFAULT_AS_OF,
) -> DataFrame:
    """Build one layer straight from the raw tables, check it, publish it and return it.

    The layers below it are planned lazily inside the same job rather than
    published, so one call writes one table.
    """
    run = open_run(spark, base_dir, work_dir, as_of)
    run.layers = Layers(spark, base_dir, run.as_of, run.processed_at)
    table, build = BUILDERS[layer]
    if not exists(spark, run.path(table)):
        build(run)
    return run.read(table)


def ingest_bronze(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Copy both sources to bronze and report rows and columns per source."""
    run = open_run(spark, base_dir, work_dir)
    run_layers(run, upto="ingest_bronze")
    return ingest_report(
        spark, [("instalment_payments", run.read("bronze_payments")), ("applicants", run.read("bronze_registry"))]
    )
