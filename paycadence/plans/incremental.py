"""Incremental maintenance of keyed tables from batches of new rows.

A keyed table is kept as a change log: each applied batch writes the new
version of the keys it touched into its own folder (``seq=<n>``), and the
current table is the latest version per key. A ledger records which batches
were applied, so a batch seen again is skipped and a stopped run resumes at
the first batch not in the ledger. Only the keys a batch touches are read
and rewritten. A batch may bring the rows of many files at once: it then has
a name for each, so steps do not grow with the number of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paycadence.functions import policy as P
from paycadence.functions.schema import schema as ddl
from paycadence.operators.behavior import finish_behavior
from paycadence.operators.cleaning import clean_payments_full
from paycadence.sources.sinks import exists
from paycadence.sources.tables import read_source, table_path

LEDGER_SCHEMA = "batch string, seq bigint"
Batch = tuple[str | Sequence[str], DataFrame]  # one name, or one for each file it has rows of


class ChangeLog:
    """A keyed table stored as per-batch versions plus a ledger of applied batches."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    @property
    def _data(self) -> str:
        return f"{self.path}/versions"

    @property
    def _ledger(self) -> str:
        return f"{self.path}/ledger"

    def applied(self) -> dict[str, int]:
        if not exists(self.spark, self._ledger):
            return {}
        return {r["batch"]: r["seq"] for r in self.spark.read.schema(LEDGER_SCHEMA).parquet(self._ledger).collect()}

    def versions(self, schema: T.StructType) -> DataFrame:
        if not exists(self.spark, self._data):
            return self.spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("seq", T.LongType())]))
        return self.spark.read.schema(T.StructType(schema.fields + [T.StructField("seq", T.LongType())])).parquet(self._data)

    def current(self, schema: T.StructType, only: DataFrame | None = None) -> DataFrame:
        """Latest version per key; with ``only``, just the keys it lists (filtered before the shuffle)."""
        seqs = sorted(set(self.applied().values()))
        rows = self.versions(schema).where(F.col("seq").isin(seqs)) if seqs else self.versions(schema).limit(0)
        if only is not None:
            rows = rows.join(only, self.keys, "left_semi")
        others = [c for c in schema.fieldNames() if c not in self.keys]
        latest = F.max_by(F.struct(*others), F.col("seq"))
        return rows.groupBy(*self.keys).agg(latest.alias("_r")).select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in others])

    def pending(self, batches: Iterable[Batch]) -> Iterable[tuple[int, list[str], DataFrame]]:
        """Number, names and rows of each batch not yet in the ledger."""
        done = self.applied()
        seq = max(done.values(), default=-1)
        seen = set(done)
        for names, rows in batches:
            names = [names] if isinstance(names, str) else list(names)
            if seen.issuperset(names):
                continue
            if not seen.isdisjoint(names):
                raise ValueError(f"a batch holds rows applied before: {sorted(seen.intersection(names))[0]}")
            seq += 1
            yield seq, names, rows
            seen.update(names)

    def write(self, df: DataFrame, names: Sequence[str], seq: int) -> None:
        """Store the batch's versions, then record the batch.

        Versions count only once the ledger holds their seq, so a run stopped
        between the two writes leaves an orphan folder that the rerun of the
        same seq overwrites.
        """
        df.write.mode("overwrite").parquet(f"{self._data}/seq={seq}")
        self.spark.createDataFrame([(name, seq) for name in names], LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self._ledger}/seq={seq}"
        )


# --- behavior ---------------------------------------------------------------------

PARTIALS = ddl(
    "customer_id bigint, n_rows bigint, n_valid bigint, n_late bigint, n_early bigint, n_on_time bigint, "
    "n_partial bigint, n_overpaid bigint, n_rows_with_nulls bigint, n_null_fields bigint, "
    "sum_d double, n_d bigint, sum_late double, n_late_d bigint, max_late double, max_early double, "
    "sum_due decimal(38,6), sum_paid decimal(38,6)"
)
_SUMS = [
    "n_rows", "n_valid", "n_late", "n_early", "n_on_time", "n_partial", "n_overpaid", "n_rows_with_nulls",
    "n_null_fields", "sum_d", "n_d", "sum_late", "n_late_d", "sum_due", "sum_paid",
]
_MAXES = ["max_late", "max_early"]


def behavior_partials(payments_full: DataFrame) -> DataFrame:
    """Mergeable per-customer partial aggregates of cleaned payment rows."""
    d = F.col("days_vs_due")

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return payments_full.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        cnt(F.col("timing_status") != "no_payment").alias("n_valid"),
        F.sum("is_late").cast("bigint").alias("n_late"),
        F.sum("is_early").cast("bigint").alias("n_early"),
        F.sum("is_on_time").cast("bigint").alias("n_on_time"),
        F.sum("is_partial").cast("bigint").alias("n_partial"),
        F.sum("is_overpaid").cast("bigint").alias("n_overpaid"),
        cnt(F.col("n_critical_nulls") > 0).alias("n_rows_with_nulls"),
        F.sum("n_critical_nulls").cast("bigint").alias("n_null_fields"),
        F.sum(d).alias("sum_d"),
        F.count(d).alias("n_d"),
        F.sum(F.when(d > 0, d)).alias("sum_late"),
        cnt(d > 0).alias("n_late_d"),
        F.max("days_late").alias("max_late"),
        F.max("days_early").alias("max_early"),
        F.sum(F.col("amount_due").cast("decimal(38,6)")).alias("sum_due"),
        F.sum(F.col("amount_paid").cast("decimal(38,6)")).alias("sum_paid"),
    )


def merge_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[F.max(c).alias(c) for c in _MAXES]
    ).select(*PARTIALS.fieldNames())


def behavior_from_partials(parts: DataFrame, policy: P.RiskPolicy = P.RISK) -> DataFrame:
    agg = parts.select(
        "customer_id", "n_rows", "n_valid", "n_late", "n_early", "n_on_time", "n_partial", "n_overpaid",
        "n_rows_with_nulls", "n_null_fields",
        F.try_divide(F.col("sum_d"), F.col("n_d").cast("double")).alias("_avg_d"),
        F.try_divide(F.col("sum_late"), F.col("n_late_d").cast("double")).alias("_avg_late"),
        F.col("max_late").alias("_max_late"),
        F.col("max_early").alias("_max_early"),
        F.col("sum_due").alias("_sum_due"),
        F.col("sum_paid").alias("_sum_paid"),
    )
    return finish_behavior(agg, ["customer_id"], policy)


def apply_payment_batches(spark: SparkSession, table_path: str, batches: Sequence[Batch]) -> DataFrame:
    """Merge batches of raw payment rows into the behavior table; returns the current table.

    For each batch not yet in the ledger: aggregate the batch per customer,
    add the stored partials of those customers only, and store the merged
    partials as the batch's versions.
    """
    log = ChangeLog(spark, table_path, ["customer_id"])
    for seq, names, raw in log.pending(batches):
        new = behavior_partials(clean_payments_full(raw))
        stored = log.current(PARTIALS, only=new.select("customer_id"))
        merged = merge_partials(new.unionByName(stored))
        log.write(merged, names, seq)
    return behavior_from_partials(log.current(PARTIALS))


# --- current invoices ----------------------------------------------------------------

INVOICE_STATE = ddl(
    "invoice_id string, customer_id bigint, due_date date, amount double, updated_at timestamp, versions array<timestamp>"
)


def apply_invoice_batches(spark: SparkSession, table_path: str, batches: Sequence[Batch]) -> DataFrame:
    """Upsert invoice change-feed batches into the current-invoices table.

    The stored row of an invoice is replaced only by a version with a later
    updated_at, so batches may come in any order, split any way, or twice.
    The set of distinct update times is kept per invoice to count versions.
    """
    log = ChangeLog(spark, table_path, ["invoice_id"])
    for seq, names, feed in log.pending(batches):
        new = feed.select(
            "invoice_id", "customer_id", "due_date", "amount", "updated_at", F.array("updated_at").alias("versions")
        )
        stored = log.current(INVOICE_STATE, only=new.select("invoice_id").distinct())
        both = new.unionByName(stored)
        merged = both.groupBy("invoice_id").agg(
            F.max_by(F.struct("customer_id", "due_date", "amount", "updated_at"), F.col("updated_at")).alias("_v"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"),
        ).select("invoice_id", "_v.customer_id", "_v.due_date", "_v.amount", "_v.updated_at", "versions")
        log.write(merged, names, seq)
    return log.current(INVOICE_STATE).select(
        "invoice_id", "customer_id", "due_date", "amount", "updated_at", F.size("versions").cast("bigint").alias("n_versions")
    )


def source_files(spark: SparkSession, base_dir: str, source: str) -> dict[str, str]:
    """Path of each file of a source table, by a name made of the file's own, its size and its time."""
    path = table_path(base_dir, source)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getModificationTime(), f.getPath().getName(), f.getLen(), f.getPath().toString()) for f in fs.listStatus(p) if f.getPath().getName()[0] not in "._")
    return {f"{name}:{size}:{at}": file for at, name, size, file in files}


def file_batches(spark: SparkSession, base_dir: str, source: str, n: int, table: str) -> list[Batch]:
    """What the table at a path lacks of a source: at most n batches, each with its part of every file not applied yet."""
    files, done = source_files(spark, base_dir, source), ChangeLog(spark, table, []).applied()
    schema = read_source(spark, base_dir, source).schema
    out: list[Batch] = []
    for i in range(n):
        new = {part_name(name, i, n): file for name, file in files.items() if part_name(name, i, n) not in done}
        if new:
            out.append((list(new), split_batches(spark.read.schema(schema).parquet(*new.values()), n, "")[i][1]))
    return out


def history_of(spark: SparkSession, path: str, base_dir: str, source: str, n: int) -> str:
    """The table under path made of nothing but the source's present files in n parts, or a new one.

    New files thus extend a table's history. A file written anew, merged with others or gone starts it again, as the
    rows that it brought can no longer be told apart.
    """
    names = {part_name(name, i, n) for name in source_files(spark, base_dir, source) for i in range(n)}
    tables = (f"{path}/history-{i}" for i in count())
    return next(t for t in tables if ChangeLog(spark, t, []).applied().keys() <= names)


def part_name(prefix: str, i: int, n: int) -> str:
    return f"{prefix}-{i}-of-{n}"


def split_batches(df: DataFrame, n: int, prefix: str) -> list[tuple[str, DataFrame]]:
    """Read a table as n disjoint batches by a hash of every column (equal rows share a batch)."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return [(part_name(prefix, i, n), df.where(h == i)) for i in range(n)]
