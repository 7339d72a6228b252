"""Structured Streaming jobs over the payment posting feed.

Postings arrive as Parquet files in a landing folder. Each job reads them
as a stream, keeps its state in the checkpointed state store, and writes
every micro-batch into its own folder of the sink (``batch_id=<n>``),
overwriting that folder if the batch is replayed after a failure. A replay
therefore never duplicates rows, and the current result is read back as
the latest row per key over all batch folders.

Redeliveries are removed by a first stream that keeps, per posting id,
the first-received copy and the delivery count in its state and lands the
postings it changed as files; the other jobs stream those files. The feed
states no bound on how late a redelivery may come, so that state keeps one
entry per posting; a known bound would let a watermark on received_at
expire it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paycadence.functions.expr import money, utc_date
from paycadence.functions.schema import schema as ddl
from paycadence.operators import postings as PO
from paycadence.session import run_dir
from paycadence.sources.sinks import exists
from paycadence.sources.tables import POSTINGS_SCHEMA, SCHEMAS, is_folder


@dataclass
class StreamSource:
    """A folder where files of a feed (postings, if no schema is given) land, and which of its files belong to it."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None
    schema: T.StructType = field(default_factory=lambda: POSTINGS_SCHEMA)

    @classmethod
    def table(cls, base_dir: str, name: str = "payment_postings") -> StreamSource:
        return cls(base_dir, f"{name}.parquet", schema=SCHEMAS[name])

    def read(self, spark: SparkSession) -> DataFrame:
        folder, pattern = self.folder, self.pattern
        # A table of several part files is a folder of the name that a single file would have
        if "*" not in pattern and is_folder(spark, f"{folder}/{pattern}"):
            folder, pattern = f"{folder}/{pattern}", "*.parquet"
        reader = spark.readStream.schema(self.schema).option("pathGlobFilter", pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(folder)


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def _run(df: DataFrame, sink: str, checkpoint: str, mode: str, writer: Callable | None = None) -> None:
    query = (
        df.writeStream.outputMode(mode)
        .foreachBatch(writer or _batch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _sink_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not exists(spark, sink):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(sink)


def latest_by_key(spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current result of an upserting sink: per key, the row of the latest batch."""
    rows = _sink_rows(spark, sink, schema)
    latest = F.max_by(F.struct(*[c for c in schema.fieldNames() if c not in keys]), F.col("batch_id"))
    others = [c for c in schema.fieldNames() if c not in keys]
    return rows.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def appended(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    return _sink_rows(spark, sink, schema).select(*schema.fieldNames())


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the static side of a stream-static join once and read it back.

    A stream-static join re-evaluates its static side in every micro-batch;
    reading a written table instead costs one scan per batch and keeps the
    plan of each batch short.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass
class StreamRun:
    """Where one streaming job keeps its sink and checkpoint."""

    spark: SparkSession
    work_dir: str

    @classmethod
    def open(cls, spark: SparkSession, name: str, work_dir: str | None = None) -> StreamRun:
        return cls(spark, work_dir or run_dir(spark, name))

    def sink(self, name: str = "sink") -> str:
        return f"{self.work_dir}/{name}"

    def checkpoint(self, name: str = "sink") -> str:
        return f"{self.work_dir}/_checkpoints/{name}"


# --- jobs ---------------------------------------------------------------------------


DEDUPED = ddl(
    "posting_id bigint, invoice_id string, customer_id bigint, amount double, method string, "
    "paid_at timestamp, received_at timestamp, n_deliveries bigint, batch_id bigint"
)


def _landing_writer(spark: SparkSession, folder: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that lands each batch as whole files named after the batch.

    A replayed batch first removes the files it landed before, so the folder
    holds each batch once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        prefix = f"b{batch_id:010d}-"
        if fs.exists(root):
            for st in fs.listStatus(root):
                if st.getPath().getName().startswith(prefix):
                    fs.delete(st.getPath(), False)
        staging = f"{folder}/_staging/{batch_id}"
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(staging)
        src = jvm.org.apache.hadoop.fs.Path(staging)
        for i, st in enumerate(sorted(fs.listStatus(src), key=lambda x: x.getPath().getName())):
            if st.getPath().getName().endswith(".parquet"):
                fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{folder}/{prefix}{i:05d}.parquet"))
        fs.delete(src, True)

    return write


def deduped_feed(spark: SparkSession, source: StreamSource, run: StreamRun) -> StreamSource:
    """Run the deduplicating stream and return the landing folder of its output.

    Per posting id the state keeps the first-received copy and the delivery
    count; each batch lands the postings it changed. A posting may land more
    than once (its count grew), always with the values of its first-received
    copy, so a downstream ``dropDuplicates(posting_id)`` sees one value set.
    """
    folder = run.sink("deduped")
    out = PO.dedupe_postings(source.read(spark))
    _run(out, folder, run.checkpoint("deduped"), "update", writer=_landing_writer(spark, folder))
    return StreamSource(folder, "b*.parquet")


def _once(spark: SparkSession, source: StreamSource, run: StreamRun) -> DataFrame:
    """Each posting once, as a stream, from the deduplicated feed."""
    return _first_landings(spark, deduped_feed(spark, source, run))


def _first_landings(spark: SparkSession, feed: StreamSource) -> DataFrame:
    stream = spark.readStream.schema(DEDUPED).option("pathGlobFilter", feed.pattern).parquet(feed.folder)
    return stream.drop("n_deliveries", "batch_id").dropDuplicates(["posting_id"])


def dedupe_postings(spark: SparkSession, source: StreamSource, run: StreamRun) -> DataFrame:
    """Each posting once: its first-received copy and the number of deliveries.

    The ``postings`` sink gets each posting once, when it first arrives. The
    number of deliveries still grows after that, so it is only in the result.
    """
    feed = deduped_feed(spark, source, run)
    schema = ddl(
        "posting_id bigint, invoice_id string, customer_id bigint, amount double, method string, "
        "paid_at timestamp, received_at timestamp, n_deliveries bigint"
    )
    if not exists(spark, feed.folder):
        return spark.createDataFrame([], schema)
    _run(_first_landings(spark, feed), run.sink("postings"), run.checkpoint("postings"), "append")
    rows = spark.read.schema(DEDUPED).option("pathGlobFilter", feed.pattern).parquet(feed.folder)
    others = [c for c in schema.fieldNames() if c != "posting_id"]
    latest = F.max_by(F.struct(*others), F.col("batch_id"))
    return rows.groupBy("posting_id").agg(latest.alias("_r")).select("posting_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def invoice_paid_totals(spark: SparkSession, source: StreamSource, run: StreamRun) -> DataFrame:
    once = _once(spark, source, run)
    out = once.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.sum(money("amount")).alias("_paid"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    ).select(
        "invoice_id", "n_postings", F.round("_paid", 2).cast("double").alias("paid_amount"), "first_paid_at", "last_paid_at"
    )
    _run(out, run.sink(), run.checkpoint(), "update")
    schema = ddl(
        "invoice_id string, n_postings bigint, paid_amount double, first_paid_at timestamp, last_paid_at timestamp"
    )
    return latest_by_key(spark, run.sink(), schema, ["invoice_id"])


def customer_last_payment(spark: SparkSession, source: StreamSource, run: StreamRun) -> DataFrame:
    once = _once(spark, source, run)
    out = PO.customer_last_payment(once)
    _run(out, run.sink(), run.checkpoint(), "update")
    schema = ddl(
        "customer_id bigint, n_postings bigint, total_paid double, last_paid_at timestamp, last_amount double, last_posting_id bigint"
    )
    return latest_by_key(spark, run.sink(), schema, ["customer_id"])


def daily_collections(spark: SparkSession, source: StreamSource, run: StreamRun) -> DataFrame:
    """Daily amount and postings per method.

    The state holds one row per day, method and customer, so that a busy day
    is spread over many rows; they are summed up when the result is read.
    """
    once = _once(spark, source, run)
    keys = ["pay_date", "method", "customer_id"]
    out = (
        once.where(PO.lag_micros() <= F.lit(48 * PO.HOUR_MICROS))
        .groupBy(utc_date("paid_at").alias("pay_date"), PO.normalized_method().alias("method"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n_postings"), F.sum(money("amount")).cast("decimal(38,6)").alias("amount"))
    )
    _run(out, run.sink(), run.checkpoint(), "update")
    schema = ddl("pay_date date, method string, customer_id bigint, n_postings bigint, amount decimal(38,6)")
    return latest_by_key(spark, run.sink(), schema, keys).groupBy("pay_date", "method").agg(
        F.sum("n_postings").alias("n_postings"), F.round(F.sum("amount"), 2).cast("double").alias("amount"),
        F.count("customer_id").alias("n_customers"),
    )


HOURLY = ddl("window_start timestamp, n_postings bigint, amount double, n_invoices bigint, last_received_at timestamp")
HOURLY_PARTS = ddl(
    "window_start timestamp, invoice_id string, n_postings bigint, amount decimal(38,6), last_received_at timestamp"
)


def _hours(spark: SparkSession, sink: str) -> DataFrame:
    """Current hourly windows, summed up from their rows per invoice."""
    return latest_by_key(spark, sink, HOURLY_PARTS, ["window_start", "invoice_id"]).groupBy("window_start").agg(
        F.sum("n_postings").alias("n_postings"), F.round(F.sum("amount"), 2).cast("double").alias("amount"),
        F.count("invoice_id").alias("n_invoices"), F.max("last_received_at").alias("last_received_at"),
    )


def hourly_collections(spark: SparkSession, source: StreamSource, run: StreamRun, max_lag_hours: int = 2) -> DataFrame:
    """Hourly volume of postings that arrived within max_lag_hours of payment, per UTC hour of payment.

    The state keeps one row per hour window and invoice, so that a busy hour
    is spread over many rows; every batch upserts the rows it changed. A
    posting counts only if it arrives at most max_lag_hours after payment, so
    once the feed's arrival clock (the latest received_at consumed) passes a
    window's end by max_lag_hours, no later posting can reach it: such windows
    are appended once to the ``emitted`` sink. Returns the current table of
    all windows.
    """
    once = _once(spark, source, run)
    out = (
        once.where(PO.lag_micros() <= F.lit(max_lag_hours * PO.HOUR_MICROS))
        .groupBy(F.window("paid_at", "1 hour").alias("_window"), "invoice_id")
        .agg(
            F.count(F.lit(1)).alias("n_postings"),
            F.sum(money("amount")).cast("decimal(38,6)").alias("amount"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(F.col("_window.start").alias("window_start"), "invoice_id", "n_postings", "amount", "last_received_at")
    )
    sink, emitted = run.sink(), run.sink("emitted")
    close_after_us = (1 + max_lag_hours) * PO.HOUR_MICROS

    def process(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        clock = _sink_rows(spark, sink, HOURLY_PARTS).agg(F.max(F.unix_micros("last_received_at"))).first()[0]
        if clock is None:
            return
        closed = _hours(spark, sink).where(F.unix_micros("window_start") + F.lit(close_after_us) < F.lit(clock))
        before = _sink_rows(spark, emitted, HOURLY).where(F.col("batch_id") < batch_id)
        closed.join(before.select("window_start"), "window_start", "left_anti").write.mode("overwrite").parquet(
            f"{emitted}/batch_id={batch_id}"
        )

    _run(out, sink, run.checkpoint(), "update", writer=process)
    return _hours(spark, sink).drop("last_received_at")


def emitted_windows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Hourly windows emitted once final, each with the batch that emitted it."""
    return _sink_rows(spark, run.sink("emitted"), HOURLY).drop("last_received_at")


def watermark_windows(spark: SparkSession, source: StreamSource, run: StreamRun, delay: str = "2 hours") -> DataFrame:
    """Hourly windows of payment time, each emitted once when the watermark passes its end.

    The watermark trails the largest payment time seen by ``delay``, and
    moves between batches. A posting whose payment time was behind it a batch
    ago is dropped; one that arrives right after it moved may still count.
    Redeliveries are dropped within the same
    watermark, so their state is bounded too.
    """
    stream = source.read(spark).withWatermark("paid_at", delay).dropDuplicatesWithinWatermark(["posting_id"])
    out = stream.groupBy(F.window("paid_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_postings"), F.sum(money("amount")).alias("_amount")
    ).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_postings",
        F.round("_amount", 2).cast("double").alias("amount"),
    )
    _run(out, run.sink(), run.checkpoint(), "append")
    schema = ddl("window_start timestamp, window_end timestamp, n_postings bigint, amount double")
    return appended(spark, run.sink(), schema)


def late_postings(spark: SparkSession, source: StreamSource, run: StreamRun) -> DataFrame:
    once = _once(spark, source, run)
    out = PO.late_postings(once)
    _run(out, run.sink(), run.checkpoint(), "append")
    schema = ddl(
        "posting_id bigint, invoice_id string, amount double, paid_at timestamp, received_at timestamp, lateness_hours double"
    )
    return appended(spark, run.sink(), schema)


def unmatched_postings(
    spark: SparkSession, source: StreamSource, run: StreamRun, invoices: DataFrame
) -> DataFrame:
    """Suspense queue: postings with no invoice id, or one no invoice version carries."""
    once = _once(spark, source, run)
    known = materialize(
        spark, invoices.select("invoice_id").where(F.col("invoice_id").isNotNull()).distinct(), run.sink("known_invoices")
    )
    no_id = once.where(F.col("invoice_id").isNull()).withColumn("reason", F.lit("no_invoice_id"))
    unknown = once.where(F.col("invoice_id").isNotNull()).join(known, "invoice_id", "left_anti").withColumn(
        "reason", F.lit("unknown_invoice")
    )
    cols = ["posting_id", "invoice_id", "customer_id", "amount", "paid_at", "reason"]
    out = no_id.select(*cols).unionByName(unknown.select(*cols))
    _run(out, run.sink(), run.checkpoint(), "append")
    schema = ddl(
        "posting_id bigint, invoice_id string, customer_id bigint, amount double, paid_at timestamp, reason string"
    )
    return appended(spark, run.sink(), schema)


# --- settlement -----------------------------------------------------------------------

PAID = ddl("posting_id bigint, invoice_id string, amount double, paid_at timestamp")
SETTLED = ddl(
    "invoice_id string, customer_id bigint, amount double, paid_amount double, n_postings bigint, "
    "settled_at timestamp, overpaid double"
)


def settled_invoices(spark: SparkSession, source: StreamSource, run: StreamRun, current_invoices: DataFrame) -> DataFrame:
    """Invoices whose postings, in payment order, reach the invoice amount.

    Each batch stores its postings, settles the invoices they pay from all
    stored postings of those invoices, and appends to the ``settled`` sink the
    ones that had not been settled before: each invoice is emitted once, as it
    stood then. The postings of all invoices are stored, so payments made
    before an invoice is known count too. Returns every settled invoice as
    the stored postings show it now, with later payments and late arrivals.
    """
    inv = materialize(spark, current_invoices, run.sink("open_invoices"))
    store, settled = run.sink(), run.sink("settled")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("invoice_id").isNotNull()).select(*PAID.fieldNames()).write.mode("overwrite").parquet(
            f"{store}/batch_id={batch_id}"
        )
        stored = _sink_rows(spark, store, PAID)
        paid_now = stored.where(F.col("batch_id") == batch_id).select("invoice_id").distinct()
        before = _sink_rows(spark, settled, SETTLED).where(F.col("batch_id") < batch_id).select("invoice_id")
        open_now = paid_now.join(before, "invoice_id", "left_anti")
        PO.settled_invoices(inv, stored.join(open_now, "invoice_id", "left_semi")).write.mode("overwrite").parquet(
            f"{settled}/batch_id={batch_id}"
        )

    _run(_once(spark, source, run), store, run.checkpoint(), "append", writer=process)
    return PO.settled_invoices(inv, _sink_rows(spark, store, PAID))


def emitted_settlements(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Invoices as they stood when they became settled, each with the batch that emitted it."""
    return _sink_rows(spark, run.sink("settled"), SETTLED)


# --- double payments: band join against the stored postings ---------------------------

def double_payments(spark: SparkSession, source: StreamSource, run: StreamRun, max_gap_seconds: int = 600) -> DataFrame:
    """Pairs of postings paying one invoice with the same amount within the gap.

    Each micro-batch keeps its new postings (first copy only) in a store
    partitioned by payment date. New postings are band-joined with the
    stored postings of the same and adjacent dates, so a posting that
    arrives days late still meets its partner, and only dates the batch
    touches are read.
    """
    store = run.sink("postings")
    pairs = run.sink("pairs")
    cols = ["posting_id", "invoice_id", "amount", "paid_at", "received_at"]

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.where(F.col("invoice_id").isNotNull()).select(*cols)
        w = Window.partitionBy("posting_id").orderBy("received_at")
        b = b.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r").withColumn(
            "pay_date", utc_date("paid_at")
        )
        lo, hi = b.agg(F.min("pay_date"), F.max("pay_date")).first()
        if lo is None:
            return
        if exists(spark, store):
            stored = (
                spark.read.parquet(store)
                .where((F.col("batch_id") < batch_id) & F.col("pay_date").between(F.date_sub(F.lit(lo), 1), F.date_add(F.lit(hi), 1)))
                .select(*cols, "pay_date")
            )
        else:
            stored = spark.createDataFrame([], b.schema)
        new = b.join(stored.select("posting_id"), "posting_id", "left_anti").cache()
        new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id", "pay_date").parquet(store)
        # Only stored postings of an invoice and amount that the batch holds can pair with a new one
        both = stored.join(new.select("invoice_id", "amount").distinct(), ["invoice_id", "amount"], "left_semi").unionByName(new)
        found = PO.double_payments(both, max_gap_seconds)
        new_ids = new.select(F.col("posting_id").alias("_id"))
        touched = found.join(new_ids, found.first_posting_id == new_ids._id, "left_semi").unionByName(
            found.join(new_ids, found.second_posting_id == new_ids._id, "left_semi")
        ).distinct()
        touched.write.mode("overwrite").parquet(f"{pairs}/batch_id={batch_id}")
        new.unpersist()

    stream = _once(spark, source, run)
    _run(stream, pairs, run.checkpoint(), "append", writer=process)
    schema = ddl(
        "invoice_id string, first_posting_id bigint, second_posting_id bigint, amount double, gap_seconds bigint"
    )
    return appended(spark, pairs, schema).distinct()


# --- ready reminder queue kept current as payments arrive -----------------------------

def suppress_paid_reminders(spark: SparkSession, source: StreamSource, run: StreamRun, ready: DataFrame) -> DataFrame:
    """Ready reminders whose invoice is not yet fully paid.

    ``ready`` holds customer_id, invoice_id, amount, final_priority and
    final_channel of each ready recommendation. The stream keeps an exact paid
    total for every invoice, in the queue or not, so payments made before an
    invoice joins the queue count too. Each batch writes the queue as it then
    stands to the ``queue`` sink.
    """
    ready = materialize(spark, ready, run.sink("ready_queue"))
    totals = ddl("invoice_id string, paid decimal(38,6)")
    paid = _once(spark, source, run).where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.sum(money("amount")).cast("decimal(38,6)").alias("paid")
    )

    def queue() -> DataFrame:
        j = ready.join(latest_by_key(spark, run.sink(), totals, ["invoice_id"]), "invoice_id", "left")
        paid_so_far = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(38,6)"))
        return j.where(F.col("amount").isNull() | (paid_so_far < money("amount"))).select(
            "customer_id", "invoice_id", "amount", F.round(paid_so_far, 2).cast("double").alias("paid_so_far"),
            "final_priority", "final_channel",
        )

    def process(df: DataFrame, batch_id: int) -> None:
        _batch_writer(run.sink())(df, batch_id)
        _batch_writer(run.sink("queue"))(queue(), batch_id)

    _run(paid, run.sink(), run.checkpoint(), "update", writer=process)
    return queue()


# --- reminders that nobody answered ----------------------------------------------------

ANSWERS = ddl("invoice_id string, at timestamp")
UNANSWERED = ddl("send_id bigint, customer_id bigint, invoice_id string, channel string, sent_at timestamp, escalate_at timestamp")


def unanswered_reminders(
    spark: SparkSession, reminders: StreamSource, postings: StreamSource, notes: StreamSource, run: StreamRun, as_of: datetime, wait_hours: int = 72
) -> DataFrame:
    """Reminders that neither a payment nor a note about the invoice followed within wait_hours, as known at as_of.

    Each run takes in what is new in the three feeds, then appends the
    unanswered reminders to the ``queue`` sink that it does not hold yet. An
    answer may arrive long after it was given, even after its reminder went to
    the queue. The returned table is therefore judged anew from all that has
    arrived, and does not depend on the order of arrival.
    """
    paid = _once(spark, postings, run).where(F.col("amount") > 0).select("invoice_id", F.col("received_at").alias("at"))
    written = notes.read(spark).select("invoice_id", F.col("written_at").alias("at"))
    _run(paid.unionByName(written).where(F.col("invoice_id").isNotNull()), run.sink("answers"), run.checkpoint("answers"), "append")
    escalate_at = F.timestamp_micros(F.unix_micros("sent_at") + wait_hours * PO.HOUR_MICROS)
    sent = reminders.read(spark).where(F.col("invoice_id").isNotNull()).withColumn("escalate_at", escalate_at)
    _run(sent.select(*UNANSWERED.fieldNames()), run.sink("reminders"), run.checkpoint("reminders"), "append")

    answers = appended(spark, run.sink("answers"), ANSWERS).withColumnRenamed("invoice_id", "_invoice")
    due = appended(spark, run.sink("reminders"), UNANSWERED).where(F.col("escalate_at") <= F.lit(as_of)).dropDuplicates(["send_id"])
    in_time = (F.col("invoice_id") == F.col("_invoice")) & (F.col("at") > F.col("sent_at")) & (F.col("at") <= F.col("escalate_at"))
    unanswered = due.join(answers, in_time, "left_anti")
    queued = _sink_rows(spark, run.sink("queue"), UNANSWERED)
    runs = queued.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    unanswered.join(queued.select("send_id"), "send_id", "left_anti").select(*UNANSWERED.fieldNames()).write.mode("overwrite").parquet(
        f"{run.sink('queue')}/batch_id={runs}"
    )
    return unanswered


def queued_reminders(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Reminders sent to the escalation queue, each with the run that put it there."""
    return _sink_rows(spark, run.sink("queue"), UNANSWERED)
