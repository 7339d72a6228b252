"""Publishing, resuming, incremental upserts and batch export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from paycadence.operators import behavior as B
from paycadence.plans import pipeline
from paycadence.plans import queries as Q
from paycadence.plans.export import export_contact_batches
from paycadence.plans.incremental import apply_invoice_batches, apply_payment_batches, split_batches
from paycadence.plans.layers import Layers
from paycadence.operators.reminders import latest_invoice_versions
from paycadence.sources.sinks import PublishError, publish
from paycadence.sources.tables import MissingSourceError


def rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


def test_failed_check_keeps_the_previous_table(spark, scratch):
    path = f"{scratch}/table"
    publish(spark, spark.range(3), path)

    def refuse(staged):
        raise PublishError("refused")

    with pytest.raises(PublishError):
        publish(spark, spark.range(10), path, check=refuse)
    assert spark.read.parquet(path).count() == 3
    publish(spark, spark.range(5), path)
    assert spark.read.parquet(path).count() == 5


def test_missing_source_is_an_error(spark, scratch, tmp_path):
    with pytest.raises(MissingSourceError):
        Q.ingest_bronze(spark, str(tmp_path), scratch)


def test_ingest_copies_rows_unchanged(spark, sf001, scratch):
    report = {r.source: (r.n_rows, r.n_columns) for r in Q.ingest_bronze(spark, sf001, scratch).collect()}
    L = Layers(spark, sf001)
    assert report == {"instalment_payments": (L.raw_payments.count(), 8), "applicants": (L.raw_registry.count(), 46)}
    bronze = spark.read.parquet(f"{scratch}/bronze_payments")
    assert bronze.exceptAll(L.raw_payments).count() == 0 and L.raw_payments.exceptAll(bronze).count() == 0


def test_refresh_stops_then_resumes_to_the_same_tables(spark, sf001, scratch):
    from paycadence.session import run_dir

    with pytest.raises(PublishError):
        pipeline.refresh_all_layers(spark, sf001, scratch, fail_at="reminder_base")
    run = pipeline.open_run(spark, sf001, scratch)
    from paycadence.sources.sinks import exists

    assert exists(spark, run.path("indicators")) and not exists(spark, run.path("reminders"))
    resumed = {r.layer: r.n_rows for r in pipeline.refresh_all_layers(spark, sf001, scratch).collect()}
    fresh_dir = run_dir(spark, "fresh")
    fresh = {r.layer: r.n_rows for r in pipeline.refresh_all_layers(spark, sf001, fresh_dir).collect()}
    assert resumed == fresh and list(resumed) == pipeline.LAYER_ORDER
    a = spark.read.parquet(f"{scratch}/recommendations")
    b = spark.read.parquet(f"{fresh_dir}/recommendations")
    same_rows(rows(a, ["processed_at"]), rows(b, ["processed_at"]))


def test_single_layer_job_equals_the_lazy_layer(spark, sf001, scratch):
    out = Q.customer_behavior(spark, sf001, scratch)
    same_rows(rows(out), rows(Layers(spark, sf001).behavior))
    stamps = spark.read.parquet(f"{scratch}/behavior").select(F.count_distinct("processed_at")).first()[0]
    assert stamps == 1


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_incremental_behavior_equals_full_recompute(spark, odd, scratch, order):
    raw = Layers(spark, odd).raw_payments
    batches = split_batches(raw, 3, "p")
    out = apply_payment_batches(spark, scratch, [batches[i] for i in order])
    full = B.customer_behavior(Layers(spark, odd).payments_full)
    same_rows(rows(out.select(*full.columns)), rows(full))
    again = apply_payment_batches(spark, scratch, batches[:1])
    same_rows(rows(again.select(*full.columns)), rows(full))


def test_invoice_upsert_ignores_order_and_repeats(spark, odd, scratch):
    feed = Layers(spark, odd).raw_invoices
    batches = split_batches(feed, 4, "i")
    out = apply_invoice_batches(spark, scratch, [batches[3], batches[1], batches[0], batches[2], batches[1]])
    same_rows(rows(out), rows(latest_invoice_versions(feed)))


def test_export_replaces_only_its_own_folders(spark, sf001, scratch):
    rec = Layers(spark, sf001).recommendations_full
    stray = spark.createDataFrame([(1, "X", "low", "gentle_reminder", "m")], "customer_id bigint, invoice_id string, final_priority string, final_action string, message string")
    stray.write.parquet(f"{scratch}/final_channel=fax/due_date=2020-01-01")
    first = export_contact_batches(rec, scratch)
    second = export_contact_batches(rec, scratch)
    same_rows(rows(first), rows(second))
    written = spark.read.parquet(scratch)
    assert written.where(F.col("final_channel") == "fax").count() == 1
    n_ready = rec.where(F.col("automation_status") == "ready").count()
    assert written.where(F.col("final_channel") != "fax").count() == n_ready
