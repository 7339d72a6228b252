"""Tables of several files, drifted sources, and second runs in the same folder."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from paycadence.plans import pipeline, queries
from paycadence.sources.sinks import PublishError, exists, write_table
from paycadence.sources.tables import SchemaDriftError, read_source, table_path


def copy(spark, source: str, target: str, *names: str) -> None:
    for name in names:
        spark.read.parquet(table_path(source, name)).repartition(3).write.parquet(table_path(target, name))


def rows(df):
    return sorted(map(tuple, df.drop("batch_id").collect()), key=str)


@pytest.mark.parametrize("job", ["stream_dedupe_postings", "stream_invoice_paid_totals", "stream_late_postings"])
def test_streams_read_tables_of_several_files(spark, sf001, scratch, job):
    copy(spark, sf001, scratch, "payment_postings", "open_invoices")
    many, one = getattr(queries, job)(spark, scratch), getattr(queries, job)(spark, sf001)
    assert one.count() > 0 and rows(many) == rows(one)


def test_drifted_columns_raise(spark, sf001, scratch):
    raw = read_source(spark, sf001, "instalment_payments").limit(5)
    raw.withColumnRenamed("AMT_PAYMENT", "PAID").write.parquet(table_path(f"{scratch}/renamed", "instalment_payments"))
    raw.withColumn("more", F.lit(1)).write.parquet(table_path(f"{scratch}/added", "instalment_payments"))
    with pytest.raises(SchemaDriftError, match="missing columns .'AMT_PAYMENT'., unexpected columns .'PAID'."):
        read_source(spark, f"{scratch}/renamed", "instalment_payments")
    with pytest.raises(SchemaDriftError, match="more"):
        read_source(spark, f"{scratch}/added", "instalment_payments")


def test_another_date_or_source_takes_another_folder(spark, sf001, scratch):
    first = pipeline.open_run(spark, sf001, scratch, date(2026, 3, 2))
    assert pipeline.open_run(spark, sf001, scratch, date(2026, 3, 2)) == first
    later = pipeline.open_run(spark, sf001, scratch, date(2026, 2, 1))
    assert later.as_of == date(2026, 2, 1) and later.work_dir != first.work_dir
    assert pipeline.open_run(spark, sf001, scratch, date(2026, 2, 1)) == later


def test_upserts_take_in_new_files(spark, sf001, scratch):
    raw = read_source(spark, sf001, "instalment_payments")
    path = table_path(scratch, "instalment_payments")
    raw.where("SK_ID_CURR % 2 = 0").coalesce(1).write.parquet(path)
    half = queries.incremental_behavior_upsert(spark, scratch, f"{scratch}/run").agg(F.sum("n_rows")).first()[0]
    raw.where("SK_ID_CURR % 2 != 0 OR SK_ID_CURR IS NULL").coalesce(1).write.mode("append").parquet(path)
    whole = queries.incremental_behavior_upsert(spark, scratch, f"{scratch}/run").agg(F.sum("n_rows")).first()[0]
    assert half < whole == raw.count()


@pytest.mark.parametrize(
    "job, source", [("incremental_behavior_upsert", "instalment_payments"), ("latest_invoice_versions", "open_invoices")]
)
def test_upserts_take_many_files_in_few_steps(spark, sf001, scratch, job, source):
    raw, path = read_source(spark, sf001, source), table_path(scratch, source)
    early, late = raw.randomSplit([0.5, 0.5], seed=1)
    steps = []
    for part in (early, late):
        part.repartition(5).write.mode("append").parquet(path)
        found = rows(getattr(queries, job)(spark, scratch, f"{scratch}/run"))
        versions = f"{scratch}/run/{'history-0/' if source == 'instalment_payments' else ''}versions"
        steps.append(spark.read.parquet(versions).select("seq").distinct().count())
    assert steps == [3, 6] and found == rows(getattr(queries, job)(spark, sf001))


def test_upserts_start_again_when_files_change(spark, sf001, scratch):
    raw = read_source(spark, sf001, "instalment_payments")
    path = table_path(scratch, "instalment_payments")
    upserted = lambda: queries.incremental_behavior_upsert(spark, scratch, f"{scratch}/run", n_batches=1).agg(F.sum("n_rows")).first()[0]
    raw.limit(600).coalesce(1).write.parquet(path)
    assert upserted() == 600
    raw.limit(500).repartition(2).write.mode("overwrite").parquet(path)
    assert upserted() == 500
    raw.limit(500).coalesce(1).write.mode("overwrite").parquet(path)
    assert upserted() == upserted() == 500


def test_a_failing_report_keeps_the_published_table(spark, sf001, scratch):
    run = pipeline.open_run(spark, sf001, scratch)
    write_table(spark.range(3), run.path("t"))

    def report(staged):
        raise PublishError("report failed")

    with pytest.raises(PublishError):
        pipeline._publish_layer(run, "t", spark.range(5), lambda staged: None, report)
    assert run.read("t").count() == 3 and not exists(spark, run.path("t_checks"))


def test_quarantined_rows_are_stored_apart(spark, sf001, scratch):
    total = queries.quarantine_payments(spark, sf001, scratch).count()
    parts = [spark.read.parquet(f"{scratch}/is_quarantined={x}") for x in ("true", "false")]
    assert sum(p.count() for p in parts) == total == read_source(spark, sf001, "instalment_payments").count()
    assert parts[1].where("reason is not null").count() == 0
