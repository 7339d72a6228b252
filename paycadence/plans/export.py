"""Sending batches for the messaging systems: one folder per channel and due date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMNS = ["customer_id", "invoice_id", "final_priority", "final_action", "message"]


def export_contact_batches(recommendations_full: DataFrame, out_dir: str) -> DataFrame:
    """Write ready recommendations partitioned by (final_channel, due_date).

    Dynamic partition overwrite replaces exactly the channel and date folders
    this run writes and leaves every other folder alone, so a rerun swaps its
    own batches. Returns one row per batch written with its row count.
    """
    ready = recommendations_full.where(F.col("automation_status") == "ready").select(
        "final_channel", "due_date", *BATCH_COLUMNS
    )
    (
        ready.hint("rebalance", F.col("final_channel"), F.col("due_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("final_channel", "due_date")
        .parquet(out_dir)
    )
    return ready.groupBy("final_channel", "due_date").agg(F.count(F.lit(1)).alias("n_rows"))
