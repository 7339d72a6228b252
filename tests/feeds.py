"""Replays a table of postings as a feed, for the stream tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycadence.streaming.postings import StreamSource


def land_in_arrival_order(
    postings: DataFrame, folder: str, n_files: int, only: Sequence[int] | None = None
) -> StreamSource:
    """Write postings as n_files files in received_at order, one file per trigger.

    Files are written one after another, so their modification times follow
    arrival order and a file stream replays the feed as it arrived. ``only``
    writes just the listed files, to land a feed in several steps.
    """
    bounds = postings.select(F.percentile_approx(F.unix_micros("received_at"), [i / n_files for i in range(1, n_files)], 1000)).first()[0]
    edges = [None] + list(bounds or []) + [None]
    us = F.unix_micros("received_at")
    for i in range(n_files):
        if only is not None and i not in only:
            continue
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (us > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (us <= F.lit(edges[i + 1]))
        staging = f"{folder}/_staging/batch-{i:05d}"
        postings.where(cond).coalesce(1).write.mode("overwrite").parquet(staging)
        _move_single_file(postings.sparkSession, staging, f"{folder}/batch-{i:05d}.parquet")
    return StreamSource(folder, "batch-*.parquet", max_files_per_trigger=1)


def _move_single_file(spark: SparkSession, written_dir: str, target: str) -> None:
    """Rename the one data file of a freshly written folder to target, so it lands whole."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(written_dir)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [st.getPath() for st in fs.listStatus(src) if st.getPath().getName().endswith(".parquet")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {written_dir}, found {len(parts)}")
    fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target))
    fs.delete(src, True)
