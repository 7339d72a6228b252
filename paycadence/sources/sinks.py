"""Writing and publishing tables.

A table is published by writing it next to its final path and renaming it
into place, so readers see either the old table or the complete new one.
The old table is moved aside first, restored if the swap fails, and kept
beside the new one (``<path>.previous-<token>``) for rollback.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def with_lineage(df: DataFrame, source: str, processed_at: datetime | Column | None = None) -> DataFrame:
    """Stamp the source name and one processing time on every row."""
    at = F.current_timestamp() if processed_at is None else processed_at
    at = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return df.withColumn("source", F.lit(source)).withColumn("processed_at", at)


def write_table(df: DataFrame, path: str, compression: str | None = None, partition_by: list[str] | None = None):
    """Overwrite a Parquet table."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class PublishError(RuntimeError):
    """A table failed its checks and was not published."""


def publish(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    compression: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write df to a staging path, check it there, then swap it in at path.

    ``check`` receives the staged table and raises to stop the publish; the
    previous table at path is then left untouched. Returns the published table.
    """
    token = uuid.uuid4().hex[:12]
    staging = f"{path}.staging-{token}"
    write_table(df, staging, compression)
    staged = spark.read.parquet(staging)
    if check is not None:
        check(staged)
    fs, final = _fs(spark, path)
    _, staged_path = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    aside = jvm.org.apache.hadoop.fs.Path(f"{path}.previous-{token}")
    had_old = fs.exists(final)
    if had_old and not fs.rename(final, aside):
        raise PublishError(f"could not move the previous table aside: {path}")
    if not fs.rename(staged_path, final):
        if had_old:
            fs.rename(aside, final)
        raise PublishError(f"could not publish {path}")
    return spark.read.parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: written under a side name, then renamed into place.

    An existing file is never replaced; that raises instead.
    """
    fs, final = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
