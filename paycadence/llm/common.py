"""Reading tables, keeping intermediate results in the shared folder, and byte-level text helpers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paycadence.session import run_dir

BLANKS = b" \t\n\x0b\x0c\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, with Arrow batches to Python kept small enough for very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write df to a fresh folder that all executors share and read it back.

    Later steps then start from the written rows, also after executors are lost, and no step runs twice.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def rows_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of each batch, one tuple of arrays at a time; empty batches are skipped."""
    for batch in batches:
        if batch.num_rows:
            yield tuple(batch.column(batch.schema.get_field_index(n)) for n in names)
