"""Row replication that stays balanced when one group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 10_000


def replicate(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Emit each row count_col times (rows with a count below 1 vanish).

    Counts are cut into chunks that a round-robin shuffle spreads over tasks,
    so a group holding a large share of the data is not regenerated by one
    task.
    """
    n = F.col(count_col)
    return (
        df.where(n >= 1)
        .withColumn("_c", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("int"))))
        .withColumn("_size", F.least(F.lit(chunk), (n - F.col("_c") * chunk).cast("int")))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_size"))))
        .drop("_c", "_size", "_i")
    )
