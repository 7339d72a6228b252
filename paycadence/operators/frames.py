"""Generic table operators used when conforming tables from other systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycadence.functions.expr import parse_boolean


def conform_columns(df: DataFrame, spec: Mapping[str, Sequence[str]], dtype: Mapping[str, str] | None = None) -> DataFrame:
    """Add one column per spec entry from the first alias that exists as a column.

    Aliases are resolved against the schema while building the plan; when
    none exists the column is added as all null. This is not a per-row
    coalesce: an existing alias is taken even where it holds nulls.
    """
    dtype = dtype or {}
    existing = set(df.columns)
    out = []
    for name, aliases in spec.items():
        src = next((a for a in aliases if a in existing), None)
        c = F.col(src) if src is not None else F.lit(None)
        if name in dtype:
            c = c.cast(dtype[name])
        out.append(c.alias(name))
    keep = [F.col(c) for c in df.columns if c not in spec]
    return df.select(*keep, *out)


def normalize_percent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce to numbers and put fractions on a 0-100 scale.

    A column whose maximum is at most 1.5 is taken to be a fraction and
    multiplied by 100. The maxima of all columns come from one aggregate
    whose single row is broadcast back, so the table is scanned once more,
    not once per column.
    """
    if not columns:
        return df
    nums = df.select(*[F.col(c) for c in df.columns if c not in columns],
                     *[F.col(c).try_cast("double").alias(c) for c in columns])
    maxima = nums.agg(*[F.max(c).alias(f"_max_{i}") for i, c in enumerate(columns)])
    joined = nums.crossJoin(F.broadcast(maxima))
    scaled = [
        F.when(F.col(f"_max_{i}") <= 1.5, F.col(c) * F.lit(100.0)).otherwise(F.col(c)).alias(c)
        for i, c in enumerate(columns)
    ]
    return joined.select(*[F.col(c) for c in df.columns if c not in columns], *scaled).select(*df.columns)


def booleans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse flag columns of any type into booleans (null is false)."""
    types = dict(df.dtypes)
    return df.select(
        *[parse_boolean(c, types[c]).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under an explicit order.

    Implemented as a grouped min over a sort key, which Spark aggregates
    partially before the shuffle, so a key with very many rows is not
    collected into one task the way a window would.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)])
    picked = F.min_by(F.struct(*others), sort_key)
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def count_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct keys, as a one-row report (a null key counts as a repeat)."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("n_repeated"))


def append_aligned(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name: missing columns become null, extra ones are dropped."""
    types = dict(df.dtypes)
    aligned = rows.select(
        *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c)
            for c in df.columns
        ]
    )
    return df.unionByName(aligned)


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Ordered projection that skips names the table does not have."""
    have = set(df.columns)
    return df.select(*[n for n in names if n in have])
