"""Column builders shared by every stage.

All of them return plain Spark Column expressions, so they stay inside
whole-stage code generation and compose into one projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: str | Column) -> Column:
    """Round a double to 2 places, half away from zero, on its binary value.

    ``round(x * 100) / 100`` is used instead of ``round(x, 2)`` because the
    latter rounds the shortest decimal rendering (1.005 -> 1.01) while the
    binary value of 1.005 lies below the midpoint.
    """
    return F.round(col(x) * F.lit(100.0), 0) / F.lit(100.0)


def money(x: str | Column) -> Column:
    """An amount as an exact decimal, so that sums do not depend on order."""
    return col(x).cast(MONEY)


def money_sum(x: str | Column) -> Column:
    """Exact sum of a double amount column, rounded half away from zero to 2 places."""
    return F.round(F.sum(money(x)), 2).cast("double")


def round_money(x: str | Column) -> Column:
    """Round an exact decimal expression to 2 places and return a double."""
    return F.round(col(x), 2).cast("double")


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double; null when den is 0 or null."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def first_match(cases: Sequence[tuple[Column, str | Column]], default: str | Column | None = None) -> Column:
    """An ordered rule list: the first condition that holds wins, null never matches."""
    out = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(default))
    return out


def band_upper(x: str | Column, edges: Sequence[float], labels: Sequence[str], missing: str) -> Column:
    """Band with the upper edge included: x <= edges[i] gives labels[i]."""
    c = col(x)
    cases = [(c.isNull(), missing)] + [(c <= e, lab) for e, lab in zip(edges, labels)]
    return first_match(cases, labels[len(edges)])


def band_lower(x: str | Column, edges: Sequence[float], labels: Sequence[str], missing: str) -> Column:
    """Band with the lower edge included: x < edges[i] gives labels[i]."""
    c = col(x)
    cases = [(c.isNull(), missing)] + [(c < e, lab) for e, lab in zip(edges, labels)]
    return first_match(cases, labels[len(edges)])


def recode(x: str | Column, mapping: dict, default: str | None) -> Column:
    """Exact lookup of a value in a literal map; unmapped or null gives the default."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), col(x))
    return looked if default is None else F.coalesce(looked, F.lit(default))


def snake_label(x: str | Column) -> Column:
    """Lower case with each run of non-alphanumerics turned into '_'."""
    return F.regexp_replace(F.lower(col(x)), "[^a-z0-9]+", "_")


def clean_text(x: str | Column) -> Column:
    """Null to '', surrounding white space (tabs included) removed, lower case."""
    return F.lower(F.regexp_replace(F.coalesce(col(x).cast("string"), F.lit("")), r"^\s+|\s+$", ""))


def stable_hash(x: str | Column) -> Column:
    """First 8 hex digits of the MD5 of the decimal text of x, as an unsigned number."""
    return F.conv(F.substring(F.md5(col(x).cast("string")), 1, 8), 16, 10).cast("bigint")


def parse_boolean(x: str | Column, dtype: str) -> Column:
    """Interpret a flag column of any type as a boolean; null is false.

    Booleans stay, numbers are true only when equal to 1, and text is true
    when its trimmed lower case is one of the accepted words.
    """
    c = col(x)
    if dtype == "boolean":
        return F.coalesce(c, F.lit(False))
    if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype.startswith("decimal"):
        return F.coalesce(c.cast("double") == F.lit(1.0), F.lit(False))
    words = ["1", "true", "sim", "s", "yes", "y", "eligible"]
    return F.coalesce(clean_text(c).isin(words), F.lit(False))


def format_money(x: str | Column) -> Column:
    """Brazilian money text, 'R$ 1.234,50'; 'not informed' when null."""
    txt = F.translate(F.format_number(col(x), 2), ",.", ".,")
    return F.coalesce(F.concat(F.lit("R$ "), txt), F.lit("not informed"))


def period_of_day(day: str | Column, length: int = 30) -> Column:
    """Index of the length-day period holding a day offset: floor(day / length)."""
    return F.floor(col(day) / F.lit(float(length))).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def any_null_count(columns: Iterable[str | Column]) -> Column:
    """Number of null values among the given columns."""
    out = F.lit(0)
    for c in columns:
        out = out + col(c).isNull().cast("int")
    return out
