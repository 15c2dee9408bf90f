"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time is valid only in this exact layout, optionally with a fraction of a second.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

# Leading or trailing white space: ASCII controls, the next-line mark and every Unicode space separator.
EDGE_SPACE_PATTERN = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, strict: bool = True) -> Column:
    """Text to ``timestamp_ntz``; unreadable text becomes null.

    Strict parsing accepts only ``YYYY-MM-DD HH:MM:SS`` with an optional
    fraction, naming a real date and time. Lenient parsing accepts whatever
    Spark's cast accepts, but still requires a full date.
    """
    c = col_of(c)
    guard = c.rlike(STRICT_TIME_PATTERN) if strict else c.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}")
    return F.when(guard, c.try_cast("timestamp_ntz"))


def nan_to_null(c: str | Column) -> Column:
    """NaN is a missing value: make it SQL NULL so aggregates and comparisons skip it."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, floating: bool) -> Column:
    c = col_of(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included; inner spacing and case are kept."""
    return F.regexp_replace(col_of(c), EDGE_SPACE_PATTERN, "")


def stable_hash(salt: str, key: str | Column) -> Column:
    """A repeatable 60-bit hash of ``salt:key``.

    Depends only on the key, never on partitioning or task order, so samples
    and splits drawn from it are the same under any layout. The first 15 hex
    digits of an MD5 digest, as a non-negative BIGINT.
    """
    text = F.concat(F.lit(f"{salt}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def right_closed_bins(c: str | Column, edges: list[tuple[float, float, str]], default: str | None = None) -> Column:
    """Label ``c`` by the first bin ``(lo, hi]`` that holds it (right-closed, like ``pandas.cut``)."""
    c = col_of(c)
    expr = None
    for lo, hi, label in edges:
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def severe_flag(severity: str | Column = "Severity") -> Column:
    """1 when severity is 3 or 4, else 0 (a missing severity is not severe)."""
    return F.when(col_of(severity) >= 3, 1).otherwise(0)


def severity_group(severity: str | Column = "Severity") -> Column:
    return F.when(col_of(severity) >= 3, F.lit("Severe (3-4)")).otherwise(F.lit("Mild (1-2)"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock difference in fractional minutes (no time-zone or daylight-saving shift)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(60_000_000.0)


def plain_number_text(c: str | Column) -> Column:
    """A number as shortest plain decimal text: 2.0 -> '2', 0.25 -> '0.25', no exponent."""
    c = col_of(c)
    as_dec = c.try_cast("decimal(38,12)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_dec, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(trimmed, c.cast("string"))
