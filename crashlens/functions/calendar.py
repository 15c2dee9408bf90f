"""Calendar and time-of-day features of a timestamp column.

Weekdays count from Monday = 0. Day and month names are full English names.
Hour bins are right-closed, as in the original analysis, and "night" has
three definitions that serve different reports; all three are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.columns import col_of, right_closed_bins


def weekday_index(ts: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(col_of(ts))


def day_name(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "EEEE")


def month_name(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "MMMM")


def part_of_day(hour: str | Column) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night 21-4."""
    return right_closed_bins(
        hour, [(4, 11, "Morning"), (11, 16, "Afternoon"), (16, 20, "Evening")], default="Night"
    ).alias("part_of_day")


def time_bin(hour: str | Column) -> Column:
    """Night 0-5, Morning 6-11, Afternoon 12-17, Evening 18-23 (null hour stays null)."""
    return right_closed_bins(hour, [(-1, 5, "Night"), (5, 11, "Morning"), (11, 17, "Afternoon"), (17, 23, "Evening")])


def season(month: str | Column) -> Column:
    """Winter 12-2, Spring 3-5, Summer 6-8, Fall 9-11."""
    return right_closed_bins(month, [(2, 5, "Spring"), (5, 8, "Summer"), (8, 11, "Fall")], default="Winter")


def cyclical(x: str | Column, period: float) -> tuple[Column, Column]:
    angle = F.lit(2 * math.pi) * col_of(x) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def flag(cond: Column) -> Column:
    """A 0/1 tinyint flag; a comparison on a missing value gives 0."""
    return F.when(cond, 1).otherwise(0).cast("tinyint")
