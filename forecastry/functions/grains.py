"""Calendar grains as Spark column expressions.

Every series is indexed by an integer period number ``t`` so that the
forecaster can work with plain arithmetic.  Gaps in a series stay gaps: ``t``
is a calendar index, never a row number.

| grain     | period start        | t                                  | season length |
|-----------|---------------------|------------------------------------|---------------|
| daily     | the day             | days since 1970-01-01              | 7             |
| weekly    | Monday of the week  | whole weeks since Monday 1970-01-05 | 52            |
| monthly   | first of the month  | 12 * year + month - 1              | 12            |
| quarterly | first of quarter    | 4 * year + quarter - 1             | 4             |
| yearly    | January 1           | year                               | 1             |
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("daily", "weekly", "monthly", "quarterly", "yearly")
SEASON_LENGTH = {"daily": 7, "weekly": 52, "monthly": 12, "quarterly": 4, "yearly": 1}
# Months per period for the month-based grains, days per period for the others.
MONTHS_PER_PERIOD = {"monthly": 1, "quarterly": 3, "yearly": 12}
DAYS_PER_PERIOD = {"daily": 1, "weekly": 7}


def normalise_grain(grain: str) -> str:
    g = (grain or "").strip().lower()
    if g not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")
    return g


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(d, grain: str) -> Column:
    """Start date of the period that contains date ``d``."""
    d = F.to_date(_as_col(d))
    g = normalise_grain(grain)
    if g == "daily":
        return d
    if g == "weekly":
        # dayofweek: Sunday = 1 ... Saturday = 7; step back to Monday.
        return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
    if g == "monthly":
        return F.trunc(d, "month")
    if g == "quarterly":
        return F.trunc(d, "quarter")
    return F.trunc(d, "year")


def period_index(d, grain: str) -> Column:
    """Integer calendar index ``t`` of the period holding date ``d``."""
    d = F.to_date(_as_col(d))
    g = normalise_grain(grain)
    if g == "daily":
        return F.datediff(d, F.lit("1970-01-01").cast("date")).cast("long")
    if g == "weekly":
        return F.floor(F.datediff(d, F.lit("1970-01-05").cast("date")) / F.lit(7)).cast("long")
    if g == "monthly":
        return (F.year(d) * 12 + F.month(d) - 1).cast("long")
    if g == "quarterly":
        return (F.year(d) * 4 + F.quarter(d) - 1).cast("long")
    return F.year(d).cast("long")


def add_periods(d, grain: str, h) -> Column:
    """Date ``h`` periods after period start ``d``, added in one step."""
    d = F.to_date(_as_col(d))
    h = _as_col(h) if not isinstance(h, int) else F.lit(h)
    g = normalise_grain(grain)
    if g in DAYS_PER_PERIOD:
        return F.date_add(d, (h * F.lit(DAYS_PER_PERIOD[g])).cast("int"))
    return F.add_months(d, (h * F.lit(MONTHS_PER_PERIOD[g])).cast("int"))


def by_grain(grain_col, build) -> Column:
    """CASE over a grain column: ``build(grain)`` gives each branch."""
    grain_col = _as_col(grain_col)
    expr = None
    for g in GRAINS:
        cond = grain_col == F.lit(g)
        expr = F.when(cond, build(g)) if expr is None else expr.when(cond, build(g))
    return expr


def period_start_by(d, grain_col) -> Column:
    return by_grain(grain_col, lambda g: period_start(d, g))


def period_index_by(d, grain_col) -> Column:
    return by_grain(grain_col, lambda g: period_index(d, g))


def season_length_by(grain_col) -> Column:
    return by_grain(grain_col, lambda g: F.lit(SEASON_LENGTH[g]))


def add_periods_by(d, grain_col, h) -> Column:
    return by_grain(grain_col, lambda g: add_periods(d, g, h))
