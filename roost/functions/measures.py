"""Business measures and exact rounding rules used by the marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NIGHTS_PER_MONTH = 30
MONTHS_PER_YEAR = 12
WEEKS_PER_YEAR = 52


def stay_nights(availability_30: Column) -> Column:
    """Booked nights of the next 30 days: 30 minus the free nights (not clamped)."""
    return F.lit(NIGHTS_PER_MONTH) - availability_30


def estimated_revenue(price: Column, availability_30: Column) -> Column:
    """Stay nights times nightly price, kept exact as a decimal."""
    return stay_nights(availability_30) * price


def annualize(monthly: Column) -> Column:
    return monthly * F.lit(MONTHS_PER_YEAR)


def month_start(d: Column) -> Column:
    """First day of the date's month (a date, not a timestamp)."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """``yyyy-MM`` text of the date's month."""
    return F.date_format(d, "yyyy-MM")


def as_double(c: Column) -> Column:
    return c.cast(T.DoubleType())


def mean_of(c: Column) -> Column:
    """Exact mean as a double: decimal sum divided by the count; null if no values."""
    return F.try_divide(as_double(F.sum(c)), F.count(c))


def median_of_money(c: Column) -> Column:
    """Interpolated median of a decimal(18,2) column.

    Computed on whole cents so that interpolation is exact, then scaled back,
    which keeps results identical across engines. The percentile buffer holds one
    entry per distinct price of a group, so a hot group costs its distinct prices,
    not its rows, and partial aggregation merges map-side.
    """
    cents = (c * F.lit(100)).cast(T.LongType())
    return F.percentile(cents, F.lit(0.5)) / F.lit(100.0)


def round_percent(num: Column, den: Column) -> Column:
    """round(100 * num / den, 2), half away from zero, for integer counts.

    Integer arithmetic gives the exact rounding: floor((20000|n| + |d|) / 2|d|) / 100,
    signed like n / d. Null when den is null or 0.
    """
    n = num.cast(T.LongType())
    d = den.cast(T.LongType())
    magnitude = truncated_div(F.abs(n) * F.lit(20000) + F.abs(d), F.abs(d) * F.lit(2))
    exact = (magnitude * (F.signum(n) * F.signum(d)).cast(T.LongType())).cast(T.DoubleType()) / F.lit(100.0)
    return F.when(d.isNotNull() & (d != 0), exact)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(as_double(num) / as_double(den))


def pct_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100 as a double; null when prev is null or 0."""
    return F.when(prev.isNotNull() & (prev != 0), as_double(cur - prev) / as_double(prev) * F.lit(100.0))


def truncated_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero, like SQL ``div`` on integers."""
    return ((a - a % b) / b).cast(T.LongType())


def pct_change_truncated(cur: Column, prev: Column) -> Column:
    """100 * ((cur - prev) integer-divided by prev), truncated toward zero.

    The two counts are divided as integers before scaling, so a rise from 100 to
    150 gives 0 and a fall from 100 to 50 gives 0. Null when prev is null or 0.
    """
    delta = (cur - prev).cast(T.LongType())
    return F.when(prev.isNotNull() & (prev != 0), as_double(truncated_div(delta, prev.cast(T.LongType())) * F.lit(100)))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both values are present.

    Null with fewer than two complete pairs or when either variance is zero,
    where the built-in ``corr`` would fail under ANSI mode.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, as_double(x))
    ys = F.when(both, as_double(y))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
