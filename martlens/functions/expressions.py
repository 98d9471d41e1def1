"""Column expressions shared by the metrics: exact ratios, months, labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Operands of ``ratio`` are widened to this type.  Dividing two decimal(20, 2)
# values keeps 18 fractional digits, so rounding to 2, 3 or 4 places afterwards
# is exact for any realistic operands; dividing wider sums directly would keep
# only 6 digits and round twice.
RATIO_OPERAND = DecimalType(20, 2)

# Buyer labels by distinct order count.
ONE_TIME = "One-time"
REPEAT = "Repeat"

# Repeat-timing buckets as (largest gap in days, label); the last bucket is open.
# The labels use an en dash (U+2013).
REPEAT_BUCKETS: tuple[tuple[int | None, str], ...] = (
    (7, "0–7 days"),
    (30, "8–30 days"),
    (60, "31–60 days"),
    (None, "60+ days"),
)


def ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` computed exactly and rounded half away from zero.

    The result is ``decimal(38, places)``.  A null operand gives null; a
    non-null numerator over a zero denominator raises under ANSI mode.
    """
    num = numerator.cast(RATIO_OPERAND)
    if scale != 1:
        num = (num * F.lit(scale)).cast(RATIO_OPERAND)
    quotient = num / denominator.cast(RATIO_OPERAND)
    return F.round(quotient, places).cast(DecimalType(38, places))


def whole_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` of whole numbers, rounded half away from zero, as ``decimal(38, places)``.

    Whole-number division keeps this exact where products of counts and amounts in
    cents outgrow the operands of ``ratio``.  The denominator is positive.
    """
    units = F.abs(numerator).cast("decimal(38,0)") * F.lit(10**places).cast("decimal(38,0)")
    divisor = denominator.cast("decimal(38,0)")
    rounded = F.call_function("div", units * 2 + divisor, divisor * 2)
    signed = F.when(numerator < 0, -rounded).otherwise(rounded)
    return (signed.cast("decimal(19,0)") / F.lit(10**places).cast(DecimalType(places + 1, 0))).cast(DecimalType(38, places))


def purchase_date(timestamp: Column) -> Column:
    """Calendar date of a timestamp without time zone."""
    return F.to_date(timestamp)


def month_start(date_or_timestamp: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(date_or_timestamp), "month")


def month_start_midnight(date_or_timestamp: Column) -> Column:
    """Midnight of the first day of the calendar month, without time zone."""
    return month_start(date_or_timestamp).cast("timestamp_ntz")


def month_index(date: Column) -> Column:
    """Months since year 0, so differences count calendar months exactly."""
    return F.year(date) * 12 + F.month(date)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one time without zone to another."""
    return ((end - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def utc_instant(timestamp: Column) -> Column:
    """A time without zone as an instant in UTC, whatever the session's zone, for event-time columns."""
    return F.timestamp_micros(micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), timestamp))


def customer_type_label(order_count: Column) -> Column:
    """``One-time`` for exactly one distinct order, ``Repeat`` otherwise (zero included)."""
    return F.when(order_count == 1, F.lit(ONE_TIME)).otherwise(F.lit(REPEAT))


def repeat_bucket_label(gap_days: Column, buckets=REPEAT_BUCKETS) -> Column:
    """Label of the timing bucket holding a gap in days; the first match wins."""
    expr = None
    for upper, label in buckets:
        if upper is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            break
        cond = gap_days <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
