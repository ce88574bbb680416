"""Scalar column helpers.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that reverse an earlier sale; their amounts arrive positive.
REVERSAL_TYPES = ("refund", "chargeback")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_country_code(c) -> Column:
    """Trim, upper-case, and turn the empty string into NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def normalize_label(c) -> Column:
    """Trim, replace each remaining space with '_', lower-case ('Paid Social' -> paid_social)."""
    return F.lower(F.replace(F.trim(_col(c)), F.lit(" "), F.lit("_")))


def blank_to_null(c) -> Column:
    """Trim and turn the empty string into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def signed_amount(transaction_type, amount) -> Column:
    """Negate the amount of refunds and chargebacks; any other type, NULL included, is unchanged."""
    t = _col(transaction_type)
    a = _col(amount)
    return F.when(t.isin(*REVERSAL_TYPES), -a).otherwise(a)


def revision_stamp(floor: int = 3, override: int | None = None) -> Column:
    """Constant revision marker stamped on the platform table.

    The floor must be a positive integer and an override may not fall below it.
    """
    if not isinstance(floor, int) or isinstance(floor, bool) or floor <= 0:
        raise ValueError(f"revision floor must be a positive integer, got {floor!r}")
    value = floor
    if override is not None:
        if not isinstance(override, int) or isinstance(override, bool) or override < floor:
            raise ValueError(f"revision override {override!r} is below the floor {floor}")
        value = override
    return F.lit(value).cast("decimal(9,0)")


def to_utc(ts, source_tz: str) -> Column:
    """Wall-clock time in ``source_tz`` to UTC wall-clock time, daylight-saving aware.

    A time in the repeated autumn hour takes the earlier instant; a time in the
    skipped spring hour uses the offset in force before the change.
    """
    return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), _col(ts))


def legacy_sku_id(c) -> Column:
    """The pre-migration SKU id: every 'SKU' becomes 'SK-'."""
    return F.replace(_col(c), F.lit("SKU"), F.lit("SK-"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def week_start(c) -> Column:
    """Monday of the week of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "week")


def quarter_start(c) -> Column:
    return F.trunc(_col(c).cast("date"), "quarter")


def iso_weekday(c) -> Column:
    """ISO day of week: Monday = 1 ... Sunday = 7."""
    return F.weekday(_col(c).cast("date")) + 1


def month_name(c) -> Column:
    """Three-letter month name (Jan ... Dec)."""
    return F.date_format(_col(c).cast("date"), "MMM")


def day_name(c) -> Column:
    """Three-letter day name (Mon ... Sun)."""
    return F.date_format(_col(c).cast("date"), "EEE")


def calendar_days(start, end) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def week_offset(origin, t) -> Column:
    """Whole weeks from ``origin`` to ``t`` by calendar days, floored (may be negative)."""
    return F.floor(calendar_days(origin, t) / F.lit(7)).cast("bigint")


def whole_days_elapsed(start, end) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, floored toward minus infinity."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def shift_days(ts, days: int) -> Column:
    """Timestamp moved by a whole number of days."""
    return _col(ts) + F.make_dt_interval(F.lit(int(days)))


def exact(c) -> Column:
    """A count as an exact decimal, so a ratio of two counts never uses floating point."""
    return _col(c).cast("decimal(20,0)")


def ratio(num, den, scale: int | None = None) -> Column:
    """``num / den`` in exact decimal arithmetic, rounded half away from zero.

    NULL when the denominator is zero or NULL. With ``scale=None`` the quotient
    is returned unrounded. Pass counts through :func:`exact` first: a ratio of
    two integers would otherwise be a double.
    """
    q = F.try_divide(_col(num), _col(den))
    return q if scale is None else F.round(q, scale)
