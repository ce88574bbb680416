"""Column expressions used across the jobs (all built-in Spark functions)."""

from questline.functions.columns import (
    blank_to_null,
    calendar_days,
    clean_country_code,
    day_name,
    exact,
    iso_weekday,
    legacy_sku_id,
    month_name,
    month_start,
    normalize_label,
    quarter_start,
    ratio,
    revision_stamp,
    REVERSAL_TYPES,
    shift_days,
    signed_amount,
    to_utc,
    week_offset,
    week_start,
    whole_days_elapsed,
)

__all__ = [
    "blank_to_null",
    "calendar_days",
    "clean_country_code",
    "day_name",
    "exact",
    "iso_weekday",
    "legacy_sku_id",
    "month_name",
    "month_start",
    "normalize_label",
    "quarter_start",
    "ratio",
    "revision_stamp",
    "REVERSAL_TYPES",
    "shift_days",
    "signed_amount",
    "to_utc",
    "week_offset",
    "week_start",
    "whole_days_elapsed",
]
