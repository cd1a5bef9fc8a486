"""Column expressions: cleaning, masking, casting, flags, money and dates."""

from perkline.functions.columns import (
    build_flags,
    cents,
    clean_string,
    concat_fields,
    from_cents,
    has_flags,
    in_list,
    is_terminated,
    mask_pii,
    money_sum,
    month_start,
    normalize_code,
    normalize_date,
    rounded_ratio,
    safe_cast_numeric,
    sorted_distinct,
    tenure_days,
    utc_wall_clock,
    zero_if_null,
)

__all__ = [
    "build_flags",
    "cents",
    "clean_string",
    "concat_fields",
    "from_cents",
    "has_flags",
    "in_list",
    "is_terminated",
    "mask_pii",
    "money_sum",
    "month_start",
    "normalize_code",
    "normalize_date",
    "rounded_ratio",
    "safe_cast_numeric",
    "sorted_distinct",
    "tenure_days",
    "utc_wall_clock",
    "zero_if_null",
]
