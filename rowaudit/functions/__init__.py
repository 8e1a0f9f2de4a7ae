"""Column expressions shared by the operators and jobs."""

from rowaudit.functions.flags import lenient_bool, strict_true
from rowaudit.functions.nulls import (
    NULL_TOKENS,
    is_null_token,
    normalize_nulls,
    normalize_nulls_any_type,
    null_token_kind,
)
from rowaudit.functions.text import first_integer, title_case
from rowaudit.functions.time import (
    local_wallclock,
    month_start,
    same_utc_month,
    utc_date,
    utc_wallclock,
)

__all__ = [
    "NULL_TOKENS",
    "first_integer",
    "is_null_token",
    "lenient_bool",
    "local_wallclock",
    "month_start",
    "normalize_nulls",
    "normalize_nulls_any_type",
    "null_token_kind",
    "same_utc_month",
    "strict_true",
    "title_case",
    "utc_date",
    "utc_wallclock",
]
