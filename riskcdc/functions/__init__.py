"""Column expressions: calendar, rating levels and classification."""

from riskcdc.functions.days import (
    audit_columns,
    audit_date,
    day_index,
    day_range,
    in_days,
    load_day,
    noon_of,
    on_day,
)
from riskcdc.functions.ratings import LEVELS, customer_type, is_valid_level, level_rank

__all__ = [
    "LEVELS",
    "audit_columns",
    "audit_date",
    "customer_type",
    "day_index",
    "day_range",
    "in_days",
    "is_valid_level",
    "level_rank",
    "load_day",
    "noon_of",
    "on_day",
]
