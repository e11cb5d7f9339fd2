"""Column expressions for rating levels and customer classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid rating levels, lowest to highest. Matching is exact: case and blanks matter and
# NULL is never valid.
LEVELS = ("LOW", "MEDIUM", "HIGH", "VERY HIGH")

NEW_CUSTOMER = "New Customer"
EXISTING_CUSTOMER = "Existing Customer"

# Four flag columns of the flags feed, unpivoted into evidence rows under these type codes.
# Only the traffic violation row carries a value: the violation score as text.
FLAG_EVIDENCE = (
    ("TRAFFIC VIOLATION FLAG", "traffic_violation_flag", "traffic_violation_score"),
    ("LICENSE FLAG", "license_flag", None),
    ("ILLEGAL PARKING FLAG", "illegal_parking_flag", None),
    ("AGE FLAG", "age_f", None),
)

# Evidence types every rating is expected to carry.
CORE_FACTOR_TYPES = ("PRODUCT", "RESIDENCE", "TENURE MONTHS", "OCCUPATION", "CREDIT BAND")
# All factor types the rating system sends, in the order of the wide feature table.
FACTOR_TYPES = CORE_FACTOR_TYPES + ("CLAIMS HISTORY", "PAYMENT PATTERN")


def is_valid_level(col: Column | str = "curr_rating_value") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*LEVELS) & c.isNotNull()


def level_rank(col: Column | str) -> Column:
    """1 for LOW up to 4 for VERY HIGH; NULL for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(None).cast("int")
    for i, level in reversed(list(enumerate(LEVELS, start=1))):
        expr = F.when(c == F.lit(level), F.lit(i)).otherwise(expr)
    return expr


def customer_type(prev_ref: Column | str = "prev_rating_ref_i") -> Column:
    """'New Customer' when the feed carries no previous rating, else 'Existing Customer'.

    Only the previous ref decides; whether the customer was in the baseline does not.
    """
    c = F.col(prev_ref) if isinstance(prev_ref, str) else prev_ref
    return F.when(c.isNull(), F.lit(NEW_CUSTOMER)).otherwise(F.lit(EXISTING_CUSTOMER))
