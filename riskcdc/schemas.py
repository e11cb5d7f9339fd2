"""Fixed schemas of the rating feeds and of the three change-capture outputs.

Every column is nullable. Every table ends with the same four audit columns:
``load_timestamp`` (timestamp), ``year``, ``month`` and ``day`` (ints).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _fields(pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


AUDIT_FIELDS = _fields([("load_timestamp", _TS), ("year", _I), ("month", _I), ("day", _I)])
AUDIT_COLUMNS = [f.name for f in AUDIT_FIELDS]
PARTITION_COLUMNS = ["year", "month", "day"]

# The 13 descriptive columns of a rating snapshot row, in feed order.
RATING_FIELDS = _fields(
    [
        ("customer_id", _S),
        ("customer_name", _S),
        ("customer_gender", _S),
        ("customer_age", _I),
        ("trigger_flag", _S),
        ("curr_rating_value", _S),
        ("curr_rating_timestamp", _TS),
        ("curr_rating_ref_i", _S),
        ("curr_rating_srce_c", _S),
        ("prev_rating_value", _S),
        ("prev_rating_timestamp", _TS),
        ("prev_rating_ref_i", _S),
        ("prev_rating_srce_c", _S),
    ]
)
RATING_COLUMNS = [f.name for f in RATING_FIELDS]

RATINGS = T.StructType(RATING_FIELDS + AUDIT_FIELDS)

CUSTOMER_TYPE_FIELD = T.StructField("Customer_type", _S, True)
DELTA = T.StructType(RATING_FIELDS + [CUSTOMER_TYPE_FIELD] + AUDIT_FIELDS)
DELTA_COLUMNS = [f.name for f in DELTA.fields]
DELTA_KEY_COLUMNS = RATING_COLUMNS + ["Customer_type"]

FACTORS = T.StructType(
    _fields(
        [
            ("customer_id", _S),
            ("ure_rating_ref_i", _S),
            ("evaluation_type_code", _S),
            ("evaluation_code", _S),
            ("evaluation_value", _S),
        ]
    )
    + AUDIT_FIELDS
)

FLAGS = T.StructType(
    _fields(
        [
            ("curr_rating_ref_i", _S),
            ("score", T.DoubleType()),
            ("traffic_violation_score", _I),
            ("traffic_violation_flag", _S),
            ("license_flag", _S),
            ("illegal_parking_flag", _S),
            ("age_f", _S),
        ]
    )
    + AUDIT_FIELDS
)

EVIDENCE_FIELDS = _fields(
    [
        ("customer_id", _S),
        ("curr_rating_ref_i", _S),
        ("evaluation_type_code", _S),
        ("evaluation_code", _S),
        ("evaluation_value", _S),
    ]
)
EVIDENCE = T.StructType(EVIDENCE_FIELDS + AUDIT_FIELDS)
EVIDENCE_COLUMNS = [f.name for f in EVIDENCE.fields]

CURRENT_CASE = T.StructType(
    _fields([("CaseCustomer", _S), ("CaseTypeCode", _S), ("CaseCode", _S), ("CaseValue", _S)])
)
PREVIOUS_CASE = T.StructType(
    _fields(
        [
            ("PreviousCaseCustomer", _S),
            ("PreviousCaseTypeCode", _S),
            ("PreviousCaseCode", _S),
            ("PreviousCaseValue", _S),
        ]
    )
)
CURRENT_CASES = T.ArrayType(CURRENT_CASE, True)
PREVIOUS_CASES = T.ArrayType(PREVIOUS_CASE, True)

DETAILS = T.StructType(
    RATING_FIELDS
    + [
        CUSTOMER_TYPE_FIELD,
        T.StructField("Current_cases_details", CURRENT_CASES, True),
        T.StructField("Previous_cases_details", PREVIOUS_CASES, True),
    ]
    + AUDIT_FIELDS
)
DETAILS_COLUMNS = [f.name for f in DETAILS.fields]

# Feed name -> the schema its CSV files are bound to, by position.
FEED_SCHEMAS = {"ratings": RATINGS, "factors": FACTORS, "flags": FLAGS}

FEED_LINES = T.StructType(
    _fields([("file_name", _S), ("line_no", T.LongType()), ("feed", _S), ("line", _S)])
)


def without_partitions(schema: T.StructType) -> T.StructType:
    """The schema minus the year/month/day partition columns."""
    return T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS])
