"""Reference SQL (DuckDB dialect) for the change-capture jobs at their default days.

Each constant states, over views named like the delivered tables, what the job of the same
name returns. Tests run both and compare the results as multisets.
"""

# Valid snapshot rows with their UTC load day.
_VALID = """
valid AS (
  SELECT *, (load_timestamp AT TIME ZONE 'UTC')::DATE AS ld
  FROM rating_snapshots
  WHERE curr_rating_value IN ('LOW', 'MEDIUM', 'HIGH', 'VERY HIGH')
)"""

_RATING_COLS = """customer_id, customer_name, customer_gender, customer_age, trigger_flag,
  curr_rating_value, curr_rating_timestamp, curr_rating_ref_i, curr_rating_srce_c,
  prev_rating_value, prev_rating_timestamp, prev_rating_ref_i, prev_rating_srce_c"""

_AUDIT_OF_RUN_DAY = """
  CASE WHEN prev_rating_ref_i IS NULL THEN 'New Customer' ELSE 'Existing Customer' END
    AS Customer_type,
  (run_day::TIMESTAMP + INTERVAL 12 HOUR) AT TIME ZONE 'UTC' AS load_timestamp,
  year(run_day)::INT AS year, month(run_day)::INT AS month, day(run_day)::INT AS day"""

# Delta of every run day 2025-03-01..2025-03-30, each against the previous calendar day.
BACKFILL_DELTA_CTE = f"""{_VALID},
cur AS (SELECT * FROM valid WHERE ld BETWEEN DATE '2025-03-01' AND DATE '2025-03-30'),
base AS (
  SELECT customer_id AS b_id, curr_rating_timestamp AS b_ts, ld + 1 AS b_day
  FROM valid WHERE ld BETWEEN DATE '2025-03-01' AND DATE '2025-03-29'
),
delta_rows AS (
  SELECT c.*, c.ld AS run_day FROM cur c
  LEFT JOIN base b ON b.b_day = c.ld AND b.b_id = c.customer_id
  WHERE b.b_id IS NULL OR b.b_ts < c.curr_rating_timestamp
),
backfill_delta AS (
  SELECT {_RATING_COLS}, {_AUDIT_OF_RUN_DAY}, run_day FROM delta_rows
)"""

INITIAL_LOAD_SQL = f"""WITH {_VALID},
d AS (SELECT *, ld AS run_day FROM valid WHERE ld = DATE '2025-03-01')
SELECT {_RATING_COLS}, {_AUDIT_OF_RUN_DAY} FROM d"""

DAILY_DELTA_SQL = f"""WITH {_VALID},
cur AS (SELECT * FROM valid WHERE ld = DATE '2025-03-12'),
base AS (SELECT customer_id AS b_id, curr_rating_timestamp AS b_ts FROM valid
         WHERE ld = DATE '2025-03-11'),
d AS (
  SELECT c.*, c.ld AS run_day FROM cur c LEFT JOIN base b ON b.b_id = c.customer_id
  WHERE b.b_id IS NULL OR b.b_ts < c.curr_rating_timestamp
)
SELECT {_RATING_COLS}, {_AUDIT_OF_RUN_DAY} FROM d"""

# Evidence of every run day of the backfill, as rows with their run day.
BACKFILL_EVIDENCE_CTE = f"""{BACKFILL_DELTA_CTE},
fac AS (SELECT *, (load_timestamp AT TIME ZONE 'UTC')::DATE AS fd FROM rating_factors),
fl AS (SELECT *, (load_timestamp AT TIME ZONE 'UTC')::DATE AS fd FROM rating_flags),
fac_rows AS (
  SELECT f.customer_id, f.ure_rating_ref_i AS curr_rating_ref_i, f.evaluation_type_code,
         f.evaluation_code, f.evaluation_value, d.run_day
  FROM backfill_delta d JOIN fac f ON f.ure_rating_ref_i = d.curr_rating_ref_i AND f.fd = d.run_day
),
flag_pairs AS (
  SELECT d.customer_id, fl.curr_rating_ref_i AS ref, fl.traffic_violation_flag,
         fl.traffic_violation_score, fl.license_flag, fl.illegal_parking_flag, fl.age_f, d.run_day
  FROM backfill_delta d LEFT JOIN fl ON fl.curr_rating_ref_i = d.curr_rating_ref_i
                                     AND fl.fd = d.run_day
),
flag_rows AS (
  SELECT customer_id, ref, 'TRAFFIC VIOLATION FLAG', traffic_violation_flag,
         CAST(traffic_violation_score AS VARCHAR), run_day FROM flag_pairs
  UNION ALL SELECT customer_id, ref, 'LICENSE FLAG', license_flag, NULL, run_day FROM flag_pairs
  UNION ALL SELECT customer_id, ref, 'ILLEGAL PARKING FLAG', illegal_parking_flag, NULL, run_day
            FROM flag_pairs
  UNION ALL SELECT customer_id, ref, 'AGE FLAG', age_f, NULL, run_day FROM flag_pairs
),
backfill_evidence AS (
  SELECT customer_id, curr_rating_ref_i, evaluation_type_code, evaluation_code,
         evaluation_value, run_day FROM fac_rows
  UNION ALL
  SELECT * FROM flag_rows
)"""

EVIDENCE_OUT = """customer_id, curr_rating_ref_i, evaluation_type_code, evaluation_code,
  evaluation_value, (run_day::TIMESTAMP + INTERVAL 12 HOUR) AT TIME ZONE 'UTC' AS load_timestamp,
  year(run_day)::INT AS year, month(run_day)::INT AS month, day(run_day)::INT AS day"""

RATING_EVIDENCE_SQL = f"""WITH {BACKFILL_EVIDENCE_CTE}
SELECT {EVIDENCE_OUT} FROM backfill_evidence WHERE run_day = DATE '2025-03-12'"""

# Details of every run day of the backfill: arrays over evidence of days up to the run day.
DETAILS_OF_BACKFILL = """cur_arr AS (
  SELECT d.run_day, d.curr_rating_ref_i AS ref,
         list({'CaseCustomer': e.customer_id, 'CaseTypeCode': e.evaluation_type_code,
                'CaseCode': e.evaluation_code, 'CaseValue': e.evaluation_value}) AS arr
  FROM (SELECT DISTINCT run_day, curr_rating_ref_i FROM backfill_delta) d
  JOIN backfill_evidence e ON e.curr_rating_ref_i = d.curr_rating_ref_i AND e.run_day <= d.run_day
  GROUP BY ALL
),
prev_arr AS (
  SELECT d.run_day, d.prev_rating_ref_i AS ref,
         list({'PreviousCaseCustomer': e.customer_id,
                'PreviousCaseTypeCode': e.evaluation_type_code,
                'PreviousCaseCode': e.evaluation_code,
                'PreviousCaseValue': e.evaluation_value}) AS arr
  FROM (SELECT DISTINCT run_day, prev_rating_ref_i FROM backfill_delta) d
  JOIN backfill_evidence e ON e.curr_rating_ref_i = d.prev_rating_ref_i AND e.run_day <= d.run_day
  GROUP BY ALL
),
backfill_details AS (
  SELECT d.customer_id, d.customer_name, d.customer_gender, d.customer_age, d.trigger_flag,
         d.curr_rating_value, d.curr_rating_timestamp, d.curr_rating_ref_i, d.curr_rating_srce_c,
         d.prev_rating_value, d.prev_rating_timestamp, d.prev_rating_ref_i, d.prev_rating_srce_c,
         d.Customer_type, c.arr AS Current_cases_details, p.arr AS Previous_cases_details,
         d.load_timestamp, d.year, d.month, d.day, d.run_day
  FROM backfill_delta d
  LEFT JOIN cur_arr c ON c.run_day = d.run_day AND c.ref = d.curr_rating_ref_i
  LEFT JOIN prev_arr p ON p.run_day = d.run_day AND p.ref = d.prev_rating_ref_i
)"""

BACKFILL_DETAILS_CTE = f"""{BACKFILL_EVIDENCE_CTE},
{DETAILS_OF_BACKFILL}"""

DETAILS_OUT = """customer_id, customer_name, customer_gender, customer_age, trigger_flag,
  curr_rating_value, curr_rating_timestamp, curr_rating_ref_i, curr_rating_srce_c,
  prev_rating_value, prev_rating_timestamp, prev_rating_ref_i, prev_rating_srce_c,
  Customer_type, Current_cases_details, Previous_cases_details, load_timestamp, year, month, day"""

NESTED_DETAILS_SQL = f"""WITH {BACKFILL_DETAILS_CTE}
SELECT {DETAILS_OUT} FROM backfill_details WHERE run_day = DATE '2025-03-12'"""

DAILY_RUN_SQL = NESTED_DETAILS_SQL

BACKFILL_SQL = f"""WITH {BACKFILL_DETAILS_CTE}
SELECT {DETAILS_OUT} FROM backfill_details"""

DETAILS_RANGE_READ_SQL = f"""WITH {BACKFILL_DETAILS_CTE}
SELECT {DETAILS_OUT} FROM backfill_details
WHERE run_day BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'"""

STREAM_DAILY_DELTA_SQL = f"""WITH {BACKFILL_DELTA_CTE}
SELECT * EXCLUDE (run_day) FROM backfill_delta"""

STREAM_EVIDENCE_SQL = f"""WITH {BACKFILL_EVIDENCE_CTE}
SELECT {EVIDENCE_OUT} FROM backfill_evidence"""

STREAM_DETAILS_SQL = BACKFILL_SQL
