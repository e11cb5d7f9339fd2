"""Reference SQL (DuckDB dialect) for the evidence reports at their default days."""

from riskcdc.plans.capture_sql import (
    BACKFILL_DELTA_CTE,
    BACKFILL_DETAILS_CTE,
    BACKFILL_EVIDENCE_CTE,
    DAILY_DELTA_SQL,
)

_LD = "(load_timestamp AT TIME ZONE 'UTC')::DATE"
_VALID = "curr_rating_value IN ('LOW', 'MEDIUM', 'HIGH', 'VERY HIGH')"

# Refs whose snapshot rows carry exactly one distinct valid level.
_REF_LEVELS = f"""ref_levels AS (
  SELECT curr_rating_ref_i AS ref, min(curr_rating_value) AS level FROM rating_snapshots
  WHERE {_VALID} GROUP BY ALL HAVING count(DISTINCT curr_rating_value) = 1
)"""

FACTOR_PIVOT_SQL = """WITH best AS (
  SELECT ure_rating_ref_i, evaluation_type_code,
         arg_max(evaluation_value, (load_timestamp, evaluation_value IS NOT NULL, evaluation_value))
           AS v
  FROM rating_factors GROUP BY ALL
)
SELECT r.ure_rating_ref_i,
  max(v) FILTER (WHERE evaluation_type_code = 'PRODUCT') AS product,
  max(v) FILTER (WHERE evaluation_type_code = 'RESIDENCE') AS residence,
  max(v) FILTER (WHERE evaluation_type_code = 'TENURE MONTHS') AS tenure_months,
  max(v) FILTER (WHERE evaluation_type_code = 'OCCUPATION') AS occupation,
  max(v) FILTER (WHERE evaluation_type_code = 'CREDIT BAND') AS credit_band,
  max(v) FILTER (WHERE evaluation_type_code = 'CLAIMS HISTORY') AS claims_history,
  max(v) FILTER (WHERE evaluation_type_code = 'PAYMENT PATTERN') AS payment_pattern
FROM (SELECT DISTINCT ure_rating_ref_i FROM rating_factors) r
LEFT JOIN best b USING (ure_rating_ref_i) GROUP BY r.ure_rating_ref_i"""

TOP_CODES_PER_TYPE_SQL = """WITH c AS (
  SELECT evaluation_type_code, evaluation_code, count(*) AS rows FROM rating_factors
  WHERE evaluation_code IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT *, (row_number() OVER (PARTITION BY evaluation_type_code
             ORDER BY rows DESC, evaluation_code COLLATE "C"))::INT AS rank FROM c
) WHERE rank <= 10"""

EVIDENCE_DAILY_VOLUME_SQL = f"""WITH fa AS (SELECT *, {_LD} AS ld FROM rating_factors),
fl AS (SELECT *, {_LD} AS ld FROM rating_flags),
fa_d AS (SELECT ld, count(*) AS n FROM (SELECT DISTINCT * FROM fa) GROUP BY ld),
fl_d AS (SELECT ld, count(*) AS n FROM (SELECT DISTINCT * FROM fl) GROUP BY ld)
SELECT 'factors' AS source, fa.ld AS load_day, count(*) AS rows, any_value(fa_d.n) AS distinct_rows,
  count(DISTINCT ure_rating_ref_i) AS refs,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows
FROM fa JOIN fa_d USING (ld) GROUP BY fa.ld
UNION ALL
SELECT 'flags', fl.ld, count(*), any_value(fl_d.n), count(DISTINCT curr_rating_ref_i), 0
FROM fl JOIN fl_d USING (ld) GROUP BY fl.ld"""

FLAG_RATES_BY_LEVEL_SQL = f"""WITH {_REF_LEVELS}
SELECT level, count(*) AS rows,
  avg(CASE WHEN traffic_violation_flag IS NOT NULL THEN (traffic_violation_flag = 'Y')::INT END)
    AS traffic_y,
  avg(CASE WHEN license_flag IS NOT NULL THEN (license_flag = 'Y')::INT END) AS license_y,
  avg(CASE WHEN illegal_parking_flag IS NOT NULL THEN (illegal_parking_flag = 'Y')::INT END)
    AS parking_y,
  avg(CASE WHEN age_f IS NOT NULL THEN (age_f = 'Y')::INT END) AS age_f_y
FROM rating_flags f JOIN ref_levels r ON r.ref = f.curr_rating_ref_i GROUP BY level"""

SCORE_STATS_BY_LEVEL_SQL = f"""WITH {_REF_LEVELS}
SELECT level, count(score) AS n, avg(score) AS mean, min(score) AS min, max(score) AS max,
       stddev_pop(score) AS stddev_pop, avg(traffic_violation_score) AS violation_mean
FROM rating_flags f JOIN ref_levels r ON r.ref = f.curr_rating_ref_i GROUP BY level"""

VIOLATION_SCORE_HISTOGRAM_SQL = f"""SELECT {_LD} AS load_day, traffic_violation_score,
  count(*) AS rows, count(*) FILTER (WHERE traffic_violation_flag = 'Y') AS flagged
FROM rating_flags GROUP BY ALL"""

FLAGS_LATEST_PER_REF_SQL = """SELECT * FROM rating_flags
QUALIFY row_number() OVER (PARTITION BY curr_rating_ref_i ORDER BY load_timestamp DESC NULLS LAST,
  score DESC NULLS LAST, traffic_violation_score DESC NULLS LAST,
  traffic_violation_flag DESC NULLS LAST, license_flag DESC NULLS LAST,
  illegal_parking_flag DESC NULLS LAST, age_f DESC NULLS LAST, year DESC NULLS LAST,
  month DESC NULLS LAST, day DESC NULLS LAST) = 1"""

EVIDENCE_COMPLETENESS_SQL = f"""WITH {BACKFILL_DELTA_CTE},
refs AS (SELECT curr_rating_ref_i AS ref, min(run_day) AS first_day FROM backfill_delta
         WHERE curr_rating_ref_i IS NOT NULL GROUP BY ALL),
f AS (SELECT ure_rating_ref_i AS ref, evaluation_type_code AS t, {_LD} AS fd FROM rating_factors),
ft AS (SELECT ref, list(DISTINCT t) AS ts FROM f GROUP BY ref)
SELECT r.ref AS curr_rating_ref_i, coalesce(len(ft.ts), 0) AS present_types,
  list_filter(['PRODUCT', 'RESIDENCE', 'TENURE MONTHS', 'OCCUPATION', 'CREDIT BAND'],
              lambda c: NOT list_contains(coalesce(ft.ts, []), c)) AS missing_core,
  EXISTS (SELECT 1 FROM rating_flags fl WHERE fl.curr_rating_ref_i = r.ref) AS has_flags,
  EXISTS (SELECT 1 FROM f WHERE f.ref = r.ref AND f.fd = r.first_day) AS same_day_factors
FROM refs r LEFT JOIN ft ON ft.ref = r.ref"""

REFS_WITHOUT_FLAGS_SQL = f"""WITH d AS ({DAILY_DELTA_SQL}),
fl AS (SELECT curr_rating_ref_i AS ref, {_LD} AS fd FROM rating_flags)
SELECT customer_id, curr_rating_ref_i,
  EXISTS (SELECT 1 FROM fl WHERE fl.ref = d.curr_rating_ref_i AND fl.fd <> DATE '2025-03-12')
    AS flags_other_day
FROM d WHERE NOT EXISTS (SELECT 1 FROM fl WHERE fl.ref = d.curr_rating_ref_i
                         AND fl.fd = DATE '2025-03-12')"""

LATEST_EVIDENCE_PER_REF_SQL = f"""WITH {BACKFILL_EVIDENCE_CTE},
e AS (SELECT * FROM backfill_evidence WHERE curr_rating_ref_i IS NOT NULL),
m AS (SELECT curr_rating_ref_i, max(run_day) AS d FROM e GROUP BY ALL)
SELECT DISTINCT e.customer_id, e.curr_rating_ref_i, e.evaluation_type_code, e.evaluation_code,
  e.evaluation_value, (e.run_day::TIMESTAMP + INTERVAL 12 HOUR) AT TIME ZONE 'UTC' AS load_timestamp,
  year(e.run_day)::INT AS year, month(e.run_day)::INT AS month, day(e.run_day)::INT AS day
FROM e JOIN m ON m.curr_rating_ref_i = e.curr_rating_ref_i AND m.d = e.run_day"""

FLATTEN_DETAILS_SQL = f"""WITH {BACKFILL_DETAILS_CTE}
SELECT run_day, customer_id, curr_rating_ref_i, 'current' AS side,
  u.CaseCustomer, u.CaseTypeCode, u.CaseCode, u.CaseValue
FROM backfill_details, unnest(Current_cases_details) AS t(u)
UNION ALL
SELECT run_day, customer_id, curr_rating_ref_i, 'previous',
  u.PreviousCaseCustomer, u.PreviousCaseTypeCode, u.PreviousCaseCode, u.PreviousCaseValue
FROM backfill_details, unnest(Previous_cases_details) AS t(u)"""

CUSTOMER_LATEST_DETAILS_SQL = f"""WITH {BACKFILL_DETAILS_CTE}
SELECT * EXCLUDE (run_day) FROM backfill_details WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run_day DESC,
  curr_rating_timestamp DESC NULLS LAST, curr_rating_ref_i DESC NULLS LAST,
  customer_name DESC NULLS LAST, customer_gender DESC NULLS LAST, customer_age DESC NULLS LAST,
  trigger_flag DESC NULLS LAST, curr_rating_value DESC NULLS LAST,
  curr_rating_srce_c DESC NULLS LAST, prev_rating_value DESC NULLS LAST,
  prev_rating_timestamp DESC NULLS LAST, prev_rating_ref_i DESC NULLS LAST,
  prev_rating_srce_c DESC NULLS LAST, Customer_type DESC NULLS LAST) = 1"""

STREAM_DEDUP_FACTORS_SQL = "SELECT DISTINCT * FROM rating_factors"

STREAM_HIGH_VOLUME_ACCOUNTS_SQL = """WITH f AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, load_timestamp) AS w FROM rating_factors
),
t AS (SELECT w, count(*) AS window_rows FROM f GROUP BY w),
c AS (SELECT w, customer_id, count(*) AS rows, count(DISTINCT ure_rating_ref_i) AS refs
      FROM f WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT c.w AS window_start, customer_id, rows, window_rows, refs
FROM c JOIN t USING (w) WHERE rows >= 20 AND rows > 0.05 * window_rows"""
