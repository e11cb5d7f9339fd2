"""Reference SQL (DuckDB dialect) for the reports on customers' evidence over time, at the default days."""

from riskcdc.plans.capture_sql import BACKFILL_EVIDENCE_CTE

CUSTOMER_EVIDENCE_PROFILE_SQL = f"""WITH {BACKFILL_EVIDENCE_CTE},
daily AS (
  SELECT customer_id, evaluation_type_code, run_day, curr_rating_ref_i, evaluation_code, evaluation_value
  FROM backfill_evidence WHERE customer_id IS NOT NULL AND curr_rating_ref_i IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, evaluation_type_code, run_day
    ORDER BY curr_rating_ref_i DESC, evaluation_code DESC NULLS LAST, evaluation_value DESC NULLS LAST) = 1
),
steps AS (
  SELECT *, row_number() OVER w > 1 AND (evaluation_code IS DISTINCT FROM lag(evaluation_code) OVER w
                    OR evaluation_value IS DISTINCT FROM lag(evaluation_value) OVER w) AS changed,
         row_number() OVER (PARTITION BY customer_id, evaluation_type_code ORDER BY run_day DESC) AS from_last
  FROM daily WINDOW w AS (PARTITION BY customer_id, evaluation_type_code ORDER BY run_day)
)
SELECT customer_id, evaluation_type_code,
       max(curr_rating_ref_i) FILTER (WHERE from_last = 1) AS curr_rating_ref_i,
       max(evaluation_code) FILTER (WHERE from_last = 1) AS evaluation_code,
       max(evaluation_value) FILTER (WHERE from_last = 1) AS evaluation_value,
       min(run_day) AS first_run_day, max(run_day) AS last_run_day, count(*) FILTER (WHERE changed) AS changes
FROM steps GROUP BY ALL"""

ESCALATION_DRIVERS_SQL = f"""WITH {BACKFILL_EVIDENCE_CTE},
levels(level, step) AS (VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3), ('VERY HIGH', 4)),
rated AS (
  SELECT row_number() OVER () AS id, d.run_day, curr_rating_ref_i AS curr, prev_rating_ref_i AS prev, c.step - p.step AS step
  FROM backfill_delta d JOIN levels c ON c.level = curr_rating_value JOIN levels p ON p.level = prev_rating_value
),
codes AS (
  SELECT curr_rating_ref_i AS ref, evaluation_type_code AS type, evaluation_code AS code, min(run_day) AS since
  FROM backfill_evidence WHERE curr_rating_ref_i IS NOT NULL GROUP BY ALL
),
moves AS (
  SELECT r.id, r.step, b.type, b.code AS prev_code, a.code AS curr_code
  FROM rated r JOIN codes b ON b.ref = r.prev AND b.since <= r.run_day
  JOIN codes a ON a.ref = r.curr AND a.since <= r.run_day AND a.type IS NOT DISTINCT FROM b.type
),
types AS (
  SELECT type, avg((step > 0)::INT) AS type_raised_share FROM (SELECT DISTINCT id, step, type FROM moves) GROUP BY ALL
)
SELECT m.type AS evaluation_type_code, prev_code, curr_code, count(*) AS ratings,
       count(*) FILTER (WHERE step > 0) AS raised, count(*) FILTER (WHERE step < 0) AS lowered,
       avg((step > 0)::INT) AS raised_share, type_raised_share
FROM moves m JOIN types t ON t.type IS NOT DISTINCT FROM m.type GROUP BY ALL"""
