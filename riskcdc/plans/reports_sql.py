"""Reference SQL (DuckDB dialect) for the reports at their default days.

Each constant states what the report of the same name returns, over views named like the
delivered tables. Tests compare report and SQL as multisets.
"""

from riskcdc.plans.capture_sql import BACKFILL_DELTA_CTE, BACKFILL_EVIDENCE_CTE

_LD = "(load_timestamp AT TIME ZONE 'UTC')::DATE"
_VALID = "curr_rating_value IN ('LOW', 'MEDIUM', 'HIGH', 'VERY HIGH')"
_RANK = """CASE {c} WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3
  WHEN 'VERY HIGH' THEN 4 END"""

RATING_TRANSITIONS_SQL = f"""WITH {BACKFILL_DELTA_CTE}
SELECT run_day, prev_rating_value AS from_level, curr_rating_value AS to_level,
       count(*) AS changes
FROM backfill_delta WHERE prev_rating_value IS NOT NULL GROUP BY ALL"""

CUSTOMER_TYPE_DAILY_COUNTS_SQL = f"""WITH {BACKFILL_DELTA_CTE},
days AS (SELECT unnest(generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY))::DATE
         AS run_day)
SELECT days.run_day, count(d.run_day) AS delta_rows,
       count(*) FILTER (WHERE Customer_type = 'New Customer') AS new_customers,
       count(*) FILTER (WHERE Customer_type = 'Existing Customer') AS existing_customers,
       count(*) FILTER (WHERE d.run_day IS NOT NULL AND customer_id IS NULL) AS null_id_rows
FROM days LEFT JOIN backfill_delta d ON d.run_day = days.run_day GROUP BY days.run_day"""

ESCALATIONS_SQL = f"""WITH {BACKFILL_DELTA_CTE}
SELECT run_day, customer_id, curr_rating_ref_i, prev_rating_value, curr_rating_value,
       ({_RANK.format(c='curr_rating_value')}) - ({_RANK.format(c='prev_rating_value')}) AS steps
FROM backfill_delta
WHERE ({_RANK.format(c='curr_rating_value')}) > ({_RANK.format(c='prev_rating_value')})"""

CURRENT_RATINGS_UPSERT_SQL = f"""WITH {BACKFILL_DELTA_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY run_day DESC,
         curr_rating_timestamp DESC NULLS LAST, curr_rating_ref_i DESC NULLS LAST,
         customer_name DESC NULLS LAST, customer_gender DESC NULLS LAST,
         customer_age DESC NULLS LAST, trigger_flag DESC NULLS LAST,
         curr_rating_value DESC NULLS LAST, curr_rating_srce_c DESC NULLS LAST,
         prev_rating_value DESC NULLS LAST, prev_rating_timestamp DESC NULLS LAST,
         prev_rating_ref_i DESC NULLS LAST, prev_rating_srce_c DESC NULLS LAST,
         Customer_type DESC NULLS LAST) AS rn
  FROM backfill_delta WHERE customer_id IS NOT NULL
)
SELECT customer_id, customer_name, customer_gender, customer_age, trigger_flag,
       curr_rating_value, curr_rating_timestamp, curr_rating_ref_i, curr_rating_srce_c,
       prev_rating_value, prev_rating_timestamp, prev_rating_ref_i, prev_rating_srce_c,
       Customer_type, run_day AS last_run_day
FROM ranked WHERE rn = 1"""

RATING_SCD2_HISTORY_SQL = f"""WITH {BACKFILL_DELTA_CTE},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, curr_rating_ref_i ORDER BY run_day,
         curr_rating_timestamp NULLS FIRST, customer_name NULLS FIRST,
         customer_gender NULLS FIRST, customer_age NULLS FIRST, trigger_flag NULLS FIRST,
         curr_rating_value NULLS FIRST, curr_rating_srce_c NULLS FIRST,
         prev_rating_value NULLS FIRST, prev_rating_timestamp NULLS FIRST,
         prev_rating_ref_i NULLS FIRST, prev_rating_srce_c NULLS FIRST,
         Customer_type NULLS FIRST) AS rn
  FROM backfill_delta WHERE customer_id IS NOT NULL
),
v AS (
  SELECT customer_id, curr_rating_ref_i, curr_rating_value, curr_rating_timestamp,
         prev_rating_ref_i, run_day AS valid_from FROM firsts WHERE rn = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from,
          curr_rating_timestamp NULLS FIRST, curr_rating_ref_i) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from,
          curr_rating_timestamp NULLS FIRST, curr_rating_ref_i) IS NULL AS is_current
FROM v"""

DAILY_LEVEL_DISTRIBUTION_SQL = f"""SELECT {_LD} AS load_day, curr_rating_value, count(*) AS rows,
       count(DISTINCT customer_id) AS customers
FROM rating_snapshots GROUP BY ALL"""

TIME_IN_LEVEL_SQL = f"""SELECT customer_id, curr_rating_value AS level, count(DISTINCT {_LD}) AS days
FROM rating_snapshots WHERE {_VALID} AND customer_id IS NOT NULL GROUP BY ALL"""

RERATING_TOP_CUSTOMERS_SQL = """WITH r AS (
  SELECT customer_id, count(DISTINCT curr_rating_ref_i) AS refs FROM rating_snapshots
  WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, refs, rank::INT AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY refs DESC, customer_id ASC) AS rank FROM r
) WHERE rank <= 100"""

VANISHED_CUSTOMERS_SQL = f"""WITH s AS (
  SELECT *, {_LD} AS ld FROM rating_snapshots WHERE customer_id IS NOT NULL
),
last_rating AS (
  SELECT b.run_day, b.customer_id, x.curr_rating_value AS v, x.curr_rating_ref_i AS r
  FROM s x JOIN (SELECT ld + 1 AS run_day, customer_id FROM s
                 WHERE {_VALID} AND ld BETWEEN DATE '2025-03-01' AND DATE '2025-03-29'
                 GROUP BY ALL) b
    ON x.customer_id = b.customer_id AND x.ld + 1 = b.run_day AND x.{_VALID}
  QUALIFY row_number() OVER (PARTITION BY b.run_day, b.customer_id
          ORDER BY x.curr_rating_timestamp DESC NULLS LAST, x.curr_rating_ref_i DESC) = 1
),
today AS (
  SELECT ld AS run_day, customer_id, max(CASE WHEN {_VALID} THEN 1 ELSE 0 END) AS ok
  FROM s GROUP BY ALL
)
SELECT l.run_day, l.customer_id, CASE WHEN t.ok IS NULL THEN 'absent' ELSE 'invalid' END AS reason,
       l.v AS last_rating_value, l.r AS last_rating_ref_i
FROM last_rating l LEFT JOIN today t ON t.run_day = l.run_day AND t.customer_id = l.customer_id
WHERE t.ok IS NULL OR t.ok = 0"""

MISSED_RERATINGS_SQL = f"""WITH v AS (
  SELECT *, {_LD} AS ld FROM rating_snapshots WHERE {_VALID} AND customer_id IS NOT NULL
)
SELECT r.ld AS run_day, r.customer_id, r.curr_rating_ref_i AS curr_ref,
       r.curr_rating_timestamp AS curr_time, b.curr_rating_ref_i AS base_ref,
       b.curr_rating_timestamp AS base_time
FROM v r JOIN v b ON b.customer_id = r.customer_id AND b.ld + 1 = r.ld
WHERE r.ld BETWEEN DATE '2025-03-02' AND DATE '2025-03-30'
  AND r.curr_rating_ref_i <> b.curr_rating_ref_i
  AND NOT coalesce(r.curr_rating_timestamp > b.curr_rating_timestamp, false)"""

PREV_VALUE_MISMATCH_SQL = f"""WITH {BACKFILL_DELTA_CTE},
v AS (SELECT *, {_LD} AS ld FROM rating_snapshots WHERE {_VALID} AND customer_id IS NOT NULL)
SELECT d.run_day, d.customer_id, d.prev_rating_ref_i, d.prev_rating_value,
       b.curr_rating_ref_i AS base_ref, b.curr_rating_value AS base_value
FROM backfill_delta d JOIN v b ON b.customer_id = d.customer_id AND b.ld + 1 = d.run_day
WHERE d.run_day >= DATE '2025-03-02'
  AND (d.prev_rating_ref_i IS DISTINCT FROM b.curr_rating_ref_i
       OR d.prev_rating_value IS DISTINCT FROM b.curr_rating_value)"""

RATING_STREAKS_SQL = f"""WITH d AS (
  SELECT DISTINCT customer_id, curr_rating_value AS level, {_LD} AS ld FROM rating_snapshots
  WHERE {_VALID} AND customer_id IS NOT NULL
),
g AS (
  SELECT *, ld - (row_number() OVER (PARTITION BY customer_id, level ORDER BY ld))::INT AS grp
  FROM d
),
s AS (SELECT customer_id, level, min(ld) AS start_day, count(*)::INT AS days FROM g
       GROUP BY customer_id, level, grp)
SELECT customer_id, level, start_day, days FROM s
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY days DESC, start_day, level) = 1"""

NEW_CUSTOMER_COHORTS_SQL = f"""WITH a AS (
  SELECT DISTINCT customer_id, {_LD} AS ld FROM rating_snapshots
  WHERE {_VALID} AND customer_id IS NOT NULL
),
c AS (SELECT customer_id, min(ld) AS cohort_day FROM a GROUP BY ALL),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY ALL),
days AS (SELECT DISTINCT {_LD} AS ld FROM rating_snapshots)
SELECT s.cohort_day, d.ld AS load_day, s.cohort_size,
       (SELECT count(*) FROM a JOIN c USING (customer_id)
        WHERE c.cohort_day = s.cohort_day AND a.ld = d.ld) AS retained
FROM sizes s JOIN days d ON d.ld >= s.cohort_day"""

CUSTOMER_RATING_TIMELINE_SQL = f"""WITH r AS (
  SELECT customer_id, curr_rating_ref_i AS ref, curr_rating_value AS level,
         curr_rating_timestamp AS rated_at, min({_LD}) AS first_seen
  FROM rating_snapshots WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id,
       list({{'ref': ref, 'level': level, 'rated_at': rated_at, 'first_seen': first_seen}}
            ORDER BY first_seen, rated_at NULLS FIRST, ref, level) AS ratings,
       count(*)::INT AS n_ratings
FROM r GROUP BY customer_id"""

RATING_AS_OF_SQL = f"""WITH c AS (
  SELECT customer_id, curr_rating_ref_i, curr_rating_value, curr_rating_timestamp
  FROM rating_snapshots
  WHERE {_VALID} AND customer_id IS NOT NULL AND curr_rating_timestamp IS NOT NULL
),
f AS (
  SELECT row_number() OVER () AS fid, customer_id, ure_rating_ref_i, evaluation_type_code,
         load_timestamp FROM rating_factors WHERE customer_id IS NOT NULL
)
SELECT f.customer_id, f.ure_rating_ref_i, f.evaluation_type_code, f.load_timestamp,
       c.curr_rating_ref_i AS asof_rating_ref_i, c.curr_rating_value AS asof_rating_value,
       c.curr_rating_timestamp AS asof_rating_timestamp
FROM f LEFT JOIN c ON c.customer_id = f.customer_id AND c.curr_rating_timestamp <= f.load_timestamp
QUALIFY row_number() OVER (PARTITION BY f.fid ORDER BY c.curr_rating_timestamp DESC NULLS LAST,
        c.curr_rating_ref_i DESC NULLS LAST) = 1"""

DELTA_RECONCILIATION_SQL = f"""WITH {BACKFILL_EVIDENCE_CTE},
days AS (SELECT unnest(generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY))::DATE
         AS run_day),
snap AS (SELECT {_LD} AS run_day, count(*) AS snapshot_rows,
                count(*) FILTER (WHERE {_VALID}) AS valid_rows
         FROM rating_snapshots GROUP BY 1),
dl AS (SELECT run_day, count(*) AS delta_rows,
              count(*) FILTER (WHERE Customer_type = 'New Customer') AS new_customers
       FROM backfill_delta GROUP BY 1),
ev AS (SELECT run_day,
              count(*) FILTER (WHERE evaluation_type_code NOT LIKE '% FLAG') AS factor_rows,
              count(*) FILTER (WHERE evaluation_type_code LIKE '% FLAG') AS flag_rows,
              count(*) FILTER (WHERE evaluation_type_code LIKE '% FLAG' AND curr_rating_ref_i IS NULL)
                AS flag_rows_without_ref
       FROM backfill_evidence GROUP BY 1)
SELECT days.run_day, coalesce(snapshot_rows, 0) AS snapshot_rows, coalesce(valid_rows, 0) AS valid_rows,
  coalesce(delta_rows, 0) AS delta_rows, coalesce(new_customers, 0) AS new_customers,
  coalesce(factor_rows, 0) AS factor_rows, coalesce(flag_rows, 0) AS flag_rows,
  coalesce(flag_rows_without_ref, 0) AS flag_rows_without_ref
FROM days LEFT JOIN snap USING (run_day) LEFT JOIN dl USING (run_day) LEFT JOIN ev USING (run_day)"""
