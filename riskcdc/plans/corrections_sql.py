"""Reference SQL (DuckDB dialect) for the upkeep of a filled store, at the default days.

They reuse the statements of an uninterrupted backfill. ``backfill_delta`` and ``backfill_evidence`` are
its delta and evidence rows with their ``run_day``.
"""

from riskcdc.plans.capture_sql import (
    BACKFILL_EVIDENCE_CTE,
    BACKFILL_SQL,
    DETAILS_OF_BACKFILL,
    DETAILS_OUT,
    EVIDENCE_OUT,
    STREAM_DAILY_DELTA_SQL,
    STREAM_EVIDENCE_SQL,
)


def with_last_arrived_baseline(sql: str) -> str:
    """A backfill statement in which each day compares with the latest earlier day that has a snapshot."""
    return sql.replace(
        "ld + 1 AS b_day",
        """(
    SELECT following FROM (
      SELECT arrived, lead(arrived) OVER (ORDER BY arrived) AS following
      FROM (SELECT DISTINCT (load_timestamp AT TIME ZONE 'UTC')::DATE AS arrived FROM rating_snapshots)
    ) WHERE arrived = ld
  ) AS b_day""",
    )


SNAPSHOT_GAP_REPAIR_SQL = with_last_arrived_baseline(BACKFILL_SQL)
REPAIRED_DELTA_SQL = with_last_arrived_baseline(STREAM_DAILY_DELTA_SQL)
REPAIRED_EVIDENCE_SQL = with_last_arrived_baseline(STREAM_EVIDENCE_SQL)

_MISSED = f"""{BACKFILL_EVIDENCE_CTE},
first_days AS (
  SELECT curr_rating_ref_i AS ref, min(run_day) AS run_day FROM backfill_delta
  WHERE curr_rating_ref_i IS NOT NULL GROUP BY ALL
),
captured AS (SELECT DISTINCT curr_rating_ref_i AS ref, run_day AS fd FROM backfill_delta),
owners AS (
  SELECT DISTINCT r.ref, d.customer_id FROM first_days r
  JOIN backfill_delta d ON d.curr_rating_ref_i = r.ref AND d.run_day = r.run_day
),
late_flags AS (
  SELECT o.customer_id, r.ref, fl.*, r.run_day FROM fl JOIN first_days r ON r.ref = fl.curr_rating_ref_i
  JOIN owners o ON o.ref = r.ref
  WHERE NOT EXISTS (SELECT 1 FROM captured c WHERE c.ref = r.ref AND c.fd = fl.fd)
),
missed AS (
  SELECT f.customer_id, r.ref AS curr_rating_ref_i, f.evaluation_type_code, f.evaluation_code, f.evaluation_value, r.run_day
  FROM fac f JOIN first_days r ON r.ref = f.ure_rating_ref_i
  WHERE NOT EXISTS (SELECT 1 FROM captured c WHERE c.ref = r.ref AND c.fd = f.fd)
  UNION ALL
  SELECT customer_id, ref, 'TRAFFIC VIOLATION FLAG', traffic_violation_flag, CAST(traffic_violation_score AS VARCHAR), run_day FROM late_flags
  UNION ALL SELECT customer_id, ref, 'LICENSE FLAG', license_flag, NULL, run_day FROM late_flags
  UNION ALL SELECT customer_id, ref, 'ILLEGAL PARKING FLAG', illegal_parking_flag, NULL, run_day FROM late_flags
  UNION ALL SELECT customer_id, ref, 'AGE FLAG', age_f, NULL, run_day FROM late_flags
)"""

EVIDENCE_CATCH_UP_SQL = f"WITH {_MISSED} SELECT {EVIDENCE_OUT} FROM missed"

# Details of the backfill once the missed evidence is stored.
CAUGHT_UP_DETAILS_SQL = f"""WITH {_MISSED},
completed AS (SELECT * FROM backfill_evidence UNION ALL SELECT * FROM missed),
{DETAILS_OF_BACKFILL.replace("backfill_evidence", "completed")}
SELECT {DETAILS_OUT} FROM backfill_details"""

_ERASED = f"""{BACKFILL_EVIDENCE_CTE},
gone AS (
  SELECT DISTINCT customer_id FROM backfill_delta d WHERE customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM rating_snapshots s
    WHERE s.customer_id = d.customer_id AND (s.load_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-03-30')
),
gone_refs AS (SELECT DISTINCT curr_rating_ref_i AS ref FROM backfill_delta JOIN gone USING (customer_id)),
kept_delta AS (
  SELECT * FROM backfill_delta d
  WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.customer_id = d.customer_id)
    AND NOT (customer_id IS NULL AND EXISTS (SELECT 1 FROM gone_refs g WHERE g.ref = d.curr_rating_ref_i))
),
kept_evidence AS (
  SELECT * FROM backfill_evidence e
  WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.customer_id = e.customer_id)
    AND (NOT EXISTS (SELECT 1 FROM gone_refs g WHERE g.ref = e.curr_rating_ref_i)
         OR EXISTS (SELECT 1 FROM kept_delta k WHERE k.curr_rating_ref_i = e.curr_rating_ref_i))
)"""

CUSTOMER_ERASURE_SQL = f"""WITH {_ERASED},
{DETAILS_OF_BACKFILL.replace("backfill_delta", "kept_delta").replace("backfill_evidence", "kept_evidence")}
SELECT {DETAILS_OUT} FROM backfill_details"""
KEPT_DELTA_SQL = f"WITH {_ERASED} SELECT * EXCLUDE (run_day) FROM kept_delta"
KEPT_EVIDENCE_SQL = f"WITH {_ERASED} SELECT {EVIDENCE_OUT} FROM kept_evidence"

EVIDENCE_HISTORY_SQL = STREAM_EVIDENCE_SQL
DAY_FOLDER_MIGRATION_SQL = BACKFILL_SQL

# Rows and refs by table and day: of the backfill, and of 18 March compared with 16 March in its place.
_REPUBLISHED = BACKFILL_EVIDENCE_CTE.replace("ld + 1 AS b_day", "ld + 2 AS b_day")
_VOLUME = """
SELECT 'delta' AS table_name, run_day, curr_rating_ref_i AS ref FROM backfill_delta
UNION ALL SELECT 'evidence', run_day, curr_rating_ref_i FROM backfill_evidence
UNION ALL SELECT 'details', run_day, curr_rating_ref_i FROM backfill_delta"""
DAY_PUBLICATION_SQL = f"""
WITH old AS (WITH {BACKFILL_EVIDENCE_CTE} {_VOLUME}),
new AS (WITH {_REPUBLISHED} {_VOLUME}),
seen AS (
  SELECT 1 AS attempt, * FROM old
  UNION ALL SELECT 2, * FROM old WHERE run_day <> DATE '2025-03-18'
  UNION ALL SELECT 2, * FROM new WHERE run_day = DATE '2025-03-18'
),
every AS (
  SELECT attempt, table_name, run_day::DATE AS run_day
  FROM range(DATE '2025-03-01', DATE '2025-03-31', INTERVAL 1 DAY) d(run_day),
       (VALUES (1), (2)) a(attempt), (VALUES ('delta'), ('evidence'), ('details')) t(table_name)
)
SELECT attempt, table_name, run_day, count(seen.table_name) AS rows, count(DISTINCT ref) AS refs
FROM every LEFT JOIN (SELECT *, run_day AS same_day FROM seen) seen USING (attempt, table_name, run_day)
GROUP BY ALL"""
