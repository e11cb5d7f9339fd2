"""Reference SQL (DuckDB dialect) for the data-quality checks."""

_LD = "(load_timestamp AT TIME ZONE 'UTC')::DATE"
_VALID_LIST = "('LOW', 'MEDIUM', 'HIGH', 'VERY HIGH')"

SNAPSHOT_QUALITY_REPORT_SQL = f"""WITH s AS (SELECT *, {_LD} AS ld FROM rating_snapshots),
dist AS (SELECT ld, count(*) AS n FROM (SELECT DISTINCT * FROM s) GROUP BY ld),
dup AS (SELECT ld, count(*) AS n FROM (SELECT ld, customer_id FROM s WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 2) GROUP BY ld)
SELECT s.ld AS load_day, count(*) AS rows,
  count(*) FILTER (WHERE curr_rating_value IN {_VALID_LIST}) AS valid_rows,
  count(*) FILTER (WHERE curr_rating_value = 'UNRATED') AS unrated_rows,
  count(*) FILTER (WHERE curr_rating_value IS NULL) AS null_rating_rows,
  count(*) FILTER (WHERE curr_rating_value IS NOT NULL AND curr_rating_value NOT IN {_VALID_LIST}
                   AND curr_rating_value <> 'UNRATED') AS other_invalid_rows,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
  count(*) - any_value(dist.n) AS repeated_rows,
  coalesce(any_value(dup.n), 0) AS duplicate_customers,
  count(*) FILTER (WHERE curr_rating_timestamp IS NULL) AS null_rating_time_rows,
  count(*) FILTER (WHERE year IS DISTINCT FROM year(s.ld) OR month IS DISTINCT FROM month(s.ld)
                   OR day IS DISTINCT FROM day(s.ld)) AS stale_date_rows
FROM s JOIN dist USING (ld) LEFT JOIN dup USING (ld) GROUP BY s.ld"""

DUPLICATE_SNAPSHOT_KEYS_SQL = f"""WITH s AS (SELECT *, {_LD} AS ld FROM rating_snapshots
                                           WHERE customer_id IS NOT NULL),
d AS (SELECT ld, customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM s) GROUP BY ALL)
SELECT s.ld AS load_day, s.customer_id, count(*) AS rows, any_value(d.n) AS distinct_rows,
       count(DISTINCT curr_rating_ref_i) AS distinct_refs
FROM s JOIN d USING (ld, customer_id) GROUP BY s.ld, s.customer_id HAVING count(*) >= 2"""

MISSING_SNAPSHOT_DAYS_SQL = f"""WITH d AS (SELECT DISTINCT {_LD} AS ld FROM rating_snapshots),
cal AS (SELECT unnest(generate_series((SELECT min(ld) FROM d), (SELECT max(ld) FROM d),
                                      INTERVAL 1 DAY))::DATE AS day)
SELECT day AS missing_day, (SELECT min(ld) FROM d WHERE ld > day) AS next_day
FROM cal WHERE day NOT IN (SELECT ld FROM d)"""

ORPHAN_EVIDENCE_SQL = """WITH known AS (SELECT DISTINCT curr_rating_ref_i AS ref FROM rating_snapshots)
SELECT 'factors' AS source, ure_rating_ref_i AS ref, count(*) AS rows,
       min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM rating_factors WHERE ure_rating_ref_i NOT IN (SELECT ref FROM known) GROUP BY ALL
UNION ALL
SELECT 'flags', curr_rating_ref_i, count(*), min(load_timestamp), max(load_timestamp)
FROM rating_flags WHERE curr_rating_ref_i NOT IN (SELECT ref FROM known) GROUP BY ALL"""

LATE_EVIDENCE_SQL = f"""WITH r AS (
  SELECT curr_rating_ref_i AS ref, (min(curr_rating_timestamp) AT TIME ZONE 'UTC')::DATE AS rd
  FROM rating_snapshots WHERE curr_rating_timestamp IS NOT NULL GROUP BY ALL
),
e AS (
  SELECT 'factors' AS source, ure_rating_ref_i AS ref, {_LD} AS ld FROM rating_factors
  UNION ALL SELECT 'flags', curr_rating_ref_i, {_LD} FROM rating_flags
)
SELECT source, rd AS rating_day, ld AS load_day, (ld - rd)::INT AS offset_days, count(*) AS rows
FROM e JOIN r USING (ref) WHERE ld <> rd GROUP BY ALL"""

FACTOR_CUSTOMER_MISMATCH_SQL = """WITH o AS (
  SELECT curr_rating_ref_i AS ref, min(customer_id) AS owner, count(DISTINCT customer_id) AS n
  FROM rating_snapshots WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT f.customer_id, f.ure_rating_ref_i, f.evaluation_type_code, f.load_timestamp,
       o.owner AS owner_customer_id, o.n AS ref_owners
FROM rating_factors f JOIN o ON o.ref = f.ure_rating_ref_i
WHERE f.customer_id IS NULL OR f.customer_id <> o.owner"""

PREV_LINK_CHECK_SQL = f"""WITH s AS (SELECT *, {_LD} AS ld FROM rating_snapshots),
own AS (SELECT DISTINCT customer_id, curr_rating_ref_i FROM s WHERE customer_id IS NOT NULL)
SELECT customer_id, curr_rating_ref_i, prev_rating_ref_i, min(ld) AS first_load_day,
  EXISTS (SELECT 1 FROM own o WHERE o.curr_rating_ref_i = x.prev_rating_ref_i) AS other_customer
FROM s x
WHERE customer_id IS NOT NULL AND prev_rating_ref_i IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM own o WHERE o.customer_id = x.customer_id
                  AND o.curr_rating_ref_i = x.prev_rating_ref_i)
GROUP BY customer_id, curr_rating_ref_i, prev_rating_ref_i"""

RATING_LINEAGE_ROOTS_SQL = """WITH RECURSIVE
nodes AS (SELECT DISTINCT curr_rating_ref_i AS ref FROM rating_snapshots
          WHERE curr_rating_ref_i IS NOT NULL),
edge AS (SELECT curr_rating_ref_i AS ref, min(prev_rating_ref_i) AS parent FROM rating_snapshots
         WHERE curr_rating_ref_i IS NOT NULL AND prev_rating_ref_i IS NOT NULL GROUP BY ALL),
walk(start, cur, depth, path) AS (
  SELECT ref, ref, 0, [ref] FROM nodes
  UNION ALL
  SELECT w.start, e.parent, w.depth + 1, list_append(w.path, e.parent)
  FROM walk w JOIN edge e ON e.ref = w.cur
  WHERE len(list_distinct(w.path)) = len(w.path)
),
ends AS (
  SELECT start, arg_max(cur, depth) AS last, max(depth) AS depth,
         bool_or(len(list_distinct(path)) < len(path)) AS cyc
  FROM walk GROUP BY start
)
SELECT start AS curr_rating_ref_i, CASE WHEN cyc THEN NULL ELSE last END AS root_ref,
       CASE WHEN cyc THEN NULL ELSE depth END::INT AS depth
FROM ends"""

LINKED_CUSTOMER_GROUPS_SQL = """WITH RECURSIVE
e AS (
  SELECT DISTINCT customer_id AS c, curr_rating_ref_i AS r FROM rating_snapshots
  WHERE customer_id IS NOT NULL AND curr_rating_ref_i IS NOT NULL
  UNION
  SELECT DISTINCT customer_id, ure_rating_ref_i FROM rating_factors
  WHERE customer_id IS NOT NULL AND ure_rating_ref_i IS NOT NULL
),
cc AS (SELECT DISTINCT a.c AS a, b.c AS b FROM e a JOIN e b ON a.r = b.r),
reach(a, b) AS (
  SELECT a, b FROM cc
  UNION
  SELECT r.a, cc.b FROM reach r JOIN cc ON cc.a = r.b
),
g AS (SELECT a AS customer_id, min(b) AS group_id FROM reach GROUP BY a),
sz AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT customer_id, group_id, group_size FROM g JOIN sz USING (group_id) WHERE group_size >= 2"""

SNAPSHOT_CHANGE_LOG_SQL = f"""WITH t AS (
  SELECT DISTINCT {_LD} AS ld, customer_id, customer_name, customer_gender, customer_age,
    trigger_flag, curr_rating_value, curr_rating_timestamp, curr_rating_ref_i, curr_rating_srce_c,
    prev_rating_value, prev_rating_timestamp, prev_rating_ref_i, prev_rating_srce_c
  FROM rating_snapshots WHERE customer_id IS NOT NULL
),
days AS (SELECT DISTINCT ld FROM t),
nx AS (SELECT ld, lead(ld) OVER (ORDER BY ld) AS nd FROM days),
c AS (SELECT ld, customer_id, count(*) AS n,
             list(t ORDER BY t::VARCHAR) AS content FROM t GROUP BY ALL),
p AS (SELECT nx.nd AS ld, c.customer_id, c.n, c.content FROM c JOIN nx USING (ld)
      WHERE nx.nd IS NOT NULL)
SELECT coalesce(c.ld, p.ld) AS load_day, coalesce(c.customer_id, p.customer_id) AS customer_id,
  CASE WHEN p.n IS NULL THEN 'insert' WHEN c.n IS NULL THEN 'delete' ELSE 'update' END AS op,
  coalesce(c.n, 0) AS rows
FROM c FULL JOIN p ON c.ld = p.ld AND c.customer_id = p.customer_id
WHERE p.n IS NULL OR c.n IS NULL
   OR list_transform(c.content, lambda x: struct_pack(a := x.customer_name, b := x.customer_gender,
        c := x.customer_age, d := x.trigger_flag, e := x.curr_rating_value,
        f := x.curr_rating_timestamp, g := x.curr_rating_ref_i, h := x.curr_rating_srce_c,
        i := x.prev_rating_value, j := x.prev_rating_timestamp, k := x.prev_rating_ref_i,
        l := x.prev_rating_srce_c))::VARCHAR
   IS DISTINCT FROM
      list_transform(p.content, lambda x: struct_pack(a := x.customer_name, b := x.customer_gender,
        c := x.customer_age, d := x.trigger_flag, e := x.curr_rating_value,
        f := x.curr_rating_timestamp, g := x.curr_rating_ref_i, h := x.curr_rating_srce_c,
        i := x.prev_rating_value, j := x.prev_rating_timestamp, k := x.prev_rating_ref_i,
        l := x.prev_rating_srce_c))::VARCHAR"""
