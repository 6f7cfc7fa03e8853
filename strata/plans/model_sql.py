"""Reference SQL (DuckDB dialect) of the pipeline's models, as CTE lists.

Each constant states what a model returns in the most direct way: plain
windows over a whole key and plain joins, with no attention to scale.  Tests
run them over the raw tables (registered as views under their names) and
compare the Spark models with them.
"""

NORM = "upper(trim({}, ' '))"
MAX_TS = "TIMESTAMP '9999-12-31 00:00:00'"
MAX_DATE = "DATE '9999-12-31'"
FACETS = ["lifecycle", "business_intention", "outcome", "play_type", "well_role",
          "well_condition", "product_type", "product_significance"]

STAGED_WELL_CTE = """
staged_well AS (
  SELECT uwi AS well_id, well_name, country, state_province, basin, current_class,
         current_status, well_intent, well_profile, business_unit_code, jv_contract_name,
         last_updated_at AS source_last_updated_at
  FROM well)"""

STAGED_STATUS_CTE = """
staged_status AS (
  SELECT well_status_id, uwi AS well_id, lifecycle, business_intention, outcome, play_type,
         role AS well_role, condition AS well_condition, product_type, product_significance,
         last_updated_at AS source_last_updated_at
  FROM well_status)"""

STAGED_NATIVE_CTE = """
staged_native AS (
  SELECT status_id, uwi AS well_id, source AS source_system,
         upper(trim(status_type, ' ')) AS status_type, status AS status_value, effective_date,
         expiry_date, active_ind, remark, row_created_by, row_created_date AS row_created_at,
         row_changed_by, row_changed_date AS row_changed_at
  FROM well_status_native)"""

NATIVE_LIFECYCLE_CTE = STAGED_NATIVE_CTE + """,
native_lifecycle AS (
  SELECT status_id, well_id, source_system, status_value AS lifecycle, effective_date,
         expiry_date, active_ind, remark, row_created_by, row_created_at, row_changed_by,
         row_changed_at
  FROM staged_native WHERE status_type = 'LIFECYCLE')"""

DIM_CTE = STAGED_WELL_CTE + """,
dim_well AS (
  SELECT w.well_id, w.well_name, w.country, w.state_province, w.basin, w.well_profile,
         w.business_unit_code, w.jv_contract_name, j.interest_pct,
         CASE WHEN j.jv_contract_name IS NOT NULL THEN 'MAPPED' ELSE 'UNMAPPED' END
           AS jv_mapping_status,
         w.source_last_updated_at AS well_source_last_updated_at
  FROM staged_well w LEFT JOIN jv_interest j ON w.jv_contract_name = j.jv_contract_name)"""

CURRENT_STATUS_CTE = STAGED_STATUS_CTE + """,
well_current_status AS (
  SELECT s.well_id, s.well_status_id, w.current_class, w.current_status, w.well_intent,
         s.lifecycle, s.business_intention, s.outcome, s.play_type, s.well_role,
         s.well_condition, s.product_type, s.product_significance,
         s.source_last_updated_at AS status_source_last_updated_at
  FROM staged_status s LEFT JOIN staged_well w ON s.well_id = w.well_id)"""

REPORT_CTE = DIM_CTE + "," + CURRENT_STATUS_CTE + """,
well_reporting_current AS (
  SELECT d.well_id, d.well_name, d.country, d.state_province, d.basin, d.well_profile,
         d.business_unit_code, d.jv_contract_name, d.interest_pct, d.jv_mapping_status,
         c.well_status_id, c.current_class, c.current_status, c.well_intent, c.lifecycle,
         c.business_intention, c.outcome, c.play_type, c.well_role, c.well_condition,
         c.product_type, c.product_significance, d.well_source_last_updated_at,
         c.status_source_last_updated_at
  FROM dim_well d LEFT JOIN well_current_status c ON d.well_id = c.well_id)"""

# Replay of the feed: a row becomes a version when its time beats every earlier
# row of its uwi (in batch, time, sequence order) and every prior version.
SNAPSHOT_CTE = """
feed_valid AS (
  SELECT DISTINCT * FROM well_status_feed
  WHERE uwi IS NOT NULL AND last_updated_at IS NOT NULL),
prior_max AS (
  SELECT uwi, max(last_updated_at) AS pmax FROM well_status_snapshot GROUP BY uwi),
feed_ordered AS (
  SELECT f.*, p.pmax,
         max(f.last_updated_at) OVER (PARTITION BY f.uwi
           ORDER BY f.batch_id, f.last_updated_at, f.change_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_max
  FROM feed_valid f LEFT JOIN prior_max p ON f.uwi = p.uwi),
feed_new AS (
  SELECT * FROM feed_ordered
  WHERE last_updated_at > greatest(coalesce(run_max, TIMESTAMP '0001-01-01'),
                                   coalesce(pmax, TIMESTAMP '0001-01-01'))),
snap_new AS (
  SELECT md5(uwi || '|' || strftime(last_updated_at, '%Y-%m-%d %H:%M:%S.%f'))
           AS snapshot_version_id,
         well_status_id, uwi, lifecycle, business_intention, outcome, play_type, role,
         condition, product_type, product_significance, last_updated_at,
         last_updated_at AS valid_from,
         lead(last_updated_at) OVER (PARTITION BY uwi ORDER BY last_updated_at) AS valid_to,
         batch_id
  FROM feed_new),
first_new AS (SELECT uwi, min(valid_from) AS fnew FROM snap_new GROUP BY uwi),
snapshot AS (
  SELECT s.snapshot_version_id, s.well_status_id, s.uwi, s.lifecycle, s.business_intention,
         s.outcome, s.play_type, s.role, s.condition, s.product_type, s.product_significance,
         s.last_updated_at, s.valid_from,
         CASE WHEN s.valid_to IS NULL THEN f.fnew ELSE s.valid_to END AS valid_to
  FROM well_status_snapshot s LEFT JOIN first_new f ON s.uwi = f.uwi
  UNION ALL
  SELECT snapshot_version_id, well_status_id, uwi, lifecycle, business_intention, outcome,
         play_type, role, condition, product_type, product_significance, last_updated_at,
         valid_from, valid_to
  FROM snap_new)"""


def history_cte(name: str, snapshot: str) -> str:
    return f"""
{name} AS (
  SELECT uwi AS well_id, well_status_id, lifecycle, business_intention, outcome, play_type,
         role AS well_role, condition AS well_condition, product_type, product_significance,
         valid_from, valid_to, valid_to IS NULL AS is_current,
         last_updated_at AS source_last_updated_at, snapshot_version_id AS status_version_id
  FROM {snapshot})"""


HISTORY_CTE = SNAPSHOT_CTE + "," + history_cte("history", "snapshot")
PRIOR_HISTORY_CTE = history_cte("prior_history", "well_status_snapshot")


def change_log_cte(name: str, history: str) -> str:
    lags = ",\n         ".join(f"lag({f}) OVER w AS old_{f}" for f in FACETS)
    unions = "\n    UNION ALL\n".join(
        f"    SELECT well_id, status_version_id, prev_id, well_status_id, valid_from,"
        f" '{f}', old_{f}, {f} FROM {name}_prev WHERE prev_id IS NOT NULL" for f in FACETS)
    return f"""
{name}_prev AS (
  SELECT h.*, lag(status_version_id) OVER w AS prev_id,
         {lags}
  FROM {history} h
  WINDOW w AS (PARTITION BY well_id ORDER BY valid_from, status_version_id)),
{name}_pairs (well_id, status_version_id, previous_status_version_id, well_status_id,
              changed_at, changed_field, old_value, new_value) AS (
{unions}),
{name} AS (
  SELECT *, CASE WHEN old_value IS NULL THEN 'VALUE_POPULATED'
                 WHEN new_value IS NULL THEN 'VALUE_CLEARED'
                 WHEN {NORM.format('old_value')} = {NORM.format('new_value')}
                   THEN 'FORMAT_ONLY_CHANGE'
                 ELSE 'VALUE_CHANGE' END AS change_type
  FROM {name}_pairs WHERE old_value IS DISTINCT FROM new_value)"""


CHANGE_LOG_CTE = HISTORY_CTE + "," + change_log_cte("change_log", "history")
PRIOR_CHANGE_LOG_CTE = PRIOR_HISTORY_CTE + "," + change_log_cte("prior_change_log",
                                                                 "prior_history")

PERIODS_CTE = HISTORY_CTE + """,
periods_prev AS (
  SELECT h.*, lag(lifecycle) OVER w AS prev_lc, row_number() OVER w AS rn
  FROM history h WINDOW w AS (PARTITION BY well_id ORDER BY valid_from, status_version_id)),
periods_kept AS (
  SELECT * FROM periods_prev WHERE rn = 1 OR lifecycle IS DISTINCT FROM prev_lc),
periods_raw AS (
  SELECT well_id, lifecycle, valid_from AS snapshot_valid_from,
         lead(valid_from) OVER (PARTITION BY well_id ORDER BY valid_from, status_version_id)
           AS snapshot_valid_to,
         source_last_updated_at, status_version_id AS starting_status_version_id
  FROM periods_kept),
periods AS (
  SELECT well_id, lifecycle, snapshot_valid_from, snapshot_valid_to,
         snapshot_valid_to IS NULL AS is_current, source_last_updated_at,
         starting_status_version_id
  FROM periods_raw)"""

RECONCILE_CTE = PERIODS_CTE + "," + NATIVE_LIFECYCLE_CTE + f""",
alignment AS (
  SELECT p.well_id, p.lifecycle AS snapshot_lifecycle, p.snapshot_valid_from,
         p.snapshot_valid_to, p.is_current AS snapshot_is_current,
         p.starting_status_version_id, v.status_id AS native_status_id,
         v.lifecycle AS native_lifecycle, v.effective_date AS native_effective_date,
         v.expiry_date AS native_expiry_date, v.active_ind AS native_active_ind,
         CASE WHEN v.well_id IS NULL THEN 'NO_NATIVE_PERIOD'
              WHEN p.lifecycle = v.lifecycle THEN 'EXACT_MATCH'
              WHEN {NORM.format('p.lifecycle')} = {NORM.format('v.lifecycle')}
                THEN 'FORMAT_ONLY_MATCH'
              ELSE 'VALUE_MISMATCH' END AS alignment_status
  FROM periods p LEFT JOIN native_lifecycle v
    ON p.well_id = v.well_id AND v.effective_date <= CAST(p.snapshot_valid_from AS DATE)
   AND (v.expiry_date IS NULL OR v.expiry_date > CAST(p.snapshot_valid_from AS DATE))),
firsts AS (
  SELECT well_id, min(snapshot_valid_from) AS first_obs FROM periods GROUP BY well_id),
coverage AS (
  SELECT v.status_id AS native_status_id, v.well_id, v.lifecycle AS native_lifecycle,
         v.effective_date AS native_effective_date, v.expiry_date AS native_expiry_date,
         v.active_ind AS native_active_ind, f.first_obs AS first_snapshot_observed_at,
         p.lifecycle AS snapshot_lifecycle, p.snapshot_valid_from, p.snapshot_valid_to,
         p.starting_status_version_id,
         CASE WHEN v.expiry_date IS NOT NULL
                   AND CAST(v.expiry_date AS TIMESTAMP) <= f.first_obs
                THEN 'BEFORE_SNAPSHOT_OBSERVATION'
              WHEN p.well_id IS NULL THEN 'MISSED_WITHIN_SNAPSHOT_WINDOW'
              WHEN p.snapshot_valid_from <= greatest(CAST(v.effective_date AS TIMESTAMP),
                                                     f.first_obs)
                   AND coalesce(p.snapshot_valid_to, {MAX_TS})
                       >= coalesce(CAST(v.expiry_date AS TIMESTAMP), {MAX_TS})
                THEN 'OBSERVED_WITHIN_SNAPSHOT_WINDOW'
              ELSE 'PARTIALLY_OBSERVED_WITHIN_SNAPSHOT_WINDOW' END AS coverage_status
  FROM native_lifecycle v
  LEFT JOIN firsts f ON v.well_id = f.well_id
  LEFT JOIN periods p
    ON p.well_id = v.well_id AND {NORM.format('p.lifecycle')} = {NORM.format('v.lifecycle')}
   AND CAST(v.effective_date AS TIMESTAMP) < coalesce(p.snapshot_valid_to, {MAX_TS})
   AND p.snapshot_valid_from < coalesce(CAST(v.expiry_date AS TIMESTAMP), {MAX_TS})),
fidelity_flags AS (
  SELECT c.*,
         coalesce(snapshot_lifecycle IS NOT NULL
                  AND CAST(snapshot_valid_from AS DATE) = native_effective_date, false)
           AS start_boundary_matches,
         coalesce(snapshot_lifecycle IS NOT NULL
                  AND coalesce(CAST(snapshot_valid_to AS DATE), {MAX_DATE})
                      = coalesce(native_expiry_date, {MAX_DATE}), false)
           AS end_boundary_matches
  FROM coverage c),
fidelity AS (
  SELECT native_status_id, well_id, native_lifecycle, native_effective_date,
         native_expiry_date, native_active_ind, first_snapshot_observed_at,
         snapshot_lifecycle, snapshot_valid_from, snapshot_valid_to,
         starting_status_version_id, coverage_status AS observation_coverage_status,
         start_boundary_matches, end_boundary_matches,
         CASE WHEN native_expiry_date IS NOT NULL
                   AND CAST(native_expiry_date AS TIMESTAMP) <= first_snapshot_observed_at
                THEN 'BEFORE_SNAPSHOT_OBSERVATION'
              WHEN snapshot_lifecycle IS NULL THEN 'MISSED_NATIVE_PERIOD'
              WHEN start_boundary_matches AND end_boundary_matches THEN 'FULLY_RECONSTRUCTED'
              ELSE 'PARTIALLY_RECONSTRUCTED' END AS reconstruction_status
  FROM fidelity_flags)"""


def with_ctes(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}"
