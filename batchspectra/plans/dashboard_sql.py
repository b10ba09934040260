"""DuckDB SQL for the dashboard queries."""

from batchspectra.plans.shared_sql import ERROR_METRICS, FEATURE_ROWS, latest_per_id


def _scored_pairs_sql(relation: str) -> str:
    return f"""(
        SELECT *, penicillin_concentration_g_l AS measured,
               predicted_penicillin_concentration AS predicted, predicted - measured AS error
        FROM {relation} WHERE isfinite(measured) AND isfinite(predicted))"""


_SCORED_PAIRS = _scored_pairs_sql(FEATURE_ROWS)
_SERIES_VALUES = f"""(
    SELECT batch_number, unnest(['measured', 'predicted']) AS series,
           unnest([measured, predicted]) AS value
    FROM {_SCORED_PAIRS})"""
_SCOPE = "if(batch_number IS NULL, 'all', 'batch') AS scope"
_CONDITION_COLUMNS = (
    "fault_reference, recipe_0_or_operator_1_controlled, pat_control, fault_flag"
)

FEATURE_VIEW = f"SELECT * FROM {FEATURE_ROWS}"

PREDICTED_VS_ACTUAL = f"""
SELECT id, predicted_penicillin_concentration AS predicted, s.penicillin_concentration_g_l AS actual
FROM {latest_per_id("t_raman_prediction", "scored_ts")} JOIN {latest_per_id("t_sample_context")} s USING (id)
"""

OVERALL_RMSE = f"""
SELECT count(*) AS n, sqrt(avg(error * error)) AS rmse
FROM {_scored_pairs_sql(latest_per_id("t_raman_prediction", "scored_ts"))}
"""

MODEL_ACCURACY = f"""
SELECT {_SCOPE}, batch_number, count(*) AS n, avg(measured) AS mean_measured,
       avg(predicted) AS mean_predicted, {ERROR_METRICS}
FROM {_SCORED_PAIRS} GROUP BY ROLLUP (batch_number) HAVING count(*) > 0
"""

ACCURACY_BY_CONDITION = f"""
SELECT {_CONDITION_COLUMNS}, count(*) AS n, {ERROR_METRICS}
FROM {_SCORED_PAIRS} GROUP BY CUBE ({_CONDITION_COLUMNS}) HAVING count(*) > 0
"""

CONCENTRATION_DISTRIBUTION = f"""
SELECT series,
       CASE WHEN value < 0 THEN 0 WHEN value >= 40 THEN 21 ELSE 1 + floor(value / 2)::INT END
           AS bin,
       count(*) AS n, count(*) / (SELECT count(*) FROM {_SCORED_PAIRS}) AS share
FROM {_SERIES_VALUES} GROUP BY series, bin
"""

PARITY_GRID = f"""
SELECT CAST(greatest(-1, least(40, floor(measured))) AS INT) AS measured_bin,
       CAST(greatest(-1, least(40, floor(predicted))) AS INT) AS predicted_bin,
       count(*) AS n, count(DISTINCT batch_number) AS n_batches,
       count(*) FILTER (fault_flag = 1) AS n_flagged
FROM {_SCORED_PAIRS} GROUP BY ALL
"""

DISTRIBUTION_DISTANCE = f"""
WITH gaps AS (
    SELECT batch_number, value,
           abs(sum(if(series = 'measured', 1, -1)) OVER (PARTITION BY batch_number ORDER BY value))
               AS gap
    FROM (SELECT unnest([batch_number, NULL]) AS batch_number, series, value FROM {_SERIES_VALUES}))
SELECT {_SCOPE}, batch_number, count(*) // 2 AS n, max(gap) / n AS ks,
       first(value ORDER BY gap DESC, value) AS at_value
FROM gaps GROUP BY batch_number
"""

WORST_PREDICTIONS = f"""
SELECT batch_number,
       CAST(row_number() OVER (PARTITION BY batch_number ORDER BY abs(error) DESC, id) AS INT)
           AS error_rank,
       id, time_hrs, fault_flag, measured, predicted, error
FROM {_SCORED_PAIRS} QUALIFY error_rank <= 5
"""

RECALIBRATE_PREDICTIONS = f"""
WITH lines AS (
    SELECT batch_number,
           if(min(predicted) = max(predicted), 1, regr_slope(measured, predicted)) AS slope,
           avg(measured) - slope * avg(predicted) AS intercept
    FROM {_SCORED_PAIRS} GROUP BY batch_number)
SELECT batch_number, count(*) AS n, slope, intercept, sqrt(avg(error * error)) AS rmse_before,
       sqrt(avg(pow(slope * predicted + intercept - measured, 2))) AS rmse_after
FROM {_SCORED_PAIRS} JOIN lines USING (batch_number) GROUP BY ALL
"""

ROLLING_ERROR = f"""
SELECT id, batch_number, CAST(count(*) OVER w AS INT) AS n_window,
       avg(predicted) OVER w AS mean_predicted, avg(error) OVER w AS bias,
       sqrt(avg(error * error) OVER w) AS rmse
FROM {_SCORED_PAIRS} WINDOW w AS (PARTITION BY batch_number ORDER BY id ROWS 24 PRECEDING)
"""

RESIDUAL_CUSUM = f"""
WITH sums AS (
    SELECT *, sum(error - 1) OVER w AS up, sum(-error - 1) OVER w AS down
    FROM {_SCORED_PAIRS} WINDOW w AS (PARTITION BY batch_number ORDER BY id))
SELECT id, batch_number, error, up - least(0, min(up) OVER w) AS cusum_high,
       down - least(0, min(down) OVER w) AS cusum_low
FROM sums WINDOW w AS (PARTITION BY batch_number ORDER BY id)
"""

BATCH_SUMMARY = f"""
WITH samples AS (
    SELECT *, penicillin_concentration_g_l AS y, isfinite(y) AND y > 0 AS counts,
           id IN (SELECT id FROM t_raman_prediction) AS scored
    FROM {latest_per_id("t_sample_context")})
SELECT batch_number, count(*) AS n_samples, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts,
       max(time_hrs) FILTER (isfinite(time_hrs)) AS duration_hrs,
       count(*) FILTER (fault_reference = 1) AS n_faulty, count(*) FILTER (scored) AS n_scored,
       max(y) FILTER (counts) AS peak_concentration,
       first(id ORDER BY y DESC, id) FILTER (counts) AS peak_id,
       arg_max(y, id) FILTER (counts) AS final_concentration
FROM samples GROUP BY batch_number
"""

TRAJECTORY_ENVELOPE = f"""
WITH samples AS (
    SELECT *, penicillin_concentration_g_l AS y,
           NOT bool_or(fault_reference = 1) OVER (PARTITION BY batch_number) AS normal
    FROM {latest_per_id("t_sample_context")}),
used AS MATERIALIZED (
    SELECT *, CAST(least(floor(time_hrs / 24), 12) AS INT) AS stage FROM samples
    WHERE isfinite(time_hrs) AND isfinite(y) AND time_hrs > 0 AND y > 0),
ranked AS (
    SELECT stage, y, 100 * count(*) OVER (PARTITION BY stage ORDER BY y) AS reached,
           count(*) OVER (PARTITION BY stage) AS size
    FROM used WHERE normal),
bands AS (
    SELECT stage, min(y) FILTER (reached >= 5 * size) AS band_low,
           min(y) FILTER (reached >= 50 * size) AS band_median,
           min(y) FILTER (reached >= 95 * size) AS band_high
    FROM ranked GROUP BY stage)
SELECT batch_number, stage, count(*) AS n, avg(y) AS mean_concentration,
       band_low, band_median, band_high,
       CAST(sum(CAST(y < band_low AS INT)) AS BIGINT) AS n_below,
       CAST(sum(CAST(y > band_high AS INT)) AS BIGINT) AS n_above
FROM used LEFT JOIN bands USING (stage) GROUP BY ALL
"""

LAB_SAMPLING_BACKTEST = f"""
WITH compared AS (
    SELECT *, row_number() OVER period > 1 AS is_test, first(measured) OVER period AS lab_measured,
           first(error) OVER period AS lab_error
    FROM {_SCORED_PAIRS}, (VALUES (12), (24), (48)) intervals(interval_hrs)
    WHERE measured > 0 AND isfinite(time_hrs) AND time_hrs > 0
    WINDOW period AS (PARTITION BY interval_hrs, batch_number, floor(time_hrs / interval_hrs)
                      ORDER BY time_hrs, id))
SELECT interval_hrs, batch_number, count(*) FILTER (NOT is_test) AS n_lab,
       count(*) FILTER (is_test) AS n_test,
       sqrt(avg((lab_measured - measured) ** 2) FILTER (is_test)) AS lab_only_rmse,
       sqrt(avg(error ** 2) FILTER (is_test)) AS spectrum_only_rmse,
       sqrt(avg((error - lab_error) ** 2) FILTER (is_test)) AS corrected_rmse
FROM compared GROUP BY ALL
"""
