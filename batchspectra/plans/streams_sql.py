"""DuckDB SQL for the final output tables of the streaming jobs."""

from batchspectra.plans.export_sql import WITH_LANDED
from batchspectra.plans.shared_sql import (
    FEATURE_ROWS,
    RECORDED_SPECTRA,
    SOURCE_ROWS,
    estimates,
    floor_to,
    with_batch_numbers,
)

STREAM_INGEST_EXPORT = f"""{WITH_LANDED}
SELECT file_name, count(id) AS n_landed, count(*) - count(id) AS n_quarantined,
       min(id) AS first_id, max(id) AS last_id, count(*) FILTER (time_h = 0.2) AS n_markers,
       coalesce(sum(penicillin_g_l), 0) AS concentration_sum
FROM checked LEFT JOIN landed USING (file_name, line_no)
WHERE status NOT IN ('blank', 'header') GROUP BY file_name
"""

STREAM_SEGMENT_BATCHES = f"""
SELECT id, batch_number, min(id) OVER w AS batch_start_id, row_number() OVER w AS sample_no
FROM {with_batch_numbers("raw_samples")} WHERE batch_number > 0
WINDOW w AS (PARTITION BY batch_number ORDER BY id)
"""

STREAM_LOAD_AND_SCORE = f"""
SELECT id, batch_number, sample_ts, penicillin_concentration_g_l, fault_flag,
       predicted AS predicted_penicillin_concentration
FROM {SOURCE_ROWS} LEFT JOIN {estimates(RECORDED_SPECTRA)} USING (id)
"""

STREAM_FEATURE_VIEW = f"SELECT * FROM {FEATURE_ROWS}"

STREAM_WINDOW_ACCURACY = f"""
WITH errors AS (
    SELECT *, predicted_penicillin_concentration - penicillin_concentration_g_l AS error
    FROM (SELECT DISTINCT * FROM t_raman_prediction)
    WHERE isfinite(predicted_penicillin_concentration) AND isfinite(penicillin_concentration_g_l))
SELECT {floor_to("sample_ts", 300)} AS window_start, count(*) AS n, avg(error) AS bias,
       sqrt(avg(error * error)) AS rmse, max(abs(error)) AS max_abs_error
FROM errors GROUP BY ALL
"""

STREAM_BATCH_PROGRESS = """
SELECT batch_number, count(*) AS n_readings, count(*) FILTER (fault_reference = 1) AS n_faulty,
       max(y) FILTER (isfinite(y)) AS peak_concentration,
       last(id ORDER BY sample_ts, id) AS latest_id, max(sample_ts) AS latest_ts,
       last(time_hrs ORDER BY sample_ts, id) AS latest_time_hrs,
       last(y ORDER BY sample_ts, id) AS latest_concentration
FROM (SELECT DISTINCT *, penicillin_concentration_g_l AS y FROM t_sample_context)
GROUP BY batch_number
"""

STREAM_FAULT_EPISODES = """
WITH instants AS (
    SELECT batch_number, sample_ts, count(DISTINCT id) AS n,
           sample_ts - INTERVAL 5 MINUTE
               > lag(sample_ts) OVER (PARTITION BY batch_number ORDER BY sample_ts) AS after_gap
    FROM t_raman_context WHERE fault_flag = 1 GROUP BY batch_number, sample_ts),
episodes AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY batch_number ORDER BY sample_ts)
               AS episode
    FROM instants)
SELECT batch_number, min(sample_ts) AS first_ts, max(sample_ts) AS last_ts,
       CAST(sum(n) AS BIGINT) AS n_readings
FROM episodes GROUP BY batch_number, episode
"""

STREAM_ARRIVAL_LAG = f"""
SELECT {floor_to("arrived_ts", 300)} AS window_start, count(*) AS n_rows,
       count(*) FILTER (seconds > 420) AS n_overdue,
       avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds
FROM (SELECT *, (epoch_us(arrived_ts) - epoch_us(sample_ts)) / 1e6 AS seconds FROM sample_context)
GROUP BY ALL
"""
