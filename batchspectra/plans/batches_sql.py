"""DuckDB SQL for the queries on the landed raw rows."""

from batchspectra.plans.shared_sql import (
    batch_context,
    with_batch_numbers,
    utc_timestamp,
)

_NUMBERED_SAMPLES = with_batch_numbers("raw_samples")

BUILD_BATCH_CONTEXT = f"SELECT * FROM {batch_context('raw_samples')}"

SEGMENT_BATCHES = (
    f"SELECT id, time_h, batch_number FROM {_NUMBERED_SAMPLES} WHERE batch_number > 0"
)

NUMBER_BATCH_STARTS = (
    f"SELECT batch_number, id AS start_id FROM {_NUMBERED_SAMPLES} WHERE time_h = 0.2"
)

BATCH_INTERVALS = f"""
SELECT batch_number, min(id) AS start_id,
       coalesce(lead(min(id)) OVER (ORDER BY batch_number), max(id) + 1) AS next_start_id,
       count(*) AS n_rows, max(time_h) FILTER (isfinite(time_h)) AS max_time_h
FROM {_NUMBERED_SAMPLES} WHERE batch_number > 0 GROUP BY batch_number
"""

CONTEXT_IN_INTERVALS = f"""
SELECT DISTINCT id, c.batch_number AS lot_number, i.batch_number, start_id, next_start_id
FROM sample_context c JOIN ({BATCH_INTERVALS}) i ON id >= start_id AND id < next_start_id
"""

BATCH_FIRST_ID = f"""
SELECT CAST(31 AS BIGINT) AS batch_number, min(id) AS first_id
FROM {_NUMBERED_SAMPLES} n WHERE n.batch_number = 31
"""

CADENCE_TIMESTAMPS = f"""
SELECT id, {utc_timestamp("2025-03-11 00:00:00")} + to_milliseconds(60 * (id - min(id) OVER ())) AS sample_ts
FROM raw_samples
"""

CALIBRATION_ROWS = f"""
FROM raw_samples WHERE id IN (SELECT id FROM {_NUMBERED_SAMPLES} WHERE batch_number BETWEEN 1 AND 30)
"""

RECONCILE_BATCH_IDS = f"""
SELECT *, lots_in_batch = 1 AND batches_in_lot = 1 AND batch_number <> 0 AS agrees FROM (
    SELECT batch_number, batch_id, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id,
           count(*) OVER (PARTITION BY batch_number) AS lots_in_batch,
           count(*) OVER (PARTITION BY batch_id) AS batches_in_lot
    FROM {_NUMBERED_SAMPLES} WHERE batch_id IS NOT NULL GROUP BY batch_number, batch_id)
"""

BATCH_CLOCK_AUDIT = """
WITH steps AS (
    SELECT id, time_h - lag(time_h) OVER (PARTITION BY batch_id ORDER BY id) AS step
    FROM raw_samples WHERE isfinite(time_h))
SELECT batch_id, count(*) AS n_rows, count(*) - count(steps.id) AS n_missing,
       count(*) FILTER (time_h = 0.2) AS n_markers, count(*) FILTER (step = 0) AS n_stalled,
       count(*) FILTER (step < 0) AS n_backward, max(step) AS max_step_h
FROM raw_samples LEFT JOIN steps ON steps.id = raw_samples.id
WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

INTERPOLATE_CONCENTRATION = """
WITH known AS (SELECT id, batch_id, penicillin_g_l AS y FROM raw_samples WHERE isfinite(y))
SELECT r.id, r.batch_id,
       CASE WHEN isfinite(penicillin_g_l) THEN penicillin_g_l
            ELSE coalesce(b.y + (a.y - b.y) * (r.id - b.id) / (a.id - b.id), a.y, b.y)
       END AS concentration,
       CASE WHEN isfinite(penicillin_g_l) THEN 'measured'
            WHEN a.id IS NOT NULL AND b.id IS NOT NULL THEN 'interpolated'
            WHEN a.id IS NOT NULL OR b.id IS NOT NULL THEN 'nearest'
            ELSE 'none' END AS method
FROM raw_samples r
ASOF LEFT JOIN known b ON r.batch_id = b.batch_id AND r.id > b.id
ASOF LEFT JOIN known a ON r.batch_id = a.batch_id AND r.id < a.id
"""
