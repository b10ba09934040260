"""DuckDB SQL equivalents of the load audit queries."""

from batchspectra.plans.shared_sql import ceil_to, floor_to, utc_timestamp, utc_date

_TARGETS = "(VALUES ('sample'), ('raman'), ('prediction')) targets(target)"

SERVED_ROWS = """(
    SELECT 'sample' AS target, id, sample_ts, sample_ts AS version FROM t_sample_context
    UNION ALL SELECT 'raman', id, sample_ts, sample_ts FROM t_raman_context
    UNION ALL SELECT 'prediction', id, sample_ts, scored_ts FROM t_raman_prediction)"""

LATE_ROWS_MISSED = f"""
WITH due AS (
    SELECT DISTINCT id, batch_number, sample_ts,
           {ceil_to("greatest(sample_ts, arrived_ts)", 300)} AS run_ts
    FROM sample_context),
marked AS (
    SELECT *, greatest(
        run_ts - INTERVAL 7 MINUTE,
        (SELECT {floor_to("max(e.sample_ts)", 1)} FROM due e WHERE e.run_ts < due.run_ts)
    ) AS mark_ts
    FROM due)
SELECT *, if(sample_ts < run_ts - INTERVAL 7 MINUTE, 'beyond_lookback', 'behind_mark') AS cause
FROM marked WHERE sample_ts < mark_ts
"""

LOAD_GAPS = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM (
    SELECT target, lag(sample_ts) OVER (PARTITION BY target ORDER BY sample_ts) AS gap_start,
           sample_ts AS gap_end
    FROM {SERVED_ROWS})
WHERE gap_seconds > 420
"""

RECONCILE_SERVING_TABLES = f"""
WITH expected AS (
    SELECT id, sample_date, unnest(['sample', 'raman', 'prediction']) AS target
    FROM (SELECT id, {utc_date("min(sample_ts)")} AS sample_date FROM {SERVED_ROWS} GROUP BY id)),
held AS (
    SELECT id, target, count(*) AS n_rows, count(DISTINCT version) AS n_versions
    FROM {SERVED_ROWS} GROUP BY ALL)
SELECT sample_date, target, count(*) AS n_expected, count(n_rows) AS n_present,
       count(*) - count(n_rows) AS n_missing,
       CAST(coalesce(sum(n_rows - 1), 0) AS BIGINT) AS n_surplus,
       count(*) FILTER (n_versions > 1) AS n_conflicting
FROM expected LEFT JOIN held USING (id, target) GROUP BY ALL
"""

ROW_COUNT = f"""
SELECT target, count(id) AS n_rows
FROM {_TARGETS} LEFT JOIN {SERVED_ROWS} USING (target) GROUP BY ALL
"""

HIGH_WATER_MARK = f"""
WITH starts AS (
    SELECT target,
           {utc_timestamp("2025-03-10 23:05:00")} - to_minutes(if(target = 'prediction', 5, 7)) AS since
    FROM {_TARGETS}),
recent AS (
    SELECT target, sample_ts FROM {SERVED_ROWS} JOIN starts USING (target)
    WHERE sample_ts BETWEEN since AND {utc_timestamp("2025-03-10 23:05:00")})
SELECT target, coalesce({floor_to("max(sample_ts)", 1)}, since) AS mark_ts
FROM starts LEFT JOIN recent USING (target) GROUP BY target, since
"""

LOOKBACK_BOUNDS = f"""
SELECT *, run_ts - INTERVAL 5 MINUTE AS score_from, run_ts - INTERVAL 7 MINUTE AS load_from,
       run_ts - INTERVAL 48 HOUR AS backfill_from
FROM (SELECT {ceil_to("arrived_ts", 300)} AS run_ts, count(*) AS n_arrived
      FROM sample_context GROUP BY ALL)
"""

TRUNCATE_TO_SECOND = f"""
SELECT {floor_to("sample_ts", 1)} AS second_ts, count(*) AS n_rows
FROM t_sample_context GROUP BY ALL
"""
