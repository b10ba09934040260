"""DuckDB SQL for the queries that screen, filter and profile spectra."""

from batchspectra.plans.shared_sql import (
    COMPLETE_SPECTRA,
    DEPLOYED_MODEL_PARAMETERS,
    RECORDED_SPECTRA,
    features,
    finite_or_zero,
    gap_derivative,
    points,
    smoothed,
    without_baseline,
)

_RAW_POINTS = points(COMPLETE_SPECTRA)
_FEATURES = features(COMPLETE_SPECTRA)
_LABELS = "(SELECT id, batch_number, penicillin_g_l AS y FROM spectra)"

PACK_SPECTRUM = f"""
SELECT id, batch_id, [{finite_or_zero("x")} FOR x IN r.intensities] AS intensities,
       CAST(1400 - len([x FOR x IN r.intensities IF isfinite(x)]) AS INT) AS n_filled
FROM {RECORDED_SPECTRA} r
"""

RAW_CHANNEL_HEALTH = """
WITH readings AS (
    SELECT CAST(label[4:] AS INT) AS channel, label, CASE WHEN isfinite(x) THEN x END AS value
    FROM (SELECT COLUMNS('^ch_') FROM raw_samples WHERE raman_recorded = 1)
    UNPIVOT INCLUDE NULLS (x FOR label IN (COLUMNS('^ch_'))))
SELECT CAST(channel AS INT) AS channel, count(value) AS n_values,
       count(label) - count(value) AS n_missing, count(*) FILTER (value = 0) AS n_zero,
       count(*) FILTER (value >= 4095) AS n_saturated,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM range(689, 2090) channels(channel) LEFT JOIN readings USING (channel) GROUP BY ALL
"""

SPECTRUM_QUALITY = """
WITH finite AS (
    SELECT id, i, CASE WHEN isfinite(x) THEN x END AS value
    FROM (SELECT id, generate_subscripts(intensities, 1) AS i, unnest(intensities) AS x
          FROM spectra)),
marked AS (
    SELECT *, value - lag(value) OVER w > 50 AND value - lead(value) OVER w > 50 AS is_spike
    FROM finite WINDOW w AS (PARTITION BY id ORDER BY i))
SELECT id, CAST(count(i) AS INT) AS n_values, CAST(count(i) - count(value) AS INT) AS n_missing,
       CAST(count(*) FILTER (is_spike) AS INT) AS n_spikes,
       CASE WHEN n_values = 0 THEN 'absent'
            WHEN n_values <> 1400 THEN 'wrong_length'
            WHEN n_missing > 0 THEN 'missing_channels'
            WHEN max(value) >= 4095 THEN 'saturated'
            WHEN max(value) = min(value) THEN 'flat'
            WHEN n_spikes > 0 THEN 'spiked'
            ELSE 'ok' END AS status
FROM (SELECT id FROM spectra) LEFT JOIN marked USING (id) GROUP BY id
"""

SPECTRAL_CHANGE = f"""
SELECT id, batch_number, lag(id) OVER w AS previous_id,
       list_distance(filled, lag(filled) OVER w) / sqrt(1400) AS rms_change,
       coalesce(filled = lag(filled) OVER w, false) AS is_frozen
FROM (SELECT *, [{finite_or_zero("x")} FOR x IN intensities] AS filled FROM {COMPLETE_SPECTRA})
WINDOW w AS (PARTITION BY batch_number ORDER BY id)
"""

LINEAR_BASELINE = f"SELECT * FROM {without_baseline(_RAW_POINTS)}"

SAVGOL_SMOOTH = f"SELECT * FROM {smoothed(_RAW_POINTS)}"

NORRIS_WILLIAMS = f"SELECT * FROM {gap_derivative(_RAW_POINTS)}"

PREPROCESS_SPECTRA = f"SELECT * FROM {_FEATURES}"

CHANNEL_STATS = f"""
SELECT channel, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std
FROM {_FEATURES} GROUP BY channel
"""

STANDARDIZE_SPECTRA = f"""
SELECT id, channel, (value - mean) / if(std < 1e-9, 1, std) AS value
FROM {_FEATURES} JOIN ({CHANNEL_STATS}) USING (channel)
"""

BATCH_MEAN_SPECTRA = f"""
SELECT batch_number, channel, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std
FROM {_RAW_POINTS} JOIN {_LABELS} USING (id) GROUP BY ALL
"""

CHANNEL_TARGET_CORRELATION = f"""
SELECT channel, count(*) AS n,
       if(least(stddev_pop(r.value), stddev_pop(y)) < 1e-9, NULL, corr(r.value, y)) AS raw_r,
       if(least(stddev_pop(f.value), stddev_pop(y)) < 1e-9, NULL, corr(f.value, y)) AS feature_r
FROM {_RAW_POINTS} r JOIN {_FEATURES} f USING (id, channel) JOIN {_LABELS} USING (id)
WHERE isfinite(y) GROUP BY channel
"""

CHANNEL_DRIFT = f"""
WITH shifts AS (
    SELECT batch_number, channel, count(*) AS n, abs((avg(value) - mean) / std) AS shift
    FROM {_FEATURES} JOIN {_LABELS} USING (id) JOIN {DEPLOYED_MODEL_PARAMETERS} USING (channel)
    GROUP BY batch_number, channel, mean, std)
SELECT batch_number, n, sqrt(avg(shift * shift)) AS rms_shift, max(shift) AS max_shift,
       arg_max(channel, (shift, channel)) AS worst_channel
FROM shifts GROUP BY ALL
"""
