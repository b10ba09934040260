"""DuckDB SQL for the queries that split samples and apply saved calibrations."""

from batchspectra.plans.shared_sql import (
    VALIDATED_MODELS,
    COMPLETE_SPECTRA,
    DEPLOYED_MODEL_PARAMETERS,
    ERROR_METRICS,
    VALID_MODEL_PARAMETERS,
    ceil_to,
    estimates,
    features,
)

TRAIN_TEST_SPLIT = """
SELECT id, batch_number, CAST('0x' || md5('1:' || id)[:8] AS BIGINT) % 5 = 0 AS is_holdout
FROM spectra
"""

PLS_PREDICT = f"""
SELECT id, model_id, if(isfinite(penicillin_g_l), penicillin_g_l, NULL) AS measured, predicted
FROM {estimates(COMPLETE_SPECTRA)} JOIN spectra USING (id)
"""

PLS_PREDICT_CYCLE_SCALED = f"""
WITH cycles AS (SELECT id, {ceil_to("sample_ts", 300)} AS cycle_end FROM spectra),
centred AS (
    SELECT *, count(*) OVER w AS n_in_cycle, value - avg(value) OVER w AS centred,
           stddev_pop(value) OVER w AS deviation
    FROM {features(COMPLETE_SPECTRA)} JOIN cycles USING (id)
    WINDOW w AS (PARTITION BY cycle_end, channel))
SELECT id, cycle_end, n_in_cycle,
       intercept + sum(coef * centred / if(deviation < 1e-9, 1, deviation)) AS predicted_cycle,
       intercept + sum(coef * (value - mean) / std) AS predicted_model
FROM centred JOIN {DEPLOYED_MODEL_PARAMETERS} USING (channel) GROUP BY id, cycle_end, n_in_cycle, intercept
"""

COMPARE_SAVED_MODELS = f"""
WITH errors AS (
    SELECT model_id, predicted - penicillin_g_l AS error
    FROM {estimates(COMPLETE_SPECTRA, VALID_MODEL_PARAMETERS)} JOIN spectra USING (id)
    WHERE isfinite(penicillin_g_l))
SELECT model_id, status, count(error) AS n, {ERROR_METRICS}
FROM {VALIDATED_MODELS} LEFT JOIN errors USING (model_id) GROUP BY ALL
"""
