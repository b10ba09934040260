"""DuckDB SQL for the dry runs of the jobs that write the serving tables."""

from batchspectra.plans.shared_sql import (
    COMPLETE_SPECTRA,
    DEPLOYED_MODEL_PARAMETERS,
    RECORDED_SPECTRA,
    SOURCE_ROWS,
    estimates,
    features,
    finite_or_zero,
    floor_to,
    latest_per_id,
    utc_timestamp,
    utc_date,
)
from batchspectra.schemas import SAMPLE_TABLE

_NIGHTLY_RUN = utc_timestamp("2025-03-11 02:00:00")
_CYCLES = [utc_timestamp(f"2025-03-10 23:{minute:02}:00") for minute in (0, 5, 10)]
_NO_LOOKBACK = 10**8


def _window_predicate_sql(table: str, run_time: str, minutes: int) -> str:
    lookback_start = f"{run_time} - to_minutes({minutes})"
    high_water_mark = f"""(
        SELECT coalesce({floor_to("max(sample_ts)", 1)}, {lookback_start})
        FROM {table} WHERE sample_ts BETWEEN {lookback_start} AND {run_time})"""
    return f"sample_ts BETWEEN {high_water_mark} AND {run_time}"


def _cycle_ctes_sql(
    run_times: list[str], load_minutes: int = 7, score_minutes: int = 5
) -> str:
    """Build the CTEs that simulate a sequence of load-and-score cycles.

    ``sample_N``, ``raman_N`` and ``prediction_N`` hold the tables after cycle N, and ``added``
    holds all appended rows.
    """
    ctes = [
        f"source AS MATERIALIZED {SOURCE_ROWS}",
        f"scores AS MATERIALIZED {estimates(RECORDED_SPECTRA)}",
        "sample_0 AS (SELECT *, NULL AS target FROM t_sample_context)",
        "raman_0 AS (SELECT *, NULL AS target FROM t_raman_context)",
        "prediction_0 AS (SELECT *, NULL AS target FROM t_raman_prediction)",
    ]
    for n, run_time in enumerate(run_times):
        for target, column in (
            ("sample", "penicillin_concentration_g_l"),
            ("raman", "fault_flag"),
        ):
            ctes.append(f"""{target}_{n + 1} AS MATERIALIZED (
                FROM {target}_{n} UNION ALL BY NAME
                SELECT '{target}' AS target, id, batch_number, sample_ts, {column} FROM source
                WHERE {_window_predicate_sql(f"{target}_{n}", run_time, load_minutes)} AND arrived_ts <= {run_time}
                  AND id NOT IN (SELECT id FROM {target}_{n}))""")
        ctes.append(f"""prediction_{n + 1} AS MATERIALIZED (
            FROM prediction_{n} UNION ALL BY NAME
            SELECT 'prediction' AS target, id, sample_ts, {run_time} AS scored_ts,
                   predicted AS predicted_penicillin_concentration
            FROM {latest_per_id(f"sample_{n + 1}")} JOIN scores USING (id)
            WHERE {_window_predicate_sql(f"prediction_{n}", run_time, score_minutes)}
              AND id NOT IN (SELECT id FROM prediction_{n}))""")
    final_union = " UNION ALL BY NAME ".join(
        f"FROM {target}_{len(run_times)}"
        for target in ("sample", "raman", "prediction")
    )
    return f"WITH {', '.join(ctes)}, added AS (FROM ({final_union}) WHERE target IS NOT NULL)"


def _loaded_window_sql(keep: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{target}' AS target, id, batch_number, sample_ts, {columns} FROM {SOURCE_ROWS}
            WHERE {_window_predicate_sql(table, _CYCLES[1], 7)} AND arrived_ts <= {_CYCLES[1]}
              AND {keep.format(table=table)}"""
        for target, table, columns in (
            (
                "sample",
                "t_sample_context",
                "penicillin_concentration_g_l, NULL AS fault_flag",
            ),
            ("raman", "t_raman_context", "NULL, fault_flag"),
        )
    )


BACKFILL_SERVING_TABLES = f"""
SELECT * EXCLUDE (arrived_ts) FROM {SOURCE_ROWS}
WHERE arrived_ts <= {_NIGHTLY_RUN}
  AND sample_ts BETWEEN {utc_timestamp("2025-03-09 02:00:00")} AND {_NIGHTLY_RUN}
"""

LOAD_INCREMENT = _loaded_window_sql("id NOT IN (SELECT id FROM {table})")

LOAD_WHOLE_WINDOW = _loaded_window_sql("true")

_DUE_FOR_SCORING = f"""(
    SELECT * FROM {latest_per_id("t_sample_context")}
    WHERE {_window_predicate_sql("t_raman_prediction", _CYCLES[0], 5)}
      AND id NOT IN (SELECT id FROM t_raman_prediction))"""

SCORE_INCREMENT = f"""
SELECT id, penicillin_concentration_g_l, predicted AS predicted_penicillin_concentration, sample_ts,
       {_CYCLES[0]} AS scored_ts
FROM {_DUE_FOR_SCORING} JOIN {estimates(RECORDED_SPECTRA)} USING (id)
"""

SCORE_INCREMENT_RESCALED = f"""
WITH centred AS (
    SELECT *, value - avg(value) OVER w AS centred, stddev_pop(value) OVER w AS deviation
    FROM {features(RECORDED_SPECTRA)} JOIN {_DUE_FOR_SCORING} USING (id)
    WINDOW w AS (PARTITION BY channel))
SELECT id, penicillin_concentration_g_l,
       any_value(intercept) + sum(coef * centred / if(deviation < 1e-9, 1, deviation))
           AS predicted_penicillin_concentration,
       sample_ts, {_CYCLES[0]} AS scored_ts
FROM centred JOIN {DEPLOYED_MODEL_PARAMETERS} USING (channel) GROUP BY id, penicillin_concentration_g_l, sample_ts
"""

LOAD_AND_SCORE_CYCLES = f"""{_cycle_ctes_sql(_CYCLES)}
SELECT target, id, sample_ts, scored_ts, predicted_penicillin_concentration FROM added
"""

RESUME_AFTER_OUTAGE = f"""{_cycle_ctes_sql([_NIGHTLY_RUN], _NO_LOOKBACK, _NO_LOOKBACK)}
SELECT target, id, sample_ts, predicted_penicillin_concentration FROM added
"""

SERVE_NAMED_TABLES = _cycle_ctes_sql(
    [_NIGHTLY_RUN], _NO_LOOKBACK, _NO_LOOKBACK
) + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, s.batch_number, count(*) AS n_samples,
               max(s.sample_ts) AS last_ts, count(*) FILTER (fault_flag = 1) AS n_flagged,
               sum({finite_or_zero("s.penicillin_concentration_g_l")}) AS measured_sum,
               sum({finite_or_zero("predicted_penicillin_concentration")}) AS predicted_sum
        FROM {latest_per_id(f"sample_{n}")} s JOIN {latest_per_id(f"raman_{n}")} r USING (id)
        JOIN {latest_per_id(f"prediction_{n}", "scored_ts")} p USING (id) GROUP BY s.batch_number"""
    for n, stage in enumerate(["before", "after"])
)

REPAIR_MISSED_ROWS = " UNION ALL ".join(
    f"""SELECT '{target}' AS target, id, batch_number, sample_ts,
               if(id IN (SELECT id FROM {other_table}), 'half_written', 'never_loaded') AS cause
        FROM {SOURCE_ROWS} WHERE sample_ts <= {_CYCLES[0]} AND id NOT IN (SELECT id FROM {table})"""
    for target, table, other_table in (
        ("sample", "t_sample_context", "t_raman_context"),
        ("raman", "t_raman_context", "t_sample_context"),
    )
)

SCORE_BACKLOG = f"""
SELECT id, penicillin_concentration_g_l, predicted AS predicted_penicillin_concentration, sample_ts,
       {_NIGHTLY_RUN} AS scored_ts
FROM {latest_per_id("t_sample_context")} JOIN {estimates(COMPLETE_SPECTRA)} USING (id)
WHERE id NOT IN (SELECT id FROM t_raman_prediction)
"""

UPSERT_RESTATED_SAMPLES = f"""
WITH source AS (SELECT {", ".join(SAMPLE_TABLE.names)} FROM {SOURCE_ROWS}),
differing AS (FROM t_sample_context EXCEPT FROM source),
merged AS (FROM source UNION ALL FROM t_sample_context WHERE id NOT IN (SELECT id FROM source))
SELECT id,
       CASE WHEN id NOT IN (SELECT id FROM source) THEN 'kept'
            WHEN id NOT IN (SELECT id FROM t_sample_context) THEN 'inserted'
            WHEN id IN (SELECT id FROM differing) THEN 'updated'
            ELSE 'unchanged' END AS action,
       count(*) AS n_rows, max(sample_ts) AS sample_ts,
       arg_max(penicillin_concentration_g_l, sample_ts) AS penicillin_concentration_g_l
FROM merged GROUP BY id
"""

COMPACT_SAMPLE_TABLE = f"""
WITH earlier AS (
    SELECT {utc_date("sample_ts")} AS sample_date, batch_number, count(*) AS rows_before
    FROM t_sample_context GROUP BY ALL),
kept AS (SELECT *, {utc_date("sample_ts")} AS sample_date FROM {latest_per_id("t_sample_context")})
SELECT sample_date, batch_number, rows_before, count(id) AS rows_after,
       min(id) AS first_id, max(id) AS last_id,
       sum({finite_or_zero("penicillin_concentration_g_l")}) AS concentration_sum
FROM earlier LEFT JOIN kept USING (sample_date, batch_number)
GROUP BY sample_date, batch_number, rows_before
"""

RESCORE_AND_MERGE = f"""
SELECT id, penicillin_concentration_g_l,
       coalesce(predicted, predicted_penicillin_concentration)
           AS predicted_penicillin_concentration,
       sample_ts, if(predicted IS NULL, scored_ts, {_NIGHTLY_RUN}) AS scored_ts,
       predicted IS NOT NULL AS rescored
FROM {latest_per_id("t_raman_prediction", "scored_ts")} LEFT JOIN {estimates(COMPLETE_SPECTRA)} USING (id)
"""
