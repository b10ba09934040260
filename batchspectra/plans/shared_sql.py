"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL is the reference implementation that the tests compare the Spark jobs against, so it favors
clarity over scalability. Each query constant is named after the Spark query it corresponds to.
"""

from batchspectra.schemas import CHANNELS, channel_columns


def utc_timestamp(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def utc_date(ts: str) -> str:
    return f"CAST(make_timestamp(epoch_us({ts})) AS DATE)"


def floor_to(ts: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({ts}) / {seconds}e6) * {seconds})"


def ceil_to(ts: str, seconds: int) -> str:
    return f"to_timestamp(ceil(epoch_us({ts}) / {seconds}e6) * {seconds})"


def finite_or_zero(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} ELSE 0 END"


def latest_per_id(table: str, version: str = "sample_ts") -> str:
    """Return a subquery with the latest row per id, by the ``version`` column."""
    return f"(SELECT DISTINCT ON (id) * FROM {table} ORDER BY id, {version} DESC)"


def with_batch_numbers(raw_table: str) -> str:
    """Return a subquery that adds ``batch_number``, the running count of batch start markers."""
    running_count = "count(*) FILTER (time_h = 0.2) OVER (ORDER BY id)"
    return f"(SELECT *, {running_count} AS batch_number FROM {raw_table})"


def batch_context(raw_table: str) -> str:
    """Return a subquery that assigns batch numbers and fixed-rate timestamps to raw rows."""
    anchor_id = f"(SELECT max(id) FROM (SELECT id FROM {raw_table} WHERE time_h = 0.2 ORDER BY id LIMIT 31))"
    return f"""(
        SELECT id, time_h, batch_number,
               {utc_timestamp("2025-03-11 00:00:00")} + to_milliseconds(60 * (id - {anchor_id})) AS sample_ts
        FROM {with_batch_numbers(raw_table)} WHERE batch_number > 0)"""


def with_serving_values(raw_table: str) -> str:
    """Return a subquery that maps raw columns to serving names and fills null and NaN with 0."""
    return f"""(
        SELECT id,
               if(NOT isnan(time_h), time_h, 0) AS time_hrs,
               if(NOT isnan(penicillin_g_l), penicillin_g_l, 0) AS penicillin_concentration_g_l,
               coalesce(fault_ref, 0) AS fault_reference,
               coalesce(control_ref, 0) AS recipe_0_or_operator_1_controlled,
               coalesce(raman_recorded, 0) AS raman_spec_recorded,
               coalesce(pat_ref, 0) AS pat_control,
               coalesce(fault_flag, 0) AS fault_flag
        FROM {raw_table})"""


SOURCE_ROWS = f"""(
    SELECT * FROM (SELECT DISTINCT id, batch_number, sample_ts, arrived_ts FROM sample_context)
    JOIN {with_serving_values("raw_samples")} USING (id))"""

COMPLETE_SPECTRA = "(SELECT * FROM spectra WHERE len(intensities) = 1400)"

RECORDED_SPECTRA = f"""(
    SELECT id, batch_id, [{", ".join(channel_columns(CHANNELS))}] AS intensities
    FROM raw_samples WHERE raman_recorded = 1)"""


def points(spectra: str) -> str:
    """Return a subquery of ``id``, ``channel`` and zero-filled ``value`` for spectral filters."""
    return f"""(
        SELECT id, CAST(2088 - i AS INT) AS channel, {finite_or_zero("x")} AS value
        FROM (SELECT id, unnest(range(1400)) AS i, unnest(intensities) AS x FROM {spectra}))"""


def _spectral_filter_sql(source: str, expr: str) -> str:
    return f"""(
        SELECT id, channel, {expr} AS value FROM {source}
        WINDOW w AS (PARTITION BY id ORDER BY channel DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""


def _value_at_offset(offset: int) -> str:
    if offset < 0:
        return f"coalesce(lag(value, {-offset}) OVER w, first_value(value) OVER w)"
    return f"coalesce(lead(value, {offset}) OVER w, last_value(value) OVER w)"


def without_baseline(source: str) -> str:
    first = "first_value(value) OVER w"
    last = "last_value(value) OVER w"
    return _spectral_filter_sql(
        source, f"value - ({first} + ({last} - {first}) * (2088 - channel) / 1399)"
    )


def smoothed(source: str) -> str:
    weighted_sum = " + ".join(
        f"{_value_at_offset(k)} * ({167 - 5 * k * k})" for k in range(-7, 8)
    )
    return _spectral_filter_sql(source, f"({weighted_sum}) / 1105")


def gap_derivative(source: str) -> str:
    moving_avg = _spectral_filter_sql(
        source, f"({' + '.join(map(_value_at_offset, range(-7, 8)))}) / 15"
    )
    return _spectral_filter_sql(
        moving_avg, f"({_value_at_offset(1)} - {_value_at_offset(-1)}) / 3"
    )


def features(spectra: str) -> str:
    return gap_derivative(smoothed(without_baseline(points(spectra))))


VALIDATED_MODELS = """(
    SELECT *, CASE
        WHEN channels IS DISTINCT FROM range(2088, 688, -1) THEN 'wrong_channels'
        WHEN isfinite(intercept) AND len(means) = 1400 AND len(stds) = 1400 AND len(coefs) = 1400
         AND len([x FOR x IN means || stds || coefs IF isfinite(x)]) = 4200 THEN 'sound'
        ELSE 'bad_parameters' END AS status
    FROM saved_models)"""

VALID_MODEL_PARAMETERS = f"""(
    SELECT model_id, intercept, unnest(channels) AS channel, unnest(means) AS mean,
           unnest([if(s = 0, 1, s) FOR s IN stds]) AS std, unnest(coefs) AS coef
    FROM {VALIDATED_MODELS} WHERE status = 'sound')"""

DEPLOYED_MODEL_PARAMETERS = (
    f"(SELECT * FROM {VALID_MODEL_PARAMETERS} QUALIFY model_id = max(model_id) OVER ())"
)


def estimates(spectra: str, parameters: str = DEPLOYED_MODEL_PARAMETERS) -> str:
    """Return a subquery that scores spectra, with ``id``, ``model_id`` and ``predicted``."""
    return f"""(
        SELECT id, model_id, any_value(intercept) + sum(coef * (value - mean) / std) AS predicted
        FROM {features(spectra)} JOIN {parameters} USING (channel) GROUP BY id, model_id)"""


FEATURE_ROWS = f"""(
    SELECT id, s.batch_number, s.sample_ts, time_hrs, s.penicillin_concentration_g_l,
           fault_reference, recipe_0_or_operator_1_controlled, raman_spec_recorded, pat_control,
           fault_flag, predicted_penicillin_concentration
    FROM {latest_per_id("t_sample_context")} s
    JOIN {latest_per_id("t_raman_context")} r USING (id)
    JOIN {latest_per_id("t_raman_prediction", "scored_ts")} p USING (id))"""

ERROR_METRICS = (
    "avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"
)
