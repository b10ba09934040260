"""DuckDB SQL for the individual load steps."""

from batchspectra.plans.shared_sql import (
    SOURCE_ROWS,
    with_serving_values,
    utc_timestamp,
)
from batchspectra.schemas import RAMAN_TABLE, RAW_PROCESS, SERVING_NAMES

_PROCESS_VALUES = f"SELECT {', '.join(RAW_PROCESS.names)} FROM raw_samples"
_LAST_RUN = utc_timestamp("2025-03-10 23:00:00")
_LAST_TWO_DAYS = (
    f"sample_ts BETWEEN {utc_timestamp('2025-03-08 23:00:00')} AND {_LAST_RUN}"
)

RAW_ROWS_THROUGH_CSV = "SELECT * FROM raw_samples"

RAW_ROWS_FROM_MANY_FILES = "SELECT * FROM raw_samples"

REPLACE_CONTEXT = (
    "SELECT DISTINCT id, time_h, batch_number, sample_ts FROM sample_context"
)

RECENT_SAMPLES = f"SELECT * FROM t_sample_context WHERE {_LAST_TWO_DAYS}"

APPEND_PREDICTIONS = "SELECT * FROM t_raman_prediction"

APPEND_PARTITIONED = "SELECT * FROM t_raman_context"

APPEND_CLUSTERED = "SELECT * FROM t_sample_context"

PROJECT_COLUMNS = f"SELECT id, {', '.join(SERVING_NAMES)} FROM raw_samples"

RENAME_COLUMNS = (
    f"SELECT id, {', '.join(map(' AS '.join, SERVING_NAMES.items()))} FROM raw_samples"
)

FILL_NULLS = f"SELECT * FROM {with_serving_values('raw_samples')}"

BATCH_START_ROWS = f"{_PROCESS_VALUES} WHERE time_h = 0.2"

CONTEXT_IN_LOOKBACK = f"""
SELECT * FROM sample_context WHERE {_LAST_TWO_DAYS} AND arrived_ts <= {_LAST_RUN}
"""

RAW_ROWS_WITH_CONTEXT = f"SELECT * EXCLUDE (arrived_ts) FROM {SOURCE_ROWS}"

CONFORM_SCHEMA = f"SELECT {', '.join(RAMAN_TABLE.names)} FROM {SOURCE_ROWS}"

SORT_BY_ID = f"{_PROCESS_VALUES} ORDER BY id"
