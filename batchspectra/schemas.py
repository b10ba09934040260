"""Table schemas, channel labels and instrument constants for the plant data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
DOUBLE_ARRAY = ArrayType(DOUBLE)

# Channel labels in storage order, for the models, the raw table and the analyser export
# respectively.
CHANNELS = range(2088, 688, -1)
RAW_CHANNELS = range(2089, 688, -1)
EXPORT_CHANNELS = range(2426, 676, -1)
N_CHANNELS = len(CHANNELS)

# Landed raw rows are partitioned by ranges of 2 ** 22 consecutive ids.
ID_RANGE = "id_range"
ID_RANGE_BITS = 22

# The detector's maximum count, and the process time of a batch's first sample.
SATURATION_COUNT = 4095.0
BATCH_START_HOURS = 0.2

# Aliases for the longest column names in the serving tables.
MEASURED = "penicillin_concentration_g_l"
PREDICTED = "predicted_penicillin_concentration"
CONTROL_MODE = "recipe_0_or_operator_1_controlled"

# The leading fields of an export line: (CSV header, raw table column name, data type).
PROCESS_FIELDS = (
    ("Time (h)", "time_h", DOUBLE),
    ("Air flow (L/h)", "air_flow", DOUBLE),
    ("Temperature (K)", "temperature_k", DOUBLE),
    ("pH", "ph", DOUBLE),
    ("Dissolved O2 (mg/L)", "dissolved_o2", DOUBLE),
    ("Penicillin concentration(P:g/L)", "penicillin_g_l", DOUBLE),
    ("Fault reference(Fault_ref:Fault ref)", "fault_ref", LONG),
    (
        "0 - Recipe driven 1 - Operator controlled(Control_ref:Control ref)",
        "control_ref",
        LONG,
    ),
    (" 1-Raman spec recorded", "raman_recorded", LONG),
    ("2-PAT control(PAT_ref:PAT ref)", "pat_ref", LONG),
    ("Batch ID", "batch_id", LONG),
    ("Fault flag", "fault_flag", LONG),
)
PROCESS_TYPES = {name: data_type for _, name, data_type in PROCESS_FIELDS}
EXPORT_HEADERS = {name: header for header, name, _ in PROCESS_FIELDS}

# Maps raw table column names to serving table column names.
SERVING_NAMES = {
    "time_h": "time_hrs",
    "penicillin_g_l": MEASURED,
    "fault_ref": "fault_reference",
    "control_ref": CONTROL_MODE,
    "raman_recorded": "raman_spec_recorded",
    "pat_ref": "pat_control",
    "fault_flag": "fault_flag",
}


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def channel_columns(channels: Iterable[int]) -> list[str]:
    """Return the raw table column names for the given channel labels."""
    return [f"ch_{channel}" for channel in channels]


EXPORT_LINES = struct(file_name=STRING, line_no=LONG, line_text=STRING)
EXPORT = struct(
    **PROCESS_TYPES, **dict.fromkeys(channel_columns(EXPORT_CHANNELS), DOUBLE)
)
# Maps CSV headers to raw table column names, in export order.
RAW_NAMES = dict(
    zip([*EXPORT_HEADERS.values(), *map(str, EXPORT_CHANNELS)], EXPORT.names)
)
LANDED = StructType([*struct(id=LONG, file_name=STRING), *EXPORT])
QUARANTINE = struct(file_name=STRING, line_no=LONG, status=STRING, line_text=STRING)
RAW_PROCESS = struct(id=LONG, **PROCESS_TYPES)
BATCH_CONTEXT = struct(id=LONG, time_h=DOUBLE, batch_number=LONG, sample_ts=TIMESTAMP)
CONTEXT_FEED = StructType([*BATCH_CONTEXT, StructField("arrived_ts", TIMESTAMP)])

SAMPLE_TABLE = struct(
    id=LONG,
    time_hrs=DOUBLE,
    penicillin_concentration_g_l=DOUBLE,
    fault_reference=LONG,
    recipe_0_or_operator_1_controlled=LONG,
    batch_number=LONG,
    sample_ts=TIMESTAMP,
)
RAMAN_TABLE = struct(
    id=LONG,
    batch_number=LONG,
    sample_ts=TIMESTAMP,
    raman_spec_recorded=LONG,
    pat_control=LONG,
    fault_flag=LONG,
)
PREDICTION_TABLE = struct(
    id=LONG,
    penicillin_concentration_g_l=DOUBLE,
    predicted_penicillin_concentration=DOUBLE,
    sample_ts=TIMESTAMP,
    scored_ts=TIMESTAMP,
)
SPECTRA = struct(
    id=LONG,
    batch_number=LONG,
    sample_ts=TIMESTAMP,
    penicillin_g_l=DOUBLE,
    fault_flag=LONG,
    intensities=DOUBLE_ARRAY,
)
SPECTRA_ARRIVALS = struct(id=LONG, arrived_ts=TIMESTAMP, lab_arrived_ts=TIMESTAMP)
MODELS = struct(
    model_id=LONG,
    n_components=INT,
    intercept=DOUBLE,
    channels=ArrayType(INT),
    means=DOUBLE_ARRAY,
    stds=DOUBLE_ARRAY,
    coefs=DOUBLE_ARRAY,
    n_rows=LONG,
    smooth_window=INT,
    polynomial_order=INT,
    derivative_window=INT,
    gap=INT,
)
NETWORK = StructType(
    [
        *struct(
            channels=ArrayType(INT),
            weights=DOUBLE_ARRAY,
            offsets=DOUBLE_ARRAY,
            coefs=DOUBLE_ARRAY,
        ),
        MODELS["intercept"],
        *MODELS[-4:],
    ]
)
