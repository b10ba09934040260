"""Builders for small test snapshots. All rows, including the corrupted ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from batchspectra import schemas
from batchspectra.schemas import (
    CHANNELS,
    CONTROL_MODE,
    MEASURED,
    PREDICTED,
    channel_columns,
)

LAST_RUN = datetime(2025, 3, 10, 23, tzinfo=UTC)
RAW_COLUMNS = channel_columns(schemas.RAW_CHANNELS)
HEADER = ",".join(
    [*schemas.EXPORT_HEADERS.values(), *map(str, schemas.EXPORT_CHANNELS)]
)

TABLE_SCHEMAS = {
    "export_lines": schemas.EXPORT_LINES,
    "raw_samples": schemas.struct(
        id=schemas.LONG,
        **schemas.PROCESS_TYPES,
        **dict.fromkeys(RAW_COLUMNS, schemas.DOUBLE),
    ),
    "sample_context": schemas.CONTEXT_FEED,
    "t_sample_context": schemas.SAMPLE_TABLE,
    "t_raman_context": schemas.RAMAN_TABLE,
    "t_raman_prediction": schemas.PREDICTION_TABLE,
    "spectra": schemas.SPECTRA,
    "spectra_arrivals": schemas.SPECTRA_ARRIVALS,
    "saved_models": schemas.MODELS[:7],
}


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table from dicts using the named table's schema. Missing keys become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, table: str, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_rows(path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_snapshot(snapshot_dir, **tables) -> str:
    """Write every table as Parquet, leaving unspecified tables empty."""
    for table in TABLE_SCHEMAS:
        write_rows(snapshot_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(snapshot_dir)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp offset from ``LAST_RUN``."""
    return LAST_RUN + timedelta(minutes=minutes, seconds=seconds)


def make_spectrum(
    concentration: float, seed: int, fouled: bool = False, size: int = 1400
) -> list[float]:
    """Generate detector counts: a sloping baseline, a product peak, two unrelated peaks and noise."""
    rng = np.random.default_rng(seed)
    x = np.linspace(0, 1, size)

    def gaussian_peak(centre, width=0.012):
        return np.exp(-(((x - centre) / width) ** 2))

    counts = (
        200
        + rng.uniform(0, 40) * x
        + 5 * concentration * gaussian_peak(0.3)
        + rng.normal(0, 1, size)
    )
    counts += rng.uniform(20, 90) * gaussian_peak(0.55) + rng.uniform(
        20, 60
    ) * gaussian_peak(0.8)
    return np.round(counts + 25 * fouled * gaussian_peak(0.45, 0.2)).tolist()


def make_model_row(model_id: int, **overrides) -> dict:
    rng = np.random.default_rng(model_id)
    return {
        "model_id": model_id,
        "n_components": 3,
        "intercept": 15.0,
        "channels": list(CHANNELS),
        "means": rng.normal(0, 0.1, 1400).tolist(),
        "stds": [0.0, *rng.uniform(0.1, 1, 1399)],
        "coefs": rng.normal(0, 0.02, 1400).tolist(),
    } | overrides


def make_export_line(
    hours="0.4", concentration="1.5", counts=None, changed=None
) -> str:
    """Build the CSV line for one sample. ``changed`` maps cell positions to replacement text."""
    recorded = "1" if counts else "0"
    cells = [
        hours,
        "30",
        "298",
        "6.5",
        "12",
        concentration,
        "0",
        "0",
        recorded,
        "1",
        "7",
        "0",
    ]
    cells += [f"{count:.0f}" for count in counts] if counts else [""] * 1750
    return ",".join(
        (changed or {}).get(position, cell) for position, cell in enumerate(cells)
    )


def make_export_file(file_name: str, lines) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def _edge_case_export() -> list[dict]:
    batch_lines = []
    for index in range(34):
        start_hours = ["0.2", "0.20", "2e-1", " .2 ", "+0.2"][index % 5]
        counts = make_spectrum(index, index, size=1750)
        overrides = {400: "", 401: " NaN ", 11: "1"} if index % 7 == 0 else {}
        batch_lines += [
            make_export_line(start_hours, "NaN"),
            make_export_line("7", str(index or ""), counts, overrides),
        ]
    valid_cells = [
        {1: "5."},
        {2: "1E+300"},
        {3: "1e-999"},
        {10: "-9223372036854775808"},
        {6: " +1"},
    ]
    invalid_cells = [
        *({3: text} for text in ("1e999", "inf", "nan", "−1", "1 2")),
        *({3: text} for text in ("1d", "0x1", '"1"', "\t1", ".")),
        *({10: text} for text in ("1.0", "1e3", "9223372036854775808")),
        {1761: "7\r"},
        {20: "9" * 400},
        {4: "٣"},
    ]
    edge_cases = [
        make_export_line(changed=changed) for changed in valid_cells + invalid_cells
    ]
    edge_cases += [
        "",
        "   ",
        HEADER,
        "time (h),x",
        " Time (h)",
        "," * 1761,
        edge_cases[0][:900],
        edge_cases[0] * 2,
    ]
    return [
        *make_export_file(
            "Z.csv",
            [HEADER[:5000], make_export_line(counts=[9] * 1750), *batch_lines[:21]],
        ),
        *make_export_file(
            "a b%2F*~.csv",
            [*batch_lines[21:40], *edge_cases, batch_lines[40], batch_lines[40]],
        ),
        *make_export_file("export_10.csv", [HEADER, *batch_lines[41:61]]),
        *make_export_file("export_9.csv", [HEADER, "ERR"]),
        *make_export_file("only_header.csv", [HEADER]),
        *make_export_file("é/x=1.csv", [HEADER, *batch_lines[61:]]),
    ]


def _edge_case_spectra(ids: list[int], rng: random.Random) -> list[dict]:
    rows = []
    for index, sample_id in enumerate(ids):
        concentration = rng.uniform(0, 42)
        fouled = index % 4 == 0
        rows.append(
            {
                "id": sample_id,
                "batch_number": rng.choice([10, 10, 10, -3, 11, 13, 2**40]),
                "sample_ts": at(
                    -rng.choice([0, 5, 7.5, 1380, 1381, 2900]) - rng.choice([0, 5])
                ),
                "penicillin_g_l": concentration,
                "fault_flag": int(fouled),
                "intensities": make_spectrum(concentration, index, fouled),
            }
        )
    counts = rows[0]["intensities"]
    edge_cases = [
        *(
            {"intensities": value}
            for value in (None, [], [1.0, 99.0, 2.0], [*counts, 5.0])
        ),
        {"intensities": [0.0] * 1400},
        {"intensities": [None, nan, 900.0, *counts[3:-1], inf]},
        {"intensities": [*counts[:700], 4095.0, *counts[701:]]},
        {"intensities": [*counts[:90], 700.0, *counts[91:]]},
        {"intensities": counts, "batch_number": 77},
        {"intensities": counts, "batch_number": 77, "sample_ts": at(-600)},
        *({"penicillin_g_l": value} for value in (None, nan, inf, -2.0, 400.0)),
        {"fault_flag": None, "batch_number": 78},
        {"fault_flag": 2},
    ]
    for row, overrides in zip(rows[1:], edge_cases):
        row.update(overrides)
    return rows


def _edge_case_arrivals(spectra: list[dict], rng: random.Random) -> list[dict]:
    rows = [{"id": -99, "arrived_ts": at(-9000), "lab_arrived_ts": at(-9000)}]
    for row in spectra:
        timestamps = [
            row["sample_ts"] + timedelta(hours=delay) for delay in (0, 0, 0, 1, 30)
        ]
        arrival = {
            "arrived_ts": rng.choice(timestamps),
            "lab_arrived_ts": rng.choice([*timestamps, None]),
        }
        rows += [{"id": row["id"], **arrival}] * rng.choice([0, 1, 1, 1, 2])
    return rows


def edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with missing and infinite values, duplicates, ties, id gaps and boundary times."""
    rng = random.Random(7)

    def maybe_replace(default, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.2 else default

    def random_flag():
        return maybe_replace(0, 1, 1, 2)

    raw = []
    context_feed = []
    samples = []
    raman = []
    predictions = []
    ids = [-4, *range(0, 900, 3), *range(2**33, 2**33 + 240, 2)]
    for index, sample_id in enumerate(ids):
        batch_number = 10 if rng.random() < 0.4 else 20 + index // 40
        hours = (
            0.2
            if index % 5 in (2, 3)
            else maybe_replace(index * 0.9, None, nan, inf, 3.0, -1.0)
        )
        measured = maybe_replace(
            round(rng.uniform(0, 42)) * 1.0, None, nan, -inf, 0.0, -0.5
        )
        sample_ts = at(
            -rng.choice([20, 27, 1375, 1380, 2700, 2701, 4000]) - index % 3 * 5
        )
        row = {"id": sample_id, "time_h": hours, "penicillin_g_l": measured}
        row |= {
            name: random_flag() for name in ("control_ref", "pat_ref", "fault_flag")
        }
        row["fault_ref"] = random_flag() if batch_number % 3 == 0 else 0

        if sample_id > 800:
            near_run_ts = at(rng.randint(-9, 12), rng.choice([0, 0, 0.25, 0.5]))
            sample_ts = maybe_replace(near_run_ts, sample_ts)
            row["batch_id"] = maybe_replace(batch_number, None, batch_number + 100)
            row["raman_recorded"] = maybe_replace(1, 0, None)
            channels = dict(
                zip(RAW_COLUMNS, make_spectrum(index % 40, index, size=1401))
            )
            raw.append(
                row
                | maybe_replace(
                    channels, {}, channels | {"ch_2088": nan, "ch_900": inf}
                )
            )
            arrived_ts = sample_ts + timedelta(
                minutes=maybe_replace(0, 1, 5, 6, 50, 4000, -1)
            )
            context = {
                "batch_number": batch_number,
                "sample_ts": sample_ts,
                "arrived_ts": arrived_ts,
            }
            context_feed += [
                row | context | {"id": maybe_replace(sample_id, sample_id + 1)}
            ] * maybe_replace(1, 2, 0)

        stored_row = {
            "id": sample_id,
            "batch_number": batch_number,
            "sample_ts": sample_ts,
            "time_hrs": 0.0 if hours is None else hours,
            MEASURED: maybe_replace(0.0 if measured is None else measured, 3.0),
            "fault_reference": row["fault_ref"],
            CONTROL_MODE: row["control_ref"],
            "raman_spec_recorded": 1,
            "pat_control": row["pat_ref"],
            "fault_flag": row["fault_flag"],
            PREDICTED: maybe_replace(
                round(rng.uniform(-2, 44), 1), None, nan, inf, 40.0, -0.0
            ),
            "scored_ts": sample_ts + timedelta(minutes=1),
        }
        restated_timestamps = {
            "sample_ts": at(rng.choice([-3, -60, 200])),
            "scored_ts": at(300),
        }
        restated_row = (
            stored_row
            | restated_timestamps
            | {MEASURED: 8.0, PREDICTED: maybe_replace(9.0, None)}
        )
        restated_row["fault_flag"] = 1
        for table, cutoff_ts in (
            (samples, at(0, 0.3)),
            (raman, at(-3)),
            (predictions, at(-4, 0.3)),
        ):
            if sample_ts <= cutoff_ts:
                table += maybe_replace(
                    [stored_row], [], [stored_row] * 3, [restated_row, stored_row]
                )

    singleton_batch_row = samples[0] | {
        "id": 5,
        "batch_number": -1,
        MEASURED: 0.0,
        PREDICTED: 2.0,
    }
    models = [
        make_model_row(1),
        make_model_row(2),
        make_model_row(3, channels=[channel + 1 for channel in CHANNELS]),
        make_model_row(4, coefs=[0.1] * 1024),
        make_model_row(5, means=[None] + [0.0] * 1399),
        make_model_row(6, intercept=nan),
    ]
    tables = {
        "export_lines": _edge_case_export(),
        "raw_samples": raw,
        "sample_context": context_feed,
        "t_sample_context": [*samples, singleton_batch_row],
        "t_raman_context": [*raman, singleton_batch_row],
        "t_raman_prediction": [*predictions, singleton_batch_row],
        "spectra": _edge_case_spectra(ids[::3], rng),
        "saved_models": models,
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return shuffled | {"spectra_arrivals": _edge_case_arrivals(tables["spectra"], rng)}
