"""Run one of the plant's jobs. A scheduler calls this once per run and supplies the run time."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from batchspectra.functions.filters import Preprocessing
from batchspectra.jobs import ingest, loading, maintenance, scoring, training
from batchspectra.operators.batches import LeadingBatches
from batchspectra.plans.catalog import discover_queries
from batchspectra.schemas import CHANNELS
from batchspectra.session import build_session
from batchspectra.sources.export_files import add_line_numbers, scan_export
from batchspectra.sources.lake import Lake, UnlistedFolder
from batchspectra.sources.model_store import read_models
from batchspectra.sources.scratch import transient_scratch
from batchspectra.sources.warehouse import Warehouse
from batchspectra.streaming import monitors
from batchspectra.streaming.runner import StreamRun
from batchspectra.streaming.serving import start_load_and_score

log = logging.getLogger(__name__)

_MONITORS = {
    "window-accuracy": monitors.WINDOW_ACCURACY,
    "batch-progress": monitors.BATCH_PROGRESS,
    "fault-episodes": monitors.FAULT_EPISODES,
}


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, dataset=args.dataset)


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    sources = (UnlistedFolder(spark, path) for path in (args.raw, args.context))
    return _build_warehouse(spark, args), *sources


def _full_context_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    context_df = spark.read.parquet(args.context, recursiveFileLookup=True)
    return _build_warehouse(spark, args), UnlistedFolder(spark, args.raw), context_df


def _read_required_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_models(spark, args.models, required=True)


def _archive_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    spectra_df = spark.read.parquet(args.spectra)
    return (
        _build_warehouse(spark, args),
        spectra_df,
        _read_required_models(spark, args),
        args.run_time,
    )


def _channel_range(text: str) -> range:
    low, high = sorted(map(int, text.split(":")))
    return range(high, low - 1, -1)


def _build_stream_run(args: argparse.Namespace) -> StreamRun:
    return StreamRun(
        args.checkpoint, None if args.every is None else timedelta(seconds=args.every)
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the valid and malformed lines of a CSV export, and quarantine the malformed ones."""
    counts_df = ingest.validate_lines(
        add_line_numbers(scan_export(spark, args.export)), args.quarantine
    )
    _write_or_show(counts_df.orderBy("file_name", "status"), args)


def deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a CSV export, derive its batch context and backfill the serving tables."""
    locations = args.export, Lake(spark, args.lake), _build_warehouse(spark, args)
    ingest.deploy(
        *locations,
        args.anchor_time or args.run_time,
        args.run_time,
        matching=args.match,
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the context tables and backfill the last two days."""
    loading.backfill(*_load_inputs(spark, args), args.run_time)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Calibrate on the first 30 batches of a CSV export or raw table, and save the best model."""
    if bool(args.raw) == bool(args.export):
        raise SystemExit("give either --raw or --export")
    if args.raw:
        raw_df = spark.read.parquet(args.raw)
        calibration_df = raw_df.where(LeadingBatches.find(raw_df).inside())
        spectra_df = training.select_recorded_spectra(calibration_df, args.channels)
    else:
        lines_df = scan_export(spark, args.export)
        ingest.validate_headers(lines_df)
        spectra_df = training.build_calibration_set(lines_df, args.channels)
    preprocessing = Preprocessing(
        smooth_window=args.window, derivative_window=args.window
    )
    model, holdout_rmse = training.train(
        spectra_df, args.models, args.channels, preprocessing
    )
    if model is None:
        raise SystemExit("there are no spectra to train on")
    log.info("saved model %d with a holdout error of %s", model.model_id, holdout_rmse)


def cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new samples, then score them. Run this every five minutes."""
    models_df = _read_required_models(spark, args)
    scoring.run_cycle(
        *_load_inputs(spark, args), models_df, args.run_time, args.catch_up
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and score the context feed as its files arrive, instead of running scheduled cycles."""
    start_load_and_score(
        args.context,
        _build_warehouse(spark, args),
        lambda: UnlistedFolder(spark, args.raw),
        lambda: _read_required_models(spark, args),
        _build_stream_run(args),
    ).awaitTermination()


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a streaming summary of a serving table."""
    selected_monitor = _MONITORS[args.kind]
    if args.compact:
        selected_monitor.compact(spark, args.target)
    selected_monitor.start(
        spark, args.source, args.target, _build_stream_run(args)
    ).awaitTermination()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load samples that the scheduled cycles missed, up to the run time."""
    loading.repair(*_full_context_inputs(spark, args), args.run_time)


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the current raw rows into the sample table."""
    maintenance.upsert_samples(*_full_context_inputs(spark, args))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the three serving tables and deduplicate them by id."""
    maintenance.compact(_build_warehouse(spark, args))


def view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the serving tables in a dataset and create the feature view over them."""
    log.info("defined %s", loading.create_feature_view(_build_warehouse(spark, args)))


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack the raw spectra into arrays and write them to a new archive."""
    ingest.archive_spectra(spark.read.parquet(args.raw), args.spectra)


def backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score samples that have no prediction, using the archived spectra."""
    scoring.score_backlog(*_archive_inputs(spark, args))


def rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute stored predictions with the latest valid model."""
    maintenance.rescore(*_archive_inputs(spark, args))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a snapshot, and show or save its result."""
    _write_or_show(discover_queries()[args.name](spark, args.snapshot), args)


_OPTIONS = {
    "export": {"help": "folder of CSV files"},
    "quarantine": {"help": "new folder for the malformed lines"},
    "lake": {"help": "folder for the raw rows, the quarantine and the batch context"},
    "raw": {"help": "Parquet folder of wide raw rows"},
    "context": {"help": "Parquet folder of batch numbers and sample times"},
    "spectra": {"help": "Parquet folder of archived spectra"},
    "warehouse": {"help": "folder of the serving tables"},
    "models": {"help": "folder of the saved models"},
    "checkpoint": {"help": "folder for the stream's progress"},
    "kind": {"choices": _MONITORS},
    "source": {
        "help": "folder of the table to watch: predictions, samples or Raman flags"
    },
    "target": {"help": "folder for the summary and its working tables"},
    "snapshot": {"help": "folder with each table as NAME.parquet"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time; UTC unless it names a zone",
    },
    "anchor-time": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "when batch 31 starts; by default the run time",
    },
    "dataset": {
        "default": None,
        "help": "catalog database in which the serving tables are named",
    },
    "match": {
        "choices": get_args(ingest.ColumnMatchMode),
        "default": "checked",
        "help": "match cells by position, by position under the declared header, or by name",
    },
    "channels": {
        "type": _channel_range,
        "default": CHANNELS,
        "help": "labels, as in 2088:689",
    },
    "window": {
        "type": int,
        "default": 15,
        "help": "width of the smoothing and averaging filters",
    },
    "compact": {
        "action": "store_true",
        "default": False,
        "help": "first merge small files",
    },
    "catch-up": {
        "action": "store_true",
        "default": False,
        "help": "resume after an outage",
    },
    "every": {
        "type": float,
        "default": None,
        "help": "seconds between looks; else stop when idle",
    },
    "output": {"default": None, "help": "new Parquet folder for the result"},
}

# An option is required unless it has a default or is followed by a question mark.
_COMMANDS = {
    validate: "export quarantine output",
    deploy: "export lake warehouse dataset run-time anchor-time match",
    backfill: "raw context warehouse dataset run-time",
    train: "raw? export? models channels window",
    cycle: "raw context warehouse dataset models run-time catch-up",
    stream: "raw context warehouse dataset models checkpoint every",
    monitor: "kind source target checkpoint every compact",
    repair: "raw context warehouse dataset run-time",
    upsert: "raw context warehouse dataset",
    compact: "warehouse dataset",
    view: "warehouse dataset",
    archive: "raw spectra",
    backlog: "spectra warehouse dataset models run-time",
    rescore: "spectra warehouse dataset models run-time",
    query: "name snapshot output",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="batchspectra", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for option in options.split():
            name = option.removesuffix("?")
            is_required = name == option and "default" not in _OPTIONS[name]
            subparser.add_argument(f"--{name}", required=is_required, **_OPTIONS[name])
    query_help = (
        f"{name}\n    {query_fn.__doc__}"
        for name, query_fn in discover_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_help)
    subparsers.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("batchspectra").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with transient_scratch(spark):
        args.command(spark, args)
