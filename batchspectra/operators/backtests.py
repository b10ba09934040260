"""Backtests of daily retraining: each day is evaluated with a model trained on earlier data.

Days are partitioned into date ranges (the ``stretch`` key) that are processed in parallel. Each
task reads its own days plus one aggregate per earlier range, so its work grows only with the square
root of the number of days.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.times import utc_date
from batchspectra.models.pls import PlsFit
from batchspectra.operators.fitting import compute_labelled_moments
from batchspectra.operators.relational import can_broadcast
from batchspectra.operators.summaries import Summaries
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.scratch import scratch_folder

_RESULT_SCHEMA = "sample_date date, n_train long, n_test long, retrained_rmse double, frozen_rmse double"
# Actions applied to a summary, ordered so that a day is tested before it joins the training data.
_FREEZE, _TEST, _LEARN = range(3)


def walk_forward(spectra_df: DataFrame) -> DataFrame:
    """Compute daily RMSE for a model trained on all earlier days and for the first day's model."""
    daily_moments = _daily_moments(spectra_df, "sample_ts")
    return _run_backtest(tested=daily_moments, learned=daily_moments)


def walk_forward_point_in_time(
    spectra_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Like ``walk_forward``, but train on a sample only after its spectrum and lab value arrive.

    Lab values can take days, so this is the accuracy nightly retraining would actually have had.
    Samples with no arrival record, or whose lab value never arrived, are used only for testing.
    """
    arrivals_by_id = arrivals_df.dropna().groupBy("id")
    known_df = arrivals_by_id.agg(
        F.min(F.greatest("arrived_ts", "lab_arrived_ts")).alias("known_ts")
    )
    train_df = spectra_df.join(
        F.broadcast(known_df) if can_broadcast(arrivals_df.count()) else known_df, "id"
    )
    return _run_backtest(
        _daily_moments(spectra_df, "sample_ts"), _daily_moments(train_df, "known_ts")
    )


def _daily_moments(spectra_df: DataFrame, ts_col: str) -> Summaries:
    daily_moments = compute_labelled_moments(
        spectra_df, day=F.unix_date(utc_date(ts_col))
    )
    return daily_moments.accumulate(
        None, scratch_folder(spectra_df.sparkSession, "days")
    )


def _run_backtest(tested: Summaries, learned: Summaries) -> DataFrame:
    (first_day,) = learned.partials.agg(F.min("day")).first()
    test_days_df = tested.partials.where(F.col("day") > F.lit(first_day)).select("day")
    if not (test_days := sorted(row.day for row in test_days_df.collect())):
        return create_empty_df(tested.partials.sparkSession, _RESULT_SCHEMA)

    # Each range is keyed by its start day. The first range starts on the first training day.
    range_size = math.isqrt(len(test_days))
    range_starts = F.lit([first_day, *test_days[range_size::range_size]])
    day = F.col("day")
    range_key = F.array_max(F.filter(range_starts, lambda start: start <= day))
    later_range_key = F.explode(
        F.filter(range_starts, lambda start: start > F.col("stretch"))
    )
    steps = learned.regrouped(stretch=range_key, day=day, use=F.lit(_LEARN)).union(
        tested.where(day > first_day).regrouped(
            stretch=range_key, day=day, use=F.lit(_TEST)
        ),
        learned.where(day == first_day).regrouped(
            stretch=F.explode(range_starts), day=day, use=F.lit(_FREEZE)
        ),
        learned.regrouped(stretch=range_key)
        .narrowed()
        .regrouped(stretch=later_range_key, day=F.col("stretch"), use=F.lit(_LEARN)),
    )
    return steps.apply(["stretch"], _replay_steps, _RESULT_SCHEMA)


def _replay_steps(_stretch, steps):
    history = frozen_model = None
    for (day, action), moments in steps:
        if action == _FREEZE:
            frozen_model = PlsFit(moments).calibration()
        elif action == _LEARN:
            history = history.merge(moments) if history else moments
        else:
            errors = PlsFit(history).calibration().errors(moments), frozen_model.errors(
                moments
            )
            yield day, history.n, moments.n, *(error.rmse for error in errors)
