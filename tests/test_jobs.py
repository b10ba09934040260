"""Tests for batch job idempotency and failure conditions."""

from datetime import timedelta
from pathlib import Path

import pytest

from batchspectra.jobs import loading, maintenance, scoring
from batchspectra.operators import relational
from batchspectra.plans import serving, serving_sql
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.warehouse import Warehouse
from tests import plant
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.plant import at


def read_job_inputs(snapshot):
    return snapshot.raw_samples(), snapshot.context_feed()


def archive(snapshot):
    return snapshot.spectra(), snapshot.models()


JOBS = {
    "backfill": lambda w, s: loading.backfill(w, *read_job_inputs(s), at(180)),
    "cycle": lambda w, s: scoring.run_cycle(w, *read_job_inputs(s), s.models(), at(5)),
    "catch_up": lambda w, s: scoring.run_cycle(
        w, *read_job_inputs(s), s.models(), at(180), catch_up=True
    ),
    "repair": lambda w, s: loading.repair(w, *read_job_inputs(s), at()),
    "backlog": lambda w, s: scoring.score_backlog(w, *archive(s), at(180)),
    "upsert": lambda w, s: maintenance.upsert_samples(w, *read_job_inputs(s)),
    "compact": lambda w, s: maintenance.compact(w),
    "rescore": lambda w, s: maintenance.rescore(w, *archive(s), at(180)),
}


@pytest.fixture(scope="module")
def snapshot(spark, snapshots):
    return Snapshot(spark, snapshots["odd"])


@pytest.fixture(scope="module")
def histories(spark, snapshot, pool, tmp_path_factory):
    """Map each job to a future of the table contents initially and after each of two runs."""

    def run_twice(job, folder):
        def read_tables():
            return [table.read().toArrow() for table in warehouse.tables.values()]

        warehouse = Warehouse(spark, str(folder))
        warehouse.restore(snapshot.serving())
        history = [read_tables()]
        for _ in range(2):
            job(warehouse, snapshot)
            history.append(read_tables())
        return history

    return {
        job: pool.submit(run_twice, JOBS[job], tmp_path_factory.mktemp(job))
        for job in JOBS
    }


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent(histories, job):
    before, after_first_run, after_second_run = histories[job].result()
    assert list(map(len, after_first_run)) != list(map(len, before))
    for table_pair in zip(after_second_run, after_first_run):
        assert_same_rows(*table_pair)


@pytest.mark.parametrize(
    "query", [serving.backfill_serving_tables, serving.score_backlog]
)
def test_increments_too_large_to_broadcast_match_duckdb(
    spark, snapshots, monkeypatch, query
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    expected = run_duckdb_sql(
        getattr(serving_sql, query.__name__.upper()), snapshots["odd"]
    )
    assert_same_rows(query(spark, snapshots["odd"]).toArrow(), expected)


def test_high_water_marks_are_per_table_in_whole_seconds_and_not_after_run_time(
    spark, tmp_path
):
    def make_table_df(table, *timestamps):
        return plant.make_df(
            spark, table, [{"id": 1, "sample_ts": ts} for ts in timestamps]
        )

    warehouse = Warehouse(spark, str(tmp_path))
    day = 24 * 60
    warehouse.samples.append(
        make_table_df("t_sample_context", at(-2 * day), at(-3, 0.75), at(1))
    )
    warehouse.raman.append(make_table_df("t_raman_context", at(-5 * day), at(-day)))
    warehouse.raman.rewrite(["2025-03-09"], make_table_df("t_raman_context"))

    def get_high_water_marks(lookback):
        return loading.get_high_water_marks(
            warehouse, list(warehouse.tables), at(), lookback
        )

    assert get_high_water_marks(timedelta(minutes=7)) == {
        "sample": at(-3),
        "raman": at(-7),
        "prediction": at(-7),
    }
    assert get_high_water_marks(None) == {
        "sample": at(-3),
        "raman": at(-5 * day),
        "prediction": None,
    }


def test_cycle_fails_without_prior_backfill(spark, snapshot, tmp_path):
    with pytest.raises(RuntimeError, match="backfill"):
        JOBS["cycle"](Warehouse(spark, str(tmp_path)), snapshot)


def test_cycle_without_new_data_writes_no_files(spark, snapshot, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    early_run_ts = at(-100_000)
    loading.backfill(warehouse, *read_job_inputs(snapshot), early_run_ts)
    scoring.run_cycle(
        warehouse, *read_job_inputs(snapshot), snapshot.models(), early_run_ts
    )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_cycle_fails_before_scoring_when_table_is_unreadable(spark, snapshot, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.restore(snapshot.serving("sample", "raman"))
    # Add a corrupt file to the partition that the high-water mark is read from.
    (
        Path(warehouse.raman.path) / "sample_date=2025-03-10" / "damaged.parquet"
    ).write_text("?")
    with pytest.raises(Exception, match="damaged.parquet"):
        JOBS["cycle"](warehouse, snapshot)
    assert not warehouse.predictions.exists()
