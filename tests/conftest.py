import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from batchspectra.session import build_session
from tests import plant

# The tests run many small jobs, so startup time matters more than peak throughput.
SHORT_RUN_JVM_OPTIONS = [
    "-Xms2g",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JVM_OPTIONS),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory, data_root) -> dict[str, str]:
    """Snapshot paths by name: realistic, realistic with nulls and duplicates, edge cases, empty."""
    return {
        "plant": str(data_root / "sf0.01"),
        "untidy": str(
            data_root / ("odd" if (data_root / "odd").exists() else "sf0.001")
        ),
        "odd": plant.write_snapshot(
            tmp_path_factory.mktemp("odd"), **plant.edge_case_tables()
        ),
        "empty": plant.write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def pool(spark):
    """Thread pool for submitting jobs. Small jobs mostly wait, so concurrency is much faster."""
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def submit(spark, snapshots, pool):
    """Memoized function that runs a query on a snapshot and returns a future of an Arrow table."""

    @cache
    def submit_query(query, snapshot):
        return pool.submit(lambda: query(spark, snapshots[snapshot]).toArrow())

    return submit_query
