from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from framematch import limits
from framematch.functions.pixels import perceptual_hash
from framematch.session import build_session
from framematch.sources.tables import SCHEMAS
from tests import archive
from tests.archive import append_rows, picture, write_edge_case_archive

# Some tests generate images on executors, where the tests package may not be importable.
cloudpickle.register_pickle_by_value(archive)

# Limits low enough that a few hundred rows trigger the query plans intended for billions.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES: 0,
    limits.BROADCAST_QUERIES: 8,
    limits.SLICE_ROWS: 60,
    limits.BUCKET_ROWS: 12,
    limits.CHUNK_FRAMES: 150,
    limits.LONG_FILE_BYTES: 40_000,
    limits.WHOLE_FILE_BYTES: 60_000,
    limits.BATCH_BYTES: 1,
    limits.BATCH_REQUESTS: 80,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimizing JIT compiler or large memory pages.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
            " -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with broadcasts disabled and limits that force large groups to be split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    for limit, value in TIGHT_LIMITS.items():
        session.conf.set(limit.setting, value)
    return session


@pytest.fixture(params=["spark", "tight_spark"], ids=["default limits", "tight limits"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    hashes = perceptual_hash(np.stack([picture(seed) for seed in range(10)])).tolist()
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"), hashes)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_rows(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))
