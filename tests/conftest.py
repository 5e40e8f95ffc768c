"""Shared fixtures. The ``TEST_DATA_DIR`` environment variable points to the directory of sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("loanlake tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    original_mode = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", original_mode)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. On exit they are reset to their defaults, not their previous values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def samples(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables large enough for meaningful estimates and models."""
    return str(samples("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_with_edge_cases(samples("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def book(spark: SparkSession, odd_dir: str) -> LoanBook:
    return LoanBook(spark, odd_dir)


@pytest.fixture
def mart(spark: SparkSession, tmp_path: Path) -> Datamart:
    return Datamart(spark, str(tmp_path / "datamart"))
