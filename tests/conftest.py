import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airtally.catalog import QUERIES
from airtally.session import SETTINGS
from tests.builders import make_tables, collect_sorted_rows
from tests.hostile import write_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a non-UTC zone with DST transitions to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data directory with realistic sample tables for one season."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with small tables in which nearly every value is an edge case."""
    data_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def answer(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a function that runs a named query on the given airings and lookup tables.

    It returns sorted rows, optionally limited to the space-separated columns in ``show``.
    """

    def run_query(
        name: str, airings: Sequence[dict] = (), show: str = "", **tables: list[dict]
    ) -> list:
        dataset = make_tables(
            spark, tmp_path_factory.mktemp("example"), airings, **tables
        )
        return collect_sorted_rows(QUERIES[name](spark, dataset.path), *show.split())

    return run_query
