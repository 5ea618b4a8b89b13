import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_book import write_edge_case_tables
from walletscore.operators.skew import MAX_BROADCAST_ROWS, MIN_HOT_ROWS
from walletscore.session import build_session
from walletscore.sources.storage import get_shared_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a DST time zone. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_book() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def book() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_book(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-book"))


@pytest.fixture(params=["book", "odd_book"])
def any_book(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[tuple[str, str], int], None]]:
    """Yield a function that overrides a library setting for the duration of a test."""
    overridden_keys = []

    def set_conf(setting: tuple[str, str], value: int) -> None:
        overridden_keys.append(setting[0])
        spark.conf.set(setting[0], str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure: Callable) -> None:
    """Lower the thresholds so small inputs use the skew-handling and non-broadcast plans."""
    configure(MIN_HOT_ROWS, 20)
    configure(MAX_BROADCAST_ROWS, 0)


@pytest.fixture
def written(spark: SparkSession) -> Callable[[str], DataFrame]:
    """Return a reader for tables written during the test. Its glob must match exactly one."""
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.glob("*"))

    def read_table(pattern: str) -> DataFrame:
        (path,) = (
            p
            for p in shared_dir.glob(pattern)
            if existing_paths.isdisjoint([p, *p.parents])
        )
        return spark.read.parquet(str(path), recursiveFileLookup=True)

    return read_table
