"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barvault.location import Location
from barvault.session import get_session
from barvault.sources.vault import Vault
from tests.awkward_tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving and a half-hour offset exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample tables at each scale factor. Skip dependent tests if it is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["awkward", "sample"])
def data_dir(request: pytest.FixtureRequest, awkward_dir: str) -> str:
    return (
        awkward_dir
        if request.param == "awkward"
        else str(request.getfixturevalue("sample_root") / "sf0.01")
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def vault(folder: Location) -> Vault:
    return Vault(folder / "vault")
