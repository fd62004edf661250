import os
from pathlib import Path

import pytest

from postpulse.session import build_session
from postpulse.sources.tables import SCHEMAS
from tests.awkward_rows import make_edge_case_tables
from tests.helpers import read_rows, write_table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the time zone, so run the tests in one with daylight saving.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("postpulse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset large enough to test estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def mixed_tables() -> dict[str, list[dict]]:
    """Return the smallest sample tables, with edge-case rows appended to each."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    edge_cases = make_edge_case_tables()
    return {name: read_rows(data_dir, name) + edge_cases[name] for name in SCHEMAS}


@pytest.fixture(scope="session")
def mixed_dir(spark, mixed_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("mixed")
    for name, rows in mixed_tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
