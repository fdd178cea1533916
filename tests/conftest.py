import pytest

from streetgauge.session import build_session, new_workspace_path
from tests.support import data_dir, connect_duckdb


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "streetgauge tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def work(spark) -> str:
    return new_workspace_path(spark)


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sql(tables):
    """Return a function that runs a DuckDB query against ``tables`` and fetches its rows."""
    connection = connect_duckdb(tables)
    return lambda query: connection.sql(query).fetchall()
