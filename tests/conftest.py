import os

import pytest

from claimsieve.session import create_session
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session", autouse=True)
def report_day():
    """Pin the report as-of date to 2026, when the sample ledger ends."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("CLAIMSIEVE_AS_OF", "2026-12-15")
        yield


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Disable coalescing so that even tiny tables span many partitions, as large ones would.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = create_session("claimsieve tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in make_edge_case_tables()},
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def large_lookups(spark, monkeypatch):
    """Limit broadcasts to three entries so that lookup tables are treated as large."""
    monkeypatch.setattr("claimsieve.operators.lookups.BROADCAST_BYTES", 250)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def large_fits(monkeypatch):
    """Treat every training set as large so that models share passes over the data."""
    monkeypatch.setattr("claimsieve.models.classifier.SHARED_FROM_ROWS", 0)
