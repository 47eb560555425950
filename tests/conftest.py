import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from barwright.scaling.hot_keys import GROUP_ROWS_SETTING
from barwright.session import build_session
from barwright.sources.commits import CommitLog
from tests import markets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Cache generated code, since the same plans recur across tests and sessions.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session configured to exercise cluster-scale code paths on small tables."""
    session = spark.newSession()
    for key, value in {
        GROUP_ROWS_SETTING: "200",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(key, value)
    return session


def _get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_market() -> Path:
    return _get_test_data_dir() / "sf0.01"


@pytest.fixture(scope="session")
def large_market() -> Path:
    return _get_test_data_dir() / "sf0.1"


@pytest.fixture(scope="session")
def unruly_market(tmp_path_factory) -> Path:
    return markets.write_dirty_market(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> Path:
    return markets.write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "unruly"])
def session_and_market(request, spark, strained_spark, sample_market, unruly_market):
    if request.param == "sample":
        return spark, str(sample_market)
    return strained_spark, str(unruly_market)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects and expects a failure just before a table commit."""

    @contextmanager
    def inject_commit_failure(table: str, after: int = 0):
        original_commit = CommitLog.commit
        allowed_commits = iter(range(after))

        def commit_or_fail(log, *args, **kwargs):
            if log.path.endswith(table) and next(allowed_commits, None) is None:
                raise InterruptedError("stopped by the test")
            original_commit(log, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(CommitLog, "commit", commit_or_fail)
            yield

    return inject_commit_failure
