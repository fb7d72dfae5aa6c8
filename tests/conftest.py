import os

import pytest

from pinmap.operators.joins import BROADCAST_SETTING
from pinmap.session import get_session
from pinmap.sources.scratch import CHECKPOINT_DIR_SETTING
from tests import odd_dataset
from tests.support import get_query_plan, make_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Allow one retry per failed task to mimic a cluster.
    session = get_session("local[8,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled to exercise the large-table code paths.

    The ANSI mode, time zone and Arrow batch size are also overridden.
    """
    settings = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    return make_session(spark, settings)


@pytest.fixture(scope="session", params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys):
    """Record the query plan of every DataFrame checkpointed during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_query_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(samples):
    """Return the path of a dataset large enough for meaningful holdout metrics and error bounds."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return odd_dataset.write(tmp_path_factory.mktemp("odd"))
