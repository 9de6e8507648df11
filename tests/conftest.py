from functools import partial

import pytest

from loanlens.operators.joins import BROADCAST_SETTING
from loanlens.operators.skew import HOT_GROUP_SETTING
from loanlens.runtime import build_session, local_table
from loanlens.sources.outputs import Outputs
from tests.support import MANY_PARTITIONS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_table, spark)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "output"))


@pytest.fixture
def many_partitions(spark):
    with settings(spark, MANY_PARTITIONS):
        yield


@pytest.fixture(params=["small groups", "hot groups"])
def either_route(request, spark):
    """Run a test twice: with defaults, then with groups over three rows treated as skewed and lookup broadcasts off."""
    skew_conf = {HOT_GROUP_SETTING: 3, BROADCAST_SETTING: 0, **MANY_PARTITIONS}
    with settings(spark, skew_conf if request.param == "hot groups" else {}):
        yield
