import pytest

from curbside.operators import skew
from curbside.session import build_session
from curbside.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import InputFolder, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone; results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # With many tiny jobs, JIT optimisation and call-site capture are not worth the overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def inputs(tmp_path):
    return InputFolder(tmp_path / "input")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = InputFolder(tmp_path_factory.mktemp("awkward"))
    for name, rows in make_edge_case_tables(seed=1).items():
        folder.add(name, rows)
    return folder.path


@pytest.fixture
def session_conf(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def beyond_broadcast(session_conf, monkeypatch):
    """Force large-table query plans by disabling broadcast joins and lowering the skew limit."""
    session_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    """Parametrize a test over the sample and edge-case input folders."""
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")
