from contextlib import ExitStack, contextmanager

import pytest

from rowferry import OutputFolder, build_session
from tests.model.world import World
from tests.small_tables import RELATIONS, ROWS_BY_TABLE, create_database
from tests.support import FORCE_SHUFFLE_CONF, SCENARIO_CONFS, configured, get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_path_factory.mktemp('derby')}/derby.log",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override the Spark session configuration for the rest of the current test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(configured(spark, conf))


@pytest.fixture
def scattered(configure):
    configure(FORCE_SHUFFLE_CONF)


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def stop_once(monkeypatch):
    """Return a context manager that makes a job fail just before it publishes the named output."""
    original_adopt = OutputFolder.adopt

    @contextmanager
    def inject_failure(output_name):
        def adopt_or_fail(folder, staged, name):
            if name == output_name:
                raise OSError("stopped by the test")
            original_adopt(folder, staged, name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(OutputFolder, "adopt", adopt_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def warehouse(spark):
    return create_database(spark, ROWS_BY_TABLE, RELATIONS)


@pytest.fixture(scope="session")
def sample():
    return World(get_sample_dir())


@pytest.fixture(params=SCENARIO_CONFS)
def world(request, configure):
    """Parametrize over the sample tables, two edge-case datasets (one with cluster-like settings) and empty tables."""
    configure(SCENARIO_CONFS[request.param])
    return request.getfixturevalue(request.param)
