import pytest

from stewardry import Settings, build_session
from stewardry.settings import NOW_ENV_VAR
from tests.odd_estate import add_edge_case_rows
from tests.support import EstateBuilder


@pytest.fixture(scope="session", autouse=True)
def fixed_time():
    """Pin the current time to the reference timestamp of the test tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(NOW_ENV_VAR, "2025-07-01T00:00:00Z")
        yield


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session options, and restore them after the test."""
    original_options = {}

    def set_options(options):
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        spark.conf.set(name, value)


@pytest.fixture
def small(spark, tmp_path):
    return EstateBuilder(tmp_path / "input")


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    builder = EstateBuilder(tmp_path_factory.mktemp("odd"))
    add_edge_case_rows(builder)
    return builder.write()


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return EstateBuilder(tmp_path_factory.mktemp("empty")).write()
