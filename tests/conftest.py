import pytest

from routemart.sources.catalog import DIM_DATE
from routemart.sources.store import TableStore
from tests.messy import MessyDataGenerator, make_calendar_rows
from tests.support import frame, get_local_session


@pytest.fixture(scope="session", autouse=True)
def spark():
    return get_local_session()


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return MessyDataGenerator(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def messy_target(tmp_path_factory):
    """Return a warehouse path for ``messy_dir``, shared so each upstream table is built once."""
    return str(tmp_path_factory.mktemp("messy_warehouse"))


@pytest.fixture(scope="session")
def calendar(spark):
    return frame(spark, DIM_DATE.schema, make_calendar_rows())


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def sql_conf(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
