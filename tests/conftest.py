import pytest

from fraudlens.operators.skew import MIN_BLOCK_ROWS, MIN_BLOCK_ROWS_SETTING
from fraudlens.session import build_session
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def override_setting(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_blocks(setting):
    """Lower the minimum block size so that small test tables exercise the skew-handling path."""
    setting(MIN_BLOCK_ROWS_SETTING, 5)


@pytest.fixture(params=[5, MIN_BLOCK_ROWS], ids=["cut", "uncut"])
def any_blocks(request, setting):
    setting(MIN_BLOCK_ROWS_SETTING, request.param)


@pytest.fixture(scope="session")
def tiny():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return get_data_dir("sf0.01")
