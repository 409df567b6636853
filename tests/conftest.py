import os
import tempfile

import pytest

from cardflow.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # A zone with a daylight-saving gap: results must not depend on it.
    s = build_session(
        master="local[4]",
        app_name="cardflow-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="cardflow-tests-"),
        extra_conf={
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cardflow-warehouse-"),
            "spark.driver.extraJavaOptions": "-Dderby.stream.error.file=/dev/null",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
