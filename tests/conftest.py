import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from crashlens.session import build_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=work,
                      extra={"spark.driver.memory": "8g", "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
