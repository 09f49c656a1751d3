import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tessera.session import build_session

    session = build_session(
        "local[*]",
        app="tessera-tests",
        **{
            "spark__sql__shuffle__partitions": "8",
            "spark__ui__showConsoleProgress": "false",
            "spark__checkpoint__dir": tempfile.mkdtemp(prefix="tessera-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir(tmp_path) -> str:
    return str(tmp_path)
