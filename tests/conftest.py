import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    from pos_ledger.session import build_session

    scratch = tempfile.mkdtemp(prefix="pos-ledger-tests-")
    session = build_session(
        app_name="pos_ledger_tests",
        master="local[4]",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra_conf={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd") if os.path.isdir(sf_dir("odd")) else os.path.join(os.path.dirname(DATA_DIR), "odd")


@pytest.fixture
def scratch_dir(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def duck():
    from tests import compare

    return compare.duck_views
