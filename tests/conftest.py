import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from requestscope.session import build_session
    os.environ.setdefault("PYTHONPATH", str(ROOT))
    session = build_session("local[4]", app_name="requestscope-tests", shuffle_partitions=8,
                            extra={"spark.python.worker.reuse": "true"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster-provided checkpoint folder: use a fresh one.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir") and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="requestscope-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
