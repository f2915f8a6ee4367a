import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from tillwise.config import build_session, ensure_checkpoint_dir
    session = build_session("local[*]", 8, app_name="tillwise-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tillwise-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="tillwise-test-")
