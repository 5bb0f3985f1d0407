import os
import tempfile

import pytest

from dwellkit.session import build_session


def data_dir(sf: str) -> str:
    """Folder of the Parquet tables at scale ``sf`` (e.g. "sf0.01" or "odd")."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dwellkit-test-")
    session = build_session(
        "local[8]", 8, "dwellkit-tests",
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"), "spark.driver.memory": "8g"},
    )
    yield session
    session.stop()
