import os
import tempfile

import pytest

from tradelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tradelake-tests-")
    session = build_session(
        "tradelake-tests", master="local[8]",
        **{"spark.sql.shuffle.partitions": "8",
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
