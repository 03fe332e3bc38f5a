import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from freightline.session import build_session
from raw_rows import LOADS, write_tables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="freightline-tests-")
    session = build_session("local[*]", "freightline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="freightline-case-")


@pytest.fixture(scope="session")
def corrected_files(spark):
    """A folder of input tables whose files were loaded several times."""
    return write_tables(spark, tempfile.mkdtemp(prefix="freightline-loads-"), LOADS)
