import os
import sys

import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ledgerline.session import OUTPUT_DIR_CONF, local_session

    session = local_session(app="ledgerline-tests")
    if not session.conf.get(OUTPUT_DIR_CONF, None):
        work = str(tmp_path_factory.mktemp("work"))
        session.conf.set(OUTPUT_DIR_CONF, work)
        session.sparkContext.setCheckpointDir(work + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def tables(request, data_root):
    """Folders of input tables: the dirty small copy and the smallest scale."""
    return os.path.join(data_root, request.param)


def rows_of(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
