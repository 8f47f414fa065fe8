import contextlib
import os

import pytest

from pricepanel.session import build_session
from pricepanel.sources.tables import CsvTable, Table
from tests.market import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # The suite runs hundreds of tiny queries, too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -Xmn512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_market():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def market():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_market(tmp_path_factory):
    """Return a factory that writes market tables to a new directory, leaving unspecified tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("market"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash_while_writing(monkeypatch):
    """Return a context manager that injects a write failure on the named table and expects the job to fail.

    The failed write leaves its data files on disk without a ``_SUCCESS`` marker.
    """

    @contextlib.contextmanager
    def inject_write_failure(table_name, allowed_writes=0):
        written_paths = []

        def wrap_save(save):
            def save_and_fail(table, df, path):
                save(table, df, path)
                if table.path.endswith(f"/{table_name}"):
                    written_paths.append(path)
                    if len(written_paths) > allowed_writes:
                        os.remove(f"{path.removeprefix('file:')}/_SUCCESS")
                        raise RuntimeError("simulated crash")

            return save_and_fail

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            for table_cls in (Table, CsvTable):
                patch.setattr(table_cls, "_save", wrap_save(table_cls._save))
            yield

    return inject_write_failure
