import os
from contextlib import ExitStack, suppress
from pathlib import Path

import pytest

from tests import shops
from tillscope.jobs.segmentation import SegmentationSettings
from tillscope.session import build_session, temporary_settings
from tillscope.support.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillscope-tests",
        master="local[*]",
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and partition coalescing to mimic query plans for large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's or streaming query's physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df_or_query) -> str:
        capsys.readouterr()
        df_or_query.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def shuffled_by(spark):
    """Return a function that runs an action and returns (result, bytes of new shuffle files)."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_manager.localDirsString())

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def measure_shuffle(action):
        existing_files = get_shuffle_file_sizes()
        result = action()
        return result, sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in existing_files
        )

    return measure_shuffle


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


@pytest.fixture
def settings(workspace):
    return SegmentationSettings(
        workspace.table("customer_values"), workspace.table("segments")
    )


@pytest.fixture(scope="session")
def sample_shops() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_shops) -> str:
    return str(sample_shops / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(sample_shops) -> str:
    """Return the path to a dataset with enough customers to evaluate model quality."""
    return str(sample_shops / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("odd_shop"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def extreme_shop(tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("extreme_shop"), **shops.make_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)
