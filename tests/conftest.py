"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from lullwatch.session import build_session
from lullwatch.sources.topics import FolderTopic
from lullwatch.streaming.runtime import RunOptions
from tests import builders

# On tiny inputs, the optimising JIT compiler and a large young generation cost more time than they save.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark():
    """A local Spark session with task retries enabled and a deliberately non-UTC time zone."""
    repo_root = str(Path(__file__).resolve().parent.parent)
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _LazyDataDirs(dict):
    """Resolves the recorded dataset's path lazily, so tests that don't use it can run without it."""

    def __missing__(self, name: str) -> str:
        return {"recorded": f"{os.environ['TEST_DATA_DIR']}/sf0.01"}[name]


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Data directories for the recorded history, a small edge-case dataset and an empty dataset."""
    generated = {"odd": builders.make_edge_case_tables(), "empty": {}}
    return _LazyDataDirs(
        {
            name: builders.write_datasets(tmp_path_factory.mktemp(name), tables)
            for name, tables in generated.items()
        }
    )


@pytest.fixture(params=["recorded", "odd", "empty"])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


@pytest.fixture
def source(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, tmp_path / "source")


@pytest.fixture
def target(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, tmp_path / "target")


@pytest.fixture
def once(tmp_path) -> RunOptions:
    """Run options that make a job process all available data and stop."""
    return RunOptions(str(tmp_path / "checkpoint"), once=True)
