import os
from pathlib import Path

import pytest

from tests.messy_study import write_messy_study
from tests.support import SmallStudy
from visitbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Without its native library, Hadoop spawns a chmod process for every local file it writes.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable auto-broadcast joins and partition coalescing to exercise the code paths used on a cluster."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the study tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(data, tmp_path_factory) -> str:
    messy_dir = tmp_path_factory.mktemp("messy")
    write_messy_study(data / "sf0.01", messy_dir)
    return str(messy_dir)


@pytest.fixture
def study(tmp_path) -> SmallStudy:
    return SmallStudy(tmp_path / "tables")


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"
