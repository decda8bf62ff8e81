import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import FileTopic
from windrow.session import build_session
from windrow.storage import CHECKPOINT_DIR_SETTING
from windrow.streaming.job import Locations


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "windrow-tests",
        "local[2]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Compilation is a major cost on tiny inputs, so share generated code across streams.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def topic(spark, tmp_path) -> FileTopic:
    return FileTopic(spark, tmp_path / "input")


@pytest.fixture
def locations(tmp_path) -> Locations:
    return Locations.under(str(tmp_path))


@pytest.fixture
def stored_steps(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written or checkpointed during a test, including inside streams."""
    captured_dfs, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def capture(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return df

    monkeypatch.setattr(df_class, "write", property(lambda df: write(capture(df))))
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture(df)))
    return captured_dfs


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
