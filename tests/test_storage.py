from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from windrow.storage import (
    CHECKPOINT_DIR_SETTING,
    Folder,
    new_scratch_path,
    get_checkpoint_dir,
    working_tables,
    write_table,
)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_path_uses_configured_checkpoint_dir():
    session = SimpleNamespace(conf={CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/windrow-")


def test_cleanup_removes_only_working_tables(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    write_table(spark.range(1))
    initial_entries = set(checkpoint_dir.children())
    with working_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        assert set(checkpoint_dir.children()) > initial_entries
    assert set(checkpoint_dir.children()) == initial_entries


def test_write_table_fails_if_table_exists(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path / "table"))
