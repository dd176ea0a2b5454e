"""Tests for the checkpoint and temporary directories that store intermediate results."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from lakemirror.scratch import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_directory,
    create_temporary_folder,
)
from tests.support.messages import insert

DEFAULT_SESSION_SYNC_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from lakemirror import EARLIEST, FileTopic, Sync, read_table
from lakemirror.plans.common import new_lake

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
lake = new_lake(spark)
Sync(FileTopic(sys.argv[1]), lake).catch_up(EARLIEST)
print(read_table(spark, lake.root, "shop", "item").first().v)
"""


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_CONF) in file for file in files)


def test_temporary_folder_cleanup_leaves_other_folders_intact(spark):
    with create_temporary_folder(spark, "test") as outer:
        with create_temporary_folder(spark, "test") as inner:
            assert inner.exists()
        assert outer.exists() and not inner.exists()


def test_cluster_without_shared_directory_raises_error():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_directory(session)


def test_local_session_syncs_with_default_config(inbox):
    inbox.send(insert(1, "1", "synced"))
    command = [sys.executable, "-c", DEFAULT_SESSION_SYNC_SCRIPT, inbox.topic.path]
    project_root = Path(__file__).parent.parent
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.stdout.strip() == "synced", result.stderr
