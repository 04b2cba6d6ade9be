"""Tests for the shared working directory and concurrent job execution."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from tickerlake.session import run_concurrently
from tickerlake.sources.workspace import (
    CHECKPOINT_DIR_CONF_KEY,
    materialize,
    new_scratch_path,
    get_shared_dir,
)


def test_checkpoints_and_scratch_output_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert Path(new_scratch_path(spark)).is_relative_to(checkpoint_dir)


def test_cluster_without_shared_directory_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        get_shared_dir(cluster_session)


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
