"""Test the output, checkpoint and scratch locations used by jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rxtally.storage import (
    reliable_checkpoint,
    resolve_output_folder,
    scratch_folder,
    get_shared_root,
)


def test_default_outputs_and_checkpoints_use_shared_root(spark):
    shared_root = Path(spark.conf.get("spark.checkpoint.dir"))
    first, second = (Path(resolve_output_folder(spark, None, "job")) for _ in range(2))
    assert first != second and first.is_relative_to(shared_root)

    checkpoints_before = set(shared_root.glob("*/rdd-*"))
    checkpointed_df = reliable_checkpoint(spark.range(5))
    assert (
        set(shared_root.glob("*/rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 5
    )


def test_scratch_folder_is_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark) as folder:
        spark.range(1).write.parquet(f"{folder}/table")
        raise ZeroDivisionError
    assert Path(folder).parent.exists() and not Path(folder).exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
