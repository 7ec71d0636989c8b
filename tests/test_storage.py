from pathlib import Path
from types import SimpleNamespace

import pytest

from quadrel.storage import (
    VersionedFolder,
    get_checkpoint_folder,
    create_scratch_folder,
)


def test_publish_ignores_failed_version_and_deletes_nothing(spark, tmp_path):
    root = tmp_path / "odd [name]"
    output = VersionedFolder(spark, str(root))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.publish() as first_version:
        Path(first_version).mkdir(parents=True)
    with pytest.raises(OSError, match="stopped"), output.publish() as failed_version:
        Path(failed_version).mkdir()
        raise OSError("stopped")
    assert (output.current(), output.superseded()) == (f"file:{first_version}", [])
    with output.publish() as second_version:
        Path(second_version).mkdir()
    assert (output.current(), output.superseded()) == (
        f"file:{second_version}",
        [f"file:{first_version}"],
    )
    assert len(list(root.iterdir())) == 3


def test_scratch_folders_are_unique_and_under_checkpoint_folder(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
