"""Tests for resolving the directories that hold intermediate results."""

from unittest.mock import Mock

import pytest

from barscreen.session import get_shared_folder, new_work_folder


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_work_folder(spark, "store") for _ in range(2))
    assert first != second
    assert first.startswith(f"file:{spark.conf.get('spark.checkpoint.dir')}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
