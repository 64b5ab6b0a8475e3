"""The checkpoint folder must be shared on a cluster."""

from types import SimpleNamespace

import pytest

from pennant.session import ensure_checkpoint_dir


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_gets_an_error(master):
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)


def test_configured_folder_is_used_as_it_is():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=None)
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
