"""Tests that intermediate results on a cluster use shared storage, never a node's local disk."""

from types import SimpleNamespace

import pytest

from shelfwatch.scratch import scratch_folder


def make_fake_session(master, conf):
    """Return a SparkSession stub with the given master and configuration."""
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_each_run_gets_unique_path_under_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = scratch_folder(session, "job")
    second = scratch_folder(session, "job")
    assert first != second and first.startswith("hdfs:///shared/shelfwatch/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_session(master, {}), "job")
