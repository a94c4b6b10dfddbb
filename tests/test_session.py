"""Working-folder rules: use the cluster's checkpoint folder, make one only when none is named."""

from __future__ import annotations

import os

import pytest

from eventide import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, checkpoint_dir=None):
        self.checkpoint_dir = checkpoint_dir
        self.master = "local[2]"

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in exposing only what the folder rules read."""

    def __init__(self, conf, checkpoint_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(checkpoint_dir)


def test_named_folder_is_used():
    fake = _Session({"spark.checkpoint.dir": "hdfs://cluster/shared/ckpt/"})
    assert session.shared_root(fake) == "hdfs://cluster/shared/ckpt"
    assert fake.sparkContext.getCheckpointDir() == "hdfs://cluster/shared/ckpt/"


def test_context_folder_is_used():
    fake = _Session({}, checkpoint_dir="hdfs://cluster/shared/other")
    assert session.shared_root(fake) == "hdfs://cluster/shared/other"


def test_a_cluster_needs_a_named_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        fake = _Session({})
        fake.sparkContext.master = master
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            session.shared_root(fake)


def test_local_folder_only_when_none_is_named():
    fake = _Session({})
    root = session.shared_root(fake)
    assert os.path.isdir(root)
    assert fake.conf.get("spark.checkpoint.dir") == root
    assert session.shared_root(fake) == root
    first, second = session.fresh_dir(fake, "job"), session.fresh_dir(fake, "job")
    assert first != second and first.startswith(os.path.join(root, "eventide", "job-"))
