"""The shared work folder comes from the session; only local runs make their own."""

from __future__ import annotations

import pytest

from shopsight.session import work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in session made up for the test: only the settings work_root reads."""

    def __init__(self, master, conf_dir=None, checkpoint=None):
        self.conf = _Conf(conf_dir)
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_setting_wins():
    assert work_root(_Session("yarn", conf_dir="hdfs://shared/ck/")) == "hdfs://shared/ck"


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        work_root(_Session("yarn"))


def test_local_run_gets_a_fresh_folder():
    session = _Session("local[2]")
    root = work_root(session)
    assert root and session.sparkContext.getCheckpointDir() == root
