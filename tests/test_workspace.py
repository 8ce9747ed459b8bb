"""Where jobs write: settings first, a local fallback only for local sessions."""

import pytest

from pricepaths.plans import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.applicationId = f"app-{master}"
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with just the parts of a session the workspace reads."""

    def __init__(self, master, values=None, checkpoint=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master, checkpoint)


def test_setting_wins():
    s = _Session("yarn", {"spark.pricepaths.work.dir": "s3a://b/work/", "spark.checkpoint.dir": "s3a://b/ck"})
    assert workspace.work_root(s) == "s3a://b/work"


def test_checkpoint_dir_is_used_on_a_cluster():
    assert workspace.work_root(_Session("yarn", {"spark.checkpoint.dir": "hdfs:///ck"})) == "hdfs:///ck"
    assert workspace.work_root(_Session("yarn", checkpoint="hdfs:///ctx")) == "hdfs:///ctx"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        workspace.work_root(_Session("spark://cluster:7077"))


def test_local_session_gets_its_own_folder():
    s = _Session("local[2]")
    root = workspace.work_root(s)
    assert root and workspace.work_root(s) == root
    assert workspace.new_run_dir(s, "job") != workspace.new_run_dir(s, "job")
