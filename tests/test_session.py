"""The shared work folder comes from the session; only local mode makes one."""

import pytest

from cartwheel import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session("yarn"))


def test_configured_folder_wins():
    assert session.shared_dir(_Session("yarn", {"spark.checkpoint.dir": "s3a://b/cp/"})) == "s3a://b/cp"
    assert session.shared_dir(_Session("k8s://x", checkpoint="hdfs://nn/cp")) == "hdfs://nn/cp"


def test_run_folders_are_new_each_time(spark):
    a, b = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert a != b and a.rsplit("/", 2)[0] == b.rsplit("/", 2)[0]
