"""Where jobs write: the shared folder named by the session, never a local one on a cluster."""

from __future__ import annotations

import pytest

from keyflow import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint_dir=None, conf=None):
        self.master = master
        self.applicationId = f"app-{master}"
        self._dir = checkpoint_dir
        self._conf = _Conf(conf or {})

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, folder):
        self._dir = folder


class _Session:
    """Stands in for a session; only what the folder lookup reads."""

    def __init__(self, context, conf=None):
        self.sparkContext = context
        self.conf = _Conf(conf or {})


def test_named_folder_is_used():
    s = _Session(_Context("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/keyflow/"}))
    assert session.shared_dir(s) == "hdfs:///shared/keyflow"
    assert session.run_dir(s, "job").startswith("hdfs:///shared/keyflow/keyflow-runs/job-")


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session(_Context("yarn")))


def test_local_session_without_a_folder_gets_a_temporary_one():
    s = _Session(_Context("local[2]"))
    folder = session.shared_dir(s)
    assert folder and s.sparkContext.getCheckpointDir() == folder
