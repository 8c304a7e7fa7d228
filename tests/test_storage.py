"""Where intermediate tables go: the folder the cluster names, else a temporary
one on a single machine, else an error."""

from __future__ import annotations

import pytest

from punchcard.sources import storage


class _Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/run"


class _Session:
    def __init__(self, master, conf=()):
        self.conf, self.sparkContext = dict(conf), _Context(master)


def test_uses_the_configured_folder():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints"})
    assert storage.checkpoint_dir(s) == "hdfs://shared/checkpoints/run"


def test_a_cluster_without_a_folder_is_an_error():
    for master in ("yarn", "local-cluster[3,2,3000]"):
        with pytest.raises(RuntimeError):
            storage.checkpoint_dir(_Session(master))


def test_a_real_session_keeps_a_stored_table(spark):
    df = spark.createDataFrame([(1, None), (2, "b")], "id long, text string")
    assert storage.checkpoint_dir(spark)
    assert sorted(storage.stored(df, "sample").collect()) == sorted(df.collect())
    assert storage.cut_lineage(df).count() == 2
