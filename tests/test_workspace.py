import os

from eventide import workspace
from tests import helpers


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = workspace.checkpoint_root(spark)
    a, b = workspace.run_folder(spark, "job"), workspace.run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id bigint, s string, x double")
    stored = workspace.materialize(df, spark, "roundtrip")
    assert stored.schema == df.schema
    assert helpers.multiset(stored.collect()) == helpers.multiset(df.collect())
    assert stored.count() == 2


def test_scratch_tables_go_and_results_stay(spark):
    df = spark.range(3)
    path = lambda table: table.inputFiles()[0].removeprefix("file://")
    with workspace.scratch_tables(spark) as keep_outer:
        with workspace.scratch_tables(spark) as keep:
            inner = path(workspace.materialize(df, spark, "scratch"))
            middle = path(keep(df, "scratch"))
        assert not os.path.exists(inner) and os.path.exists(middle)
        outer = path(keep_outer(df, "scratch"))
    assert not os.path.exists(middle) and os.path.exists(outer)


class _Conf:
    def __init__(self):
        self.values = {}

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in session without a checkpoint folder, made up for the test."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_cluster_sessions_need_a_checkpoint_folder():
    import pytest

    with pytest.raises(RuntimeError):
        workspace.checkpoint_root(_Session("yarn"))


def test_local_sessions_get_their_own_scratch_folder():
    session = _Session("local[4]")
    root = workspace.checkpoint_root(session)
    assert root and session.conf.get("spark.checkpoint.dir") == root
    assert workspace.checkpoint_root(session) == root
