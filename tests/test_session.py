"""Where jobs keep their files when the checkpoint setting is present or absent."""

from __future__ import annotations

import pytest

from ordersight import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise RuntimeError("static settings cannot change after start-up")


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"{folder}/context-part"


class _Session:
    """Stands in for a session so the unset branch can run without one."""

    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_setting_is_used_and_set_on_the_context():
    s = _Session("local[2]", {session.CHECKPOINT_SETTING: "/shared/x"})
    assert session.shared_folder(s) == "/shared/x"
    assert s.sparkContext.getCheckpointDir() == "/shared/x/context-part"


def test_local_session_without_setting_gets_one_private_folder():
    s = _Session("local[2]", {})
    first = session.shared_folder(s)
    assert first.endswith("/context-part")
    assert session.shared_folder(s) == first
    assert session.run_folder(s, "job").startswith(first + "/job-")


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_folder(_Session("yarn", {}))


def test_short_methods_hold_only_within(spark):
    before = spark.conf.get(session.METHOD_SETTING)
    with pytest.raises(ValueError), session.short_methods(spark):
        assert int(spark.conf.get(session.METHOD_SETTING)) == session.METHOD_BYTES
        raise ValueError
    assert spark.conf.get(session.METHOD_SETTING) == before
