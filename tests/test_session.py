from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from barwright.session import SHARED_FOLDER_SETTING, new_work_folder, get_shared_folder


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_a_cluster_keeps_everything_in_its_own_shared_folder():
    session = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert new_work_folder(session).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_cluster_session({}))
