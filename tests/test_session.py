"""Tests that scratch directories resolve to storage accessible to every executor."""

from unittest.mock import Mock

import pytest

from tideglass.session import resolve_output_dir


def _mock_session(master: str, conf: dict[str, str]) -> Mock:
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(
        return_value=path
    )
    return Mock(sparkContext=context, conf=conf)


def test_cluster_output_defaults_to_shared_checkpoint_dir():
    cluster = _mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    first, second = (resolve_output_dir(cluster, None, "job") for _ in range(2))
    assert first.startswith("hdfs:///scratch/job-") and first != second
    assert resolve_output_dir(cluster, "hdfs:///chosen", "job") == "hdfs:///chosen"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert resolve_output_dir(_mock_session("local[2]", {}), None, "job").startswith(
        "/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_dir(_mock_session("yarn", {}), None, "job")
