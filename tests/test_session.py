"""Tests for the shared directory for intermediate results and for concurrent actions."""

from types import SimpleNamespace

import pytest

from ampatlas.session import get_shared_folder, run_concurrently


def make_stub_session(spark, master, checkpoint_dir):
    """Return a stub with its own master and checkpoint directory, leaving the shared test session unchanged."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: (
            f"file:{checkpoint_dirs[-1]}/application" if checkpoint_dirs else None
        ),
        setCheckpointDir=checkpoint_dirs.append,
        _jvm=spark.sparkContext._jvm,
        _jsc=spark.sparkContext._jsc,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir(spark, tmp_path):
    assert (
        get_shared_folder(make_stub_session(spark, "yarn", str(tmp_path)))
        == f"file:{tmp_path}/application"
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(make_stub_session(spark, "local[2]", None)).startswith(
        f"file:{tmp_path}/ampatlas-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(spark, "yarn", None))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
