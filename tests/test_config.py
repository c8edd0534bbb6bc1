"""Where materialized data goes when the session names no checkpoint folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starloom.config import checkpoint_dir


def session(master: str, warehouse: str) -> SimpleNamespace:
    """A stand-in for a session without a checkpoint folder."""
    named = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: named[-1] if named else None,
        setCheckpointDir=named.append,
        getConf=lambda: {},
    )
    settings = {"spark.sql.warehouse.dir": warehouse}
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("spark://host:7077", "file:/data/warehouse"))


@pytest.mark.parametrize(
    "master, warehouse, folder",
    [
        ("local[2]", "file:/data/warehouse", "/data/warehouse/_checkpoints"),
        ("spark://host:7077", "hdfs://store/warehouse", "hdfs://store/warehouse/_checkpoints"),
    ],
)
def test_warehouse_is_used_where_it_can_be(master, warehouse, folder):
    assert checkpoint_dir(session(master, warehouse)) == folder
