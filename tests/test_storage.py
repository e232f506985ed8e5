"""Where jobs keep their tables on a cluster and on one machine."""

import os
from types import SimpleNamespace

import pytest

from haulkpi.operators import output_root


def session(master, **conf):
    named = {"spark." + k.replace("_", "."): v for k, v in conf.items()}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: "file:/shared/checkpoints")
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, *default: named.get(key, *default)))


@pytest.mark.parametrize("master", ["spark://main:7077", "yarn", "local-cluster[2,1,1024]", "local[4]"])
def test_tables_go_to_the_warehouse_also_on_a_mounted_folder(master):
    assert output_root(session(master, sql_warehouse_dir="file:/shared/warehouse/")) == "file:/shared/warehouse"


@pytest.mark.parametrize("master", ["spark://main:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_without_a_warehouse_uses_the_checkpoint_folder(master):
    unset = f"file:{os.getcwd()}/spark-warehouse"
    assert output_root(session(master, sql_warehouse_dir=unset)) == "file:/shared/checkpoints"
