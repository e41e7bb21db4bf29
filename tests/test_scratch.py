from unittest.mock import Mock

import pytest

from tallyhouse.scratch import materialize, get_scratch_dir
from tests.support import make_df


def make_session(master, configured_dir, current_dir=None):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = current_dir
    spark.conf.get.return_value = configured_dir
    return spark


@pytest.mark.parametrize("current", [None, "file:/elsewhere/app"])
def test_configured_checkpoint_dir_is_used(current):
    spark = make_session("yarn", "hdfs:///shared", current)
    get_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_set_only_once():
    spark = make_session("yarn", "hdfs:///shared/", "hdfs://cluster/shared/app")
    assert get_scratch_dir(spark) == "hdfs://cluster/shared/app"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_session(master, None))


def test_materialize_uses_reliable_checkpoint():
    assert (
        b"ReliableCheckpointRDD"
        in materialize(make_df("x int", [(1,)])).rdd.toDebugString()
    )
