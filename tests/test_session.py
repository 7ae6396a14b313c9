"""Test shared checkpoint storage, recovery from executor loss and concurrent actions."""

import threading
from unittest.mock import Mock, patch

import pytest

from skyledger import session
from skyledger.plans.queries import load_one_date
from skyledger.sources.warehouse import RawTable
from tests.support import assert_matches_statement


def fake_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_checkpoint_dir_is_read_from_spark_conf():
    assert (
        session.get_checkpoint_dir(fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_CONF):
        session.get_checkpoint_dir(fake_session(master, None))


def test_local_session_falls_back_to_default_checkpoint_dir():
    spark = fake_session("local[2]", None)
    checkpoint_dir = session.get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = session.materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        session.get_checkpoint_dir(spark).removeprefix("file:") in f
        for f in df.inputFiles()
    )


def test_load_recovers_from_lost_shuffle_output_and_cache(spark, messy_dir):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_append = RawTable.append
    loss_events = []

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)
        loss_events.append(True)

    # Both raw tables are written concurrently. Simulate the loss once, just before both writes start.
    write_barrier = threading.Barrier(2, simulate_executor_loss, timeout=60)

    def append_after_loss(table, *args):
        write_barrier.wait()
        return original_append(table, *args)

    with patch.object(RawTable, "append", append_after_loss):
        assert_matches_statement(
            load_one_date(spark, messy_dir), "load_one_date", messy_dir
        )
    assert loss_events == [True]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(2).count, spark.range(1).count
    ) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
