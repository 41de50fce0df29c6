"""Tests that intermediate results are written to shared storage so they survive executor loss."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyflow.errors import TallyflowError
from tallyflow.storage import (
    Location,
    checkpoint,
    resolve_job_folder,
    spill_and_clean_up,
    get_checkpoint_folder,
    spill,
    spilled,
)
from tests.support import assert_rows_equal


def make_fake_session(master, conf):
    """Return a stub SparkSession, since the tests cannot start a real cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(TallyflowError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(make_fake_session(master, {}))


def test_each_job_gets_unique_folder_under_checkpoint_folder(spark):
    first = resolve_job_folder(spark)
    second = resolve_job_folder(spark)
    assert first != second
    assert (
        Location(spark, first).parent.uri
        == Location(spark, get_checkpoint_folder(spark)).uri
    )


@pytest.mark.parametrize("cut", [checkpoint, spill])
def test_lineage_truncation_survives_loss_of_input_and_cached_blocks(
    spark, tmp_path, cut
):
    path = str(tmp_path / "input")
    spark.range(100).write.parquet(path)
    materialized_df = cut(
        spark.read.parquet(path)
        .selectExpr("id % 2 AS parity")
        .groupBy("parity")
        .count()
    )
    spark.range(0).write.parquet(path, mode="overwrite")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(materialized_df, [(0, 50), (1, 50)])


def test_spilled_context_manager_deletes_files_on_exit(spark):
    with spilled(spark, spark.range(3)) as df:
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert not folder.exists()
    assert folder.parent.exists()


def test_spill_and_clean_up_deletes_only_intermediate_spills(spark):
    existing_df = spill(spark.range(3))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(
            spill_and_clean_up(lambda: spill(existing_df.where("id > 0")))
        )
        return intermediate_dfs[0].where("id < 2")

    assert_rows_equal(spill_and_clean_up(build), [(1,)])
    assert (
        existing_df.count() == 3
        and not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()
    )
