"""Shuffle sizing for the input volume, and the choice of the work folder."""

from __future__ import annotations

import pytest

from reelscore.session import SHUFFLE_PARTITION_BYTES, refuse_local_folder, size_shuffles


def test_shuffle_width_follows_input_size(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        cores = spark.sparkContext.defaultParallelism
        assert size_shuffles(spark, 1000) == cores
        assert size_shuffles(spark, 100 * 10**12) == -(-100 * 10**12 // SHUFFLE_PARTITION_BYTES)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(-(-100 * 10**12 // SHUFFLE_PARTITION_BYTES))
        assert size_shuffles(spark, SHUFFLE_PARTITION_BYTES * cores * 3 + 1) == cores * 3 + 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_a_cluster_needs_a_shared_work_folder():
    refuse_local_folder("local[8]", "file:/tmp/warehouse")
    refuse_local_folder("yarn", "hdfs://store/warehouse")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        refuse_local_folder("yarn", "file:/tmp/warehouse")
