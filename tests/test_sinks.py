from types import SimpleNamespace

import pytest
from zonepulse.session import create_scratch_dir
from zonepulse.sources.sinks import KeyedTable

SCHEMA = "key int, value string"


def make_keyed_table(spark, folder, **options):
    return KeyedTable(spark, folder, SCHEMA, ["key"], **options)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
