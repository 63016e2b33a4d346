from pathlib import Path

import pytest
from zonepulse.llm.runtime import StagingArea, resolve_filesystem

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def entries(spark):
    """Return skewed data: one hot key on a third of the rows, some widely separated key pairs, and unique keys."""
    return spark.range(30_000, numPartitions=5).selectExpr(
        "xxhash64(if(id % 3 = 0, -1, id % 27000)) AS key", "id"
    )


def test_staging_area_uses_checkpoint_dir_and_deletes_only_its_own_directory(
    spark, entries
):
    with StagingArea(spark, "test") as staging:
        assert staging.stage(entries).count() == 30_000
    staging_dir = Path(
        resolve_filesystem(f"file:{staging.folder.removeprefix('file:')}")[1]
    )
    assert str(staging_dir.parent) in spark.sparkContext.getCheckpointDir()
    assert staging_dir.parent.exists() and not staging_dir.exists()
