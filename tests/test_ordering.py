from pyspark.sql import functions as F
from zonepulse.operators.ordering import RangeBlocks, repartition_by_block


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_range_blocks_are_balanced_despite_key_gaps(spark):
    df = spark.range(200_000).selectExpr("if(id < 199000, id, id * id * 1000) AS key")
    blocks = RangeBlocks(df, F.col("key"), 200_000)
    sizes = get_partition_sizes(repartition_by_block(blocks.label(df)))
    assert (len(sizes), sum(sizes)) == (8, 200_000)
    assert max(sizes) < 1.3 * 200_000 / 8


def test_empty_input_produces_one_block(spark):
    assert RangeBlocks(spark.range(0), F.col("id"), 0).count == 1
