import json
import random
import re

import pytest
from pyspark.sql import functions as F
from zonepulse.jobs.messages import publish, validate_messages
from zonepulse.operators.messages import build_replay_messages

POSITIONED_MESSAGE_SCHEMA = (
    "position bigint, zone_id bigint, event_time timestamp_ntz, payload string"
)
TIMESTAMP_JSON_FIELD = '"timestamp": "2025-01-05 10:05:00"'


def test_replay_messages_are_evenly_partitioned_despite_duplicate_trip_skew(
    spark, monkeypatch
):
    monkeypatch.setattr("zonepulse.operators.messages.MAX_PIECE", 1000)
    trips_df = spark.range(40_000).selectExpr(
        "timestampadd(SECOND, if(id % 2 = 0, 9000, id), TIMESTAMP_NTZ '2025-01-01') AS pickup_time",
        "7L AS zone_id",
    )
    rows = (
        build_replay_messages(trips_df, 40_000)
        .select("position", "event_time", F.spark_partition_id())
        .collect()
    )
    assert [(row[0], row[2]) for row in rows] == [
        (i + 1, i // 5000) for i in range(40_000)
    ]
    assert [row.event_time for row in rows] == sorted(
        row.pickup_time for row in trips_df.collect()
    )
