"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from zonepulse.plans import scoring, series, serving, streams
from zonepulse.plans.dataset import Dataset


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_query_prunes_columns_and_aggregates_before_shuffle(
    spark, data_dir, capsys
):
    plan = get_query_plan(series.candidate_feature_table(spark, data_dir), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        "struct<source_file:string,tpep_pickup_datetime:timestamp_ntz,pulocationid:bigint>"
        in plan
    )
    assert (
        "GreaterThanOrEqual(tpep_pickup_datetime," in plan
        and "LessThanOrEqual(pulocationid,263)" in plan
    )
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert not re.search("Join|Python|SinglePartition", plan)


def test_filters_on_decoded_messages_do_not_reparse_json(spark, data_dir, capsys):
    plan = get_query_plan(serving.top_recent_zones(spark, data_dir), capsys)
    assert plan.count("jsonObjectKeys") == 1
    assert "Python" not in plan


def test_rows_are_scored_once_without_extra_shuffle(spark, data_dir, capsys):
    plan = get_query_plan(Dataset(spark, data_dir).scored_holdout(), capsys)
    assert plan.count("score(") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


@pytest.mark.parametrize(
    "query",
    [
        series.keyed_event_features,
        series.time_series_folds,
        series.holdout_split,
        scoring.hardest_zones,
        scoring.feature_importance_study,
        streams.stale_zones,
        serving.zone_comparison,
        serving.predicted_vs_actual,
    ],
    ids=lambda query: query.__name__,
)
def test_all_joins_are_equi_joins(spark, data_dir, capsys, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_query_plan(query(spark, data_dir), capsys),
    )
