"""Queries that score, evaluate and explain the dataset's saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.features import calendar_features
from zonepulse.functions.metrics import clip_to_zero
from zonepulse.jobs.studies import study_importance
from zonepulse.jobs.training import OVERALL_REPORT, ZONE_REPORT
from zonepulse.model import explain
from zonepulse.operators import evaluation
from zonepulse.plans.dataset import Dataset
from zonepulse.session import create_scratch_dir
from zonepulse.sources.tables import write_table


def hardest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by hour-to-hour demand volatility over the last two weeks. Does not require a model."""
    dataset = Dataset(spark, data_dir)
    return evaluation.hardest_zones(dataset.holdout(), dataset.features())


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's raw score and prediction for every feature row."""
    dataset = Dataset(spark, data_dir)
    scored = dataset.features().select(
        "zone_id", "time_bucket", "trip_count", dataset.model.score().alias("score")
    )
    return scored.withColumn("predicted", clip_to_zero(F.col("score")))


def saved_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the saved model's overall holdout error and the average demand."""
    dataset = Dataset(spark, data_dir)
    report = evaluation.overall_report(dataset.scored_holdout(), dataset.features())
    return write_table(report, create_scratch_dir(spark, "report"), OVERALL_REPORT)


def saved_model_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the saved model's holdout error per zone, ranked worst first."""
    dataset = Dataset(spark, data_dir)
    report = evaluation.zone_report(dataset.scored_holdout(), dataset.features()).drop(
        "naive_rmse"
    )
    return write_table(report, create_scratch_dir(spark, "report"), ZONE_REPORT)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's holdout error and bias by borough, hour of day and weekday."""
    dataset = Dataset(spark, data_dir)
    return evaluation.error_breakdown(dataset.scored_holdout(), dataset.zones())


def weekday_convention_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the saved model's holdout predictions change when Monday is encoded as 1 instead of 0."""
    dataset = Dataset(spark, data_dir)
    iso_calendar_features = calendar_features("time_bucket", weekday_base=1)
    predictions = {
        "base_0": dataset.model.prediction(),
        "base_1": dataset.model.prediction(iso_calendar_features),
    }
    return evaluation.compare_weekday_bases(dataset.holdout().withColumns(predictions))


def top_zone_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the predicted and actual top 30 zones for each holdout hour."""
    return evaluation.top_zone_hit_rate(Dataset(spark, data_dir).scored_holdout())


def boosting_round_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's holdout error after each boosting round, and the early stopping point."""
    dataset = Dataset(spark, data_dir)
    return dataset.model.errors_by_tree(dataset.holdout())


def holdout_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each of the saved model's holdout scores into exact per-feature Shapley values."""
    dataset = Dataset(spark, data_dir)
    return explain.compute_attributions(dataset.holdout(), dataset.model)


def attribution_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direction and strength of each feature's effect on the saved model's holdout scores."""
    return explain.compute_attribution_direction(holdout_attributions(spark, data_dir))


def feature_importance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's features by gain, split count and mean attribution, flagging the bottom quartile."""
    dataset = Dataset(spark, data_dir)
    output_dir = create_scratch_dir(spark, "importance")
    return study_importance(
        spark, dataset.model_path, dataset.store_features(output_dir), output_dir
    )


def sampled_attribution_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mean absolute attribution from a sample of 5,000 holdout rows."""
    dataset = Dataset(spark, data_dir)
    return explain.estimate_importance(dataset.holdout(), dataset.model)
