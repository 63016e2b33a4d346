"""Global feature importance and per-prediction SHAP attributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.model.ensemble import Ensemble
from zonepulse.operators.evaluation import TOLERANCE
from zonepulse.operators.ordering import global_rank
from zonepulse.operators.splits import SAMPLE_SIZE, sample_rows
from zonepulse.session import get_parallelism, create_summary_df

LOW_IMPORTANCE_QUANTILE = 0.25


def compute_attributions(
    features: DataFrame, model: Ensemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and model feature, with the feature's value and exact Shapley value.

    Computing attributions costs far more than a shuffle, so the input is first repartitioned for full parallelism.
    """
    passthrough_cols = ["zone_id", "time_bucket", *keep]
    feature_values = F.expr(
        f"array({', '.join(f'double({name})' for name in model.inputs)})"
    )
    return (
        features.repartition(
            get_parallelism(features.sparkSession), "zone_id", "time_bucket"
        )
        .select(
            *passthrough_cols,
            feature_values.alias("values"),
            model.attributions().alias("attributions"),
        )
        .select("*", F.posexplode_outer("attributions").alias("index", "attribution"))
        .select(
            *passthrough_cols,
            F.get(F.lit(model.inputs), "index").alias("feature"),
            F.get("values", "index").alias("feature_value"),
            "attribution",
            F.lit(model.base_value).alias("base_value"),
        )
    )


def compute_split_statistics(model: Ensemble) -> DataFrame:
    """Return the total ``gain`` and split count for each feature."""
    spark = model.nodes.sparkSession
    all_features = create_summary_df(
        spark,
        [{"feature": name} for name in model.inputs],
        "feature string, gain double",
    )
    return (
        model.nodes.filter(F.col("node_kind") != "leaf")
        .select("feature", "gain")
        .unionByName(all_features)
        .groupBy("feature")
        .agg(
            F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"),
            F.count("gain").alias("split_count"),
        )
    )


def explain_rows(features: DataFrame, model: Ensemble) -> DataFrame:
    """Return each row's attributions along with its ``score`` and each feature's gain and split count.

    The broadcast side of the join has only one row per feature.
    """
    attributions = compute_attributions(
        features.withColumn("score", model.score()), model, keep=["score"]
    )
    return attributions.join(
        F.broadcast(compute_split_statistics(model)), "feature"
    ).select(*attributions.columns, "gain", "split_count")


def compute_mean_abs_attributions(attributions: DataFrame) -> DataFrame:
    """Return the mean absolute attribution for each feature."""
    return attributions.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
    )


def flag_low_importance(importance: DataFrame) -> DataFrame:
    """Flag features whose ``mean_abs_attribution`` is in the bottom quartile."""
    threshold = F.percentile("mean_abs_attribution", LOW_IMPORTANCE_QUANTILE).over(
        Window.partitionBy()
    )
    return importance.withColumn("low_threshold", threshold).withColumn(
        "is_low", F.col("mean_abs_attribution") <= F.col("low_threshold")
    )


def compute_feature_importance(features: DataFrame, model: Ensemble) -> DataFrame:
    """Rank features by gain, with split counts, mean absolute attributions and a low-importance flag."""
    return flag_low_importance(
        compute_split_statistics(model)
        .join(
            compute_mean_abs_attributions(compute_attributions(features, model)),
            "feature",
            "left",
        )
        .select(
            "feature",
            global_rank(F.desc("gain"), "feature"),
            "gain",
            "split_count",
            "mean_abs_attribution",
        )
    )


def estimate_importance(
    features: DataFrame, model: Ensemble, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Rank features by mean absolute attribution over a deterministic sample of rows."""
    return compute_mean_abs_attributions(
        compute_attributions(sample_rows(features, sample_size), model)
    ).select(
        "feature",
        global_rank(F.desc("mean_abs_attribution"), "feature"),
        features.agg(F.count("*")).scalar().alias("holdout_rows"),
        F.col("n_rows").alias("sample_rows"),
        "mean_abs_attribution",
    )


def compute_attribution_direction(attributions: DataFrame) -> DataFrame:
    """Summarize each feature's attributions: range, mean, counts by sign and correlation with the feature value.

    The correlation is null for ``zone_id``, which is categorical, and when the value or attribution is constant.
    """
    value = F.col("feature_value")
    attribution = F.col("attribution")

    def is_non_constant(column: Column) -> Column:
        return F.max(column) - F.min(column) >= TOLERANCE

    correlation = F.try_divide(
        F.covar_pop(value, attribution), F.stddev_pop(value) * F.stddev_pop(attribution)
    )
    is_defined = (
        (F.col("feature") != "zone_id")
        & is_non_constant(value)
        & is_non_constant(attribution)
    )
    return attributions.groupBy("feature").agg(
        F.count("*").alias("n_rows"),
        F.min(attribution).alias("min_attribution"),
        F.avg(attribution).alias("mean_attribution"),
        F.max(attribution).alias("max_attribution"),
        F.count_if(attribution > TOLERANCE).alias("n_up"),
        F.count_if(attribution < -TOLERANCE).alias("n_down"),
        F.when(is_defined, correlation).alias("correlation"),
    )
