"""Load and score a persisted tree ensemble.

Every model is stored as a Parquet table with one row per tree node, regardless of the training library.
The trees are serialized in the scoring UDF's closure, so scoring needs no shuffle and the query plan
does not depend on the number of trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.features import calendar_features
from zonepulse.functions.metrics import round_for_serving, clip_to_zero
from zonepulse.model import trees as tree_math
from zonepulse.model.trees import Split, predict_leaf_values, compute_shapley_values
from zonepulse.sources.files import Location
from zonepulse.sources.tables import read_table
from zonepulse.spec import MODEL_FEATURE_COLUMNS

# Pickle the tree functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_math)

# The largest model in the search space (2,000 trees with 200 leaves each) has 798,000 nodes.
MAX_NODES = 1_000_000

# A thorough search for the best boosting round stops after this many trees with no improvement in validation error.
EARLY_STOPPING_ROUNDS = 50


class Ensemble:
    """A regression tree ensemble built from a node table. A row's score is the sum of its leaf values.

    If the model has no ``inputs`` or ``weekday_base`` metadata, it uses the default feature columns unchanged.
    """

    def __init__(self, nodes: DataFrame):
        rows = nodes.limit(MAX_NODES + 1).toArrow().to_pylist()
        if not 0 < len(rows) <= MAX_NODES:
            raise ValueError(f"A model must have between 1 and {MAX_NODES:,} nodes.")
        split_features = {row["feature"] for row in rows if row["node_kind"] != "leaf"}
        roots = sorted(
            (row for row in rows if row["is_root"]), key=lambda row: row["tree_no"]
        )
        nodes_by_id = {row["node_id"]: row for row in rows}
        self.nodes = nodes
        self.inputs = roots[0].get("inputs") or [
            *MODEL_FEATURE_COLUMNS,
            *sorted(split_features.difference(MODEL_FEATURE_COLUMNS)),
        ]
        self.weekday_base = roots[0].get("weekday_base")
        self.tree_numbers = [root["tree_no"] for root in roots]
        self._trees = [self._link(root, nodes_by_id) for root in roots]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        if not Location(spark, path).has_data():
            raise FileNotFoundError(
                f"There is no model at {path}. Run 'train' or 'retrain' first."
            )
        return cls(read_table(spark, path, schemas.FITTED_NODES))

    def _link(self, node: dict, nodes_by_id: Mapping[int, dict]) -> Split | float:
        if node["node_kind"] == "leaf":
            return node["leaf_value"]
        left = nodes_by_id[node["left_id"]]
        right = nodes_by_id[node["right_id"]]
        return Split(
            column=self.inputs.index(node["feature"]),
            threshold=node["threshold"],
            left_zones=(
                np.array(node["left_zones"], np.int64)
                if node["node_kind"] == "category"
                else None
            ),
            left_share=left["train_rows"] / (left["train_rows"] + right["train_rows"]),
            left=self._link(left, nodes_by_id),
            right=self._link(right, nodes_by_id),
        )

    @property
    def base_value(self) -> float:
        """The expected score over the training data, used as the SHAP base value."""
        return sum(map(tree_math.expected_value, self._trees))

    def score(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the raw score. Features are read from columns of the same name unless given in ``overrides``."""
        trees = self._trees

        @F.arrow_udf("double")
        def score(*inputs: pa.Array) -> pa.Array:
            columns = [values.to_numpy(zero_copy_only=False) for values in inputs]
            return pa.array(sum(predict_leaf_values(tree, columns) for tree in trees))

        return score(*((overrides or {}).get(name, name) for name in self.inputs))

    def prediction(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the score with negative values clipped to 0."""
        return clip_to_zero(self.score(overrides))

    def with_own_calendar(
        self, df: DataFrame, time_col: str = "time_bucket"
    ) -> DataFrame:
        """Recompute calendar features from ``time_col`` with the weekday numbering used in training, if recorded."""
        return (
            df
            if self.weekday_base is None
            else df.withColumns(calendar_features(time_col, self.weekday_base))
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the unrounded prediction as ``predicted``."""
        return self.with_own_calendar(features).withColumn(
            "predicted", self.prediction()
        )

    def serve(self, online_features: DataFrame) -> DataFrame:
        """Add the prediction, rounded for serving, as ``predicted_trip_count``."""
        return self.with_own_calendar(online_features, "bucket").withColumn(
            "predicted_trip_count", round_for_serving(self.prediction())
        )

    def attributions(self) -> Column:
        """Return an array column of per-feature Shapley values. Their sum plus ``base_value`` equals the score."""
        trees = self._trees

        @F.arrow_udf("array<double>")
        def attributions(*inputs: pa.Array) -> pa.Array:
            values = compute_shapley_values(
                trees, [values.to_numpy(zero_copy_only=False) for values in inputs]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(inputs)), values.ravel()
            )

        return attributions(*self.inputs)

    def errors_by_tree(
        self, features: DataFrame, patience: int = EARLY_STOPPING_ROUNDS
    ) -> DataFrame:
        """Compute the RMSE of the unclipped cumulative score at each ``tree_no``, in a single pass over the data.

        ``best_round`` is the earliest tree with the lowest error so far. ``stopped`` becomes true at the
        first tree that is ``patience`` trees past ``best_round``, and stays true from then on.
        """
        trees = self._trees
        tree_numbers = pa.array(self.tree_numbers, pa.int32())

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(trees))
            n_rows = np.zeros(len(trees), np.int64)
            for batch in batches:
                actual, *columns = (
                    values.to_numpy(zero_copy_only=False) for values in batch.columns
                )
                cumulative_scores = np.zeros(len(actual))
                n_rows += len(actual)
                for i, tree in enumerate(trees):
                    cumulative_scores += predict_leaf_values(tree, columns)
                    totals[i] += np.square(cumulative_scores - actual).sum()
            yield pa.record_batch(
                {"tree_no": tree_numbers, "total": totals, "n_rows": n_rows}
            )

        cumulative_window = Window.orderBy("tree_no").rowsBetween(
            Window.unboundedPreceding, 0
        )
        return (
            features.select("trip_count", *self.inputs)
            .mapInArrow(sum_squared_errors, "tree_no int, total double, n_rows bigint")
            .groupBy("tree_no")
            .agg(F.sqrt(F.try_divide(F.sum("total"), F.sum("n_rows"))).alias("rmse"))
            .withColumn(
                "best_round",
                F.min(F.struct("rmse", "tree_no")).over(cumulative_window)["tree_no"],
            )
            .withColumn(
                "stopped",
                F.max(F.col("tree_no") - F.col("best_round") >= patience).over(
                    cumulative_window
                ),
            )
        )
