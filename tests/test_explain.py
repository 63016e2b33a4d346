"""Validate scores and Shapley values against a brute-force reference computed from the node table."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from zonepulse.model import explain
from zonepulse.plans import scoring
from zonepulse.spec import MODEL_FEATURE_COLUMNS

FEATURES_SCHEMA = "time_bucket timestamp_ntz, trip_count bigint, " + ", ".join(
    f"{name} bigint" for name in MODEL_FEATURE_COLUMNS
)
ZONE_IDS = [1, 2, 2**60, 2**60 + 1]


def make_leaf_node(node_id, tree_no, value, is_root=False, train_rows=1):
    return (
        node_id,
        tree_no,
        is_root,
        "leaf",
        "",
        0.0,
        [],
        node_id,
        node_id,
        value,
        0.0,
        train_rows,
    )


def random_nodes(rng):
    """Generate trees of depth 0 to 6 over few features, so a path often splits on the same feature twice."""
    nodes = []

    def build_subtree(tree_no, depth, is_root=False):
        if depth == 0 or (not is_root and rng.random() < 0.2):
            nodes.append(
                make_leaf_node(
                    -len(nodes),
                    tree_no,
                    rng.uniform(-3, 3),
                    is_root,
                    rng.randint(1, 500),
                )
            )
            return nodes[-1]
        left = build_subtree(tree_no, depth - 1)
        right = build_subtree(tree_no, depth - 1)
        feature = rng.choice(MODEL_FEATURE_COLUMNS[:6])
        split = ("number", feature, float(rng.randint(0, 3)), [])
        if feature == "zone_id":
            split = ("category", feature, 0.0, rng.sample(ZONE_IDS, rng.randint(0, 3)))
        nodes.append(
            (
                -len(nodes),
                tree_no,
                is_root,
                *split,
                left[0],
                right[0],
                0.0,
                1.5,
                left[-1] + right[-1],
            )
        )
        return nodes[-1]

    for depth in range(7):
        build_subtree(10 * depth + 1, depth, is_root=True)
    return nodes


def brute_force_shapley(nodes, row):
    """Return the base value, score and per-feature Shapley values by enumerating each tree's feature subsets."""
    nodes_by_id = {node.node_id: node for node in nodes}

    def expected_value(node, coalition):
        if node.node_kind == "leaf":
            return node.leaf_value
        left = nodes_by_id[node.left_id]
        right = nodes_by_id[node.right_id]
        if node.feature not in coalition:
            return (
                sum(
                    child.train_rows * expected_value(child, coalition)
                    for child in (left, right)
                )
                / node.train_rows
            )
        value = row[node.feature]
        goes_left = (
            value in node.left_zones
            if node.node_kind == "category"
            else value <= node.threshold
        )
        return expected_value(left if goes_left else right, coalition)

    roots = [node for node in nodes if node.is_root]
    shapley_values = dict.fromkeys(MODEL_FEATURE_COLUMNS, 0.0)
    for root in roots:
        split_features = {
            node.feature for node in nodes if node.tree_no == root.tree_no
        } - {""}
        for feature in split_features:
            for size in range(len(split_features)):
                for subset in combinations(split_features - {feature}, size):
                    marginal_contribution = expected_value(
                        root, {feature, *subset}
                    ) - expected_value(root, subset)
                    shapley_values[feature] += marginal_contribution / (
                        len(split_features) * math.comb(len(split_features) - 1, size)
                    )
    return (
        sum(expected_value(root, ()) for root in roots),
        sum(expected_value(root, MODEL_FEATURE_COLUMNS) for root in roots),
        shapley_values,
    )


@pytest.fixture(scope="module")
def attributions(spark, data_dir):
    return scoring.holdout_attributions(spark, data_dir).toArrow().to_pandas()


def test_sampled_estimate_is_within_sampling_error(spark, data_dir, attributions):
    estimates = (
        scoring.sampled_attribution_estimate(spark, data_dir)
        .orderBy("rank")
        .toPandas()
        .set_index("feature")
    )
    abs_attributions = attributions.attribution.abs().groupby(attributions.feature)
    assert (
        (estimates.mean_abs_attribution - abs_attributions.mean()).abs()
        <= 4 * abs_attributions.std() / 5000**0.5 + 1e-9
    ).all()
    assert estimates.mean_abs_attribution.is_monotonic_decreasing
    assert set(zip(estimates.holdout_rows, estimates.sample_rows)) == {
        (len(attributions) // 16, 5000)
    }
