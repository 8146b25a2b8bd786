import math

import numpy as np
import pytest

from fraudlens.models.ensemble import Model, ModelError, sum_table_lookups
from fraudlens.models.store import ModelStore, load_model
from fraudlens.operators import scoring
from fraudlens.schemas import FEATURES
from tests import brute_force
from tests.support import (
    timestamp_at,
    make_feature_df,
    make_df,
    collect_rows,
    read_table_rows,
)
from tests.trees import make_edge_case_features, leaf, make_random_trees


@pytest.mark.parametrize("depth", [0, 1, 4, 8])
def test_lookup_tables_match_tree_traversal(depth):
    nodes = make_random_trees(6, depth)
    features = make_edge_case_features(3000)
    model = Model("m", nodes)
    assert np.array_equal(
        sum_table_lookups(model.leaf_values, model.coder.outcomes(features)),
        brute_force.margins(nodes, features),
    )


def test_scores_and_flags_match_brute_force(spark, tiny):
    nodes = [
        node
        for node in read_table_rows(tiny, "model_nodes")
        if node["model_version"] == "v4"
    ]
    features = np.vstack(
        [make_edge_case_features(300), np.full(len(FEATURES), np.nan, np.float32)]
    )
    expected = 1 / (1 + np.exp(-brute_force.margins(nodes, features)))
    scored_rows = collect_rows(
        scoring.score(
            make_feature_df(spark, features), Model("v4", nodes), 0.01
        ).orderBy("id")
    )
    assert [row["fraud_probability"] for row in scored_rows] == pytest.approx(
        expected, rel=1e-12
    )
    assert [row["fraud_flag"] for row in scored_rows] == list(expected >= 0.01)


def test_probability_equal_to_threshold_is_flagged(spark):
    (row,) = scoring.score(
        make_feature_df(spark, make_edge_case_features(1)),
        Model("even", [leaf(0, 0, 0.0)]),
    ).collect()
    assert (row.fraud_flag, row.fraud_probability, row.model_version) == (
        True,
        0.5,
        "even",
    )


def test_rejects_malformed_trees():
    root, *child_nodes = make_random_trees(1, 1)
    with pytest.raises(ModelError, match="lacks node"):
        Model("m", [root])
    with pytest.raises(ModelError, match="splits deep"):
        Model("m", [root | {"left_no": 0}, *child_nodes])
    with pytest.raises(ModelError, match="shoe_size"):
        Model("m", [root | {"feature": "shoe_size"}, *child_nodes])


def test_model_store_adds_versions_without_overwriting(spark, tmp_path):
    store = ModelStore(str(tmp_path / "models"))
    special_char_version = "2025/06:a b"
    with pytest.raises(ModelError, match="Cannot read"):
        load_model(spark, store.path, "1")
    for leaf_value, versions in (
        (1.0, ["01", special_char_version]),
        (2.0, [special_char_version, "1"]),
    ):
        store.add(
            make_df(
                spark,
                "model_nodes",
                [
                    leaf(0, 0, leaf_value) | {"model_version": version}
                    for version in versions
                ],
            )
        )
    stored_values = {
        version: load_model(spark, store.path, version).leaf_values.max()
        for version in store.versions(spark)
    }
    assert stored_values == {"01": 1.0, special_char_version: 1.0, "1": 2.0}
    with pytest.raises(ModelError, match="no model 'v9'"):
        load_model(spark, store.path, "v9")


def test_scores_rows_with_deployment_active_at_capture_time(spark):
    deployments = [
        (1, timestamp_at(days=1), "lost", 0.5),
        (3, timestamp_at(days=2), "b", 0.5),
        (2, timestamp_at(days=2), "a", 0.5),
        (4, timestamp_at(days=3), "a", 0.6),
    ]
    history = scoring.collect_deployment_history(
        make_df(spark, "model_deployments", deployments)
    )
    models = {
        "a": Model("a", [leaf(0, 0, 0.0)]),
        "b": Model("b", [leaf(0, 0, math.log(3))]),
    }
    encoded_df = scoring.encode(
        make_df(
            spark, "inference_log", [(day, timestamp_at(days=day)) for day in range(4)]
        )
    )
    scored_df = scoring.score_as_deployed(
        encoded_df, "captured_at", history, models
    ).orderBy("inference_id")
    output_exprs = (
        "deployment_id",
        "status",
        "fraud_flag",
        "round(fraud_probability, 9)",
        "model_version",
    )
    assert scored_df.selectExpr(*output_exprs).collect() == [
        (None, 503, None, None, None),
        (1, 503, None, None, "lost"),
        (3, 200, True, 0.75, "b"),
        (4, 200, False, 0.5, "a"),
    ]
    assert (
        scoring.score_as_deployed(encoded_df, "captured_at", [], {})
        .filter("status = 503")
        .count()
        == 4
    )


def test_scores_with_custom_predictors(spark):
    class Estimator:
        def predict_proba(self, features):
            fraud_probability = np.isnan(features).mean(axis=1)
            return np.column_stack([1 - fraud_probability, fraud_probability])

    features = make_edge_case_features(20)
    features_df = make_feature_df(spark, features).coalesce(1)
    for predictor in (Estimator(), lambda batch: np.isnan(batch).mean(axis=1)):
        scored_rows = (
            scoring.score_with_predictor(features_df, predictor).orderBy("id").collect()
        )
        assert [row.fraud_probability for row in scored_rows] == list(
            np.isnan(features).mean(axis=1)
        )
        assert {row.model_version for row in scored_rows} == {"unknown"}


@pytest.mark.parametrize(
    ("answer", "complaint"),
    [(1.5, "outside 0 to 1"), (math.nan, "outside 0 to 1"), ([0] * 3, "shape")],
)
def test_invalid_predictor_output_raises_descriptive_error(spark, answer, complaint):
    scored_df = scoring.score_with_predictor(
        make_feature_df(spark, make_edge_case_features(1)),
        lambda batch: [answer] * len(batch),
    )
    with pytest.raises(Exception, match=complaint):
        scored_df.select("fraud_flag").collect()
