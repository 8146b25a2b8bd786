import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from fraudlens.frames import extend, materialize
from fraudlens.models import packed_boosting, sampling, training
from fraudlens.models.ensemble import Model
from fraudlens.operators import scoring
from fraudlens.schemas import FEATURES
from tests.support import make_feature_df, simulate_executor_loss, collect_rows
from tests.trees import make_edge_case_features


def make_noisy_examples(spark, row_count):
    """Generate synthetic training examples with missing and infinite feature values and noisy labels."""
    features = np.trunc(make_edge_case_features(row_count))
    rng = np.random.default_rng(0)
    features[:, 2] = rng.geometric(0.15, row_count)
    features[::7, 2] = np.nan
    features[:, 7] = rng.lognormal(4, 1, row_count)
    risk_expr = "int(features.location > 8 IS TRUE) + int(features.age IS NULL) + int(features.transaction_value > 90)"
    label_expr = f"int(pmod(xxhash64(id), 10) <= 2 * ({risk_expr}))"
    return materialize(
        extend(make_feature_df(spark, features), example_id="id", label=label_expr)
    )


def assert_packed_trees_match_mllib(training_df, config, monkeypatch):
    mllib_nodes = sorted(training.fit_trees(training_df, "v", config).collect())
    monkeypatch.setattr(training, "MIN_PACKED_ROWS", 0)
    packed_nodes = sorted(training.fit_trees(training_df, "v", config).collect())
    assert {node.node_kind for node in packed_nodes} == {"leaf", "number", "category"}
    assert [node[:-1] for node in packed_nodes] == [node[:-1] for node in mllib_nodes]
    assert [node.leaf_value for node in packed_nodes] == pytest.approx(
        [node.leaf_value for node in mllib_nodes], abs=1e-10
    )


def test_packed_boosting_matches_mllib_trees(spark, setting, monkeypatch):
    training_df = make_noisy_examples(spark, 25_000)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 333)
    assert_packed_trees_match_mllib(
        training_df, training.BoostingConfig(trees=7, bins=64), monkeypatch
    )


def test_packed_boosting_recovers_from_executor_loss_and_unpersists_rdds(
    spark, monkeypatch
):
    original_feature_draws = sampling.feature_draws
    cached_rdd_ids = []

    def sample_features_after_executor_loss(*args):
        cached_rdd_ids.append(set(spark.sparkContext._jsc.getPersistentRDDs()))
        simulate_executor_loss(spark)
        return original_feature_draws(*args)

    monkeypatch.setattr(sampling, "feature_draws", sample_features_after_executor_loss)
    monkeypatch.setattr(packed_boosting, "TREES_PER_UPDATE", 1)
    monkeypatch.setattr(packed_boosting, "UPDATES_PER_CHECKPOINT", 2)
    config = training.BoostingConfig(
        trees=4, depth=2, row_sampling=0.6, column_sampling=0.5, seed=7
    )
    assert_packed_trees_match_mllib(
        make_noisy_examples(spark, 3000), config, monkeypatch
    )
    assert set(map(max, cached_rdd_ids)).isdisjoint(
        spark.sparkContext._jsc.getPersistentRDDs()
    )


def test_large_training_set_uses_packed_boosting(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("MLlib builds objects for every row and tree"),
    )
    features_sql = ", ".join(f"float(id % 5) AS {name}" for name in FEATURES)
    training_df = spark.range(250_000).selectExpr(
        "id AS example_id",
        f"struct({features_sql}) AS features",
        "int(id % 5 = 2) AS label",
    )
    model = Model(
        "large",
        collect_rows(
            training.fit_trees(training_df, "large", training.BoostingConfig(trees=2))
        ),
    )
    assert model.tree_nos == [0, 1]
    assert (
        scoring.score(training_df, model).filter("int(fraud_flag) = label").count()
        == 250_000
    )
