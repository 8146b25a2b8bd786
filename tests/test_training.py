import math
from collections import Counter

import numpy as np
import pytest

from fraudlens.frames import extend
from fraudlens.models import locations
from fraudlens.models import training as boosting
from fraudlens.models.ensemble import Model, ModelError
from fraudlens.models.store import ModelStore, load_model
from fraudlens.operators import examples, learning_curve, scoring
from fraudlens.plans import data_quality, explanations, model_quality, training
from fraudlens.plans import scoring as scoring_jobs
from fraudlens.schemas import CATEGORICAL_FEATURES
from fraudlens.sources.reports import read_result
from tests import brute_force
from tests.support import (
    timestamp_at,
    make_feature_df,
    make_df,
    collect_rows,
    shuffles,
    read_table_rows,
    write_tables,
)
from tests.trees import make_edge_case_features, make_random_trees


def compute_holdout_auc(rows):
    test_rows = [row for row in rows if row["split"] == "test"]
    return brute_force.auc(
        [row["label"] for row in test_rows],
        [row["fraud_probability"] for row in test_rows],
    )


def test_exported_tree_scores_match_mllib(spark):
    features = np.trunc(make_edge_case_features(1500))
    features[:, 2] = np.random.default_rng(0).geometric(0.15, len(features))
    features[::7, 2] = np.nan
    risk_expr = "int(features.location > 8) + int(features.age IS NULL) + int(features.gender_code = 2) + id % 2"
    label_expr = f"int(({risk_expr} > 1) IS TRUE)"
    df = extend(make_feature_df(spark, features), example_id="id", label=label_expr)
    config = boosting.BoostingConfig(trees=6, min_leaf_rows=5)
    codes = boosting.category_codes(df)
    mllib_model = boosting.fit_classifier(df.filter("id < 1000"), codes, config)

    model = Model(
        "new", collect_rows(boosting.export_nodes(spark, mllib_model, "new", codes))
    )
    actual = [
        row.fraud_probability
        for row in scoring.score(df, model).orderBy("id").collect()
    ]
    expected_df = (
        mllib_model.transform(boosting.with_feature_vector(df, codes))
        .orderBy("id")
        .select("probability")
    )
    assert len(set(actual)) > 10
    assert actual == pytest.approx(
        [row.probability[1] for row in expected_df.collect()], abs=1e-12
    )


def test_training_meets_minimum_holdout_auc(spark, small, tmp_path):
    rows = collect_rows(
        training.train_fraud_model(spark, small, out=str(tmp_path), model_version="v6")
    )
    assert compute_holdout_auc(rows) >= 0.85

    store = ModelStore(f"{tmp_path}/models")
    curve = dict(
        read_result(spark, store.artifact_path("v6", "auc_by_round")).collect()
    )
    assert (
        sorted(curve)
        == load_model(spark, store.path, "v6").tree_nos
        == list(range(200))
    )
    assert curve[199] == pytest.approx(compute_holdout_auc(rows))
    with pytest.raises(ModelError, match="already exists"):
        training.train_fraud_model(spark, small, out=str(tmp_path), model_version="v6")


def test_retraining_evaluates_out_of_time_and_writes_baseline(spark, small, tmp_path):
    rows = collect_rows(
        training.retrain_on_recent_labels(
            spark, small, out=str(tmp_path), model_version="v7"
        )
    )
    assert compute_holdout_auc(rows) >= 0.68

    store = ModelStore(f"{tmp_path}/models")
    comparison = dict(
        read_result(spark, store.artifact_path("v7", "comparison")).collect()
    )
    assert comparison.keys() == {"retrained", "logged"}
    assert comparison["retrained"] == pytest.approx(compute_holdout_auc(rows))
    assert (
        data_quality.data_quality_monitor(
            spark, small, baseline=store.artifact_path("v7", "baseline")
        ).count()
        > 0
    )


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        boosting.fit_trees(
            extend(
                make_feature_df(spark, make_edge_case_features(5)),
                example_id="id",
                label="0",
            ),
            "v",
        )


def test_split_is_exact_seeded_and_independent_of_partitioning(spark):
    examples_df = spark.range(2013).selectExpr(
        "id AS example_id", "int(id % 20 = 0 OR id < 3) AS label"
    )

    def collect_holdout(df, seed):
        return set(
            examples.with_stratified_split(df, seed=seed)
            .filter("split = 'test'")
            .collect()
        )

    holdout_rows = collect_holdout(examples_df, 42)
    assert Counter(row.label for row in holdout_rows) == {0: 382, 1: 21}
    assert (
        holdout_rows
        == collect_holdout(examples_df.repartition(5), 42)
        != collect_holdout(examples_df, 43)
    )
    assert abs(sum(row.example_id < 900 for row in holdout_rows) / 900 - 0.2) < 2 / 30


def test_split_is_exact_with_multiple_examples_per_hash_range(spark):
    df = spark.range(500_003).selectExpr("id AS example_id", "0 AS label")
    assert (
        examples.with_stratified_split(df).filter("split = 'test'").count() == 100_001
    )


def test_auc_by_round_matches_brute_force(spark, any_blocks):
    df = extend(
        make_feature_df(spark, make_edge_case_features(200)), label="int(id % 3 = 0)"
    )
    nodes = make_random_trees(3, 2)
    expected = {}
    for round_no in range(3):
        scored = scoring.score(
            df, Model("m", [node for node in nodes if node["tree_no"] <= round_no])
        ).collect()
        expected[round_no] = brute_force.auc(
            [row.label for row in scored], [row.fraud_probability for row in scored]
        )
    assert dict(
        learning_curve.auc_by_round(df, Model("m", nodes)).collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("labels", [[], [0], [1]])
def test_auc_by_round_is_null_without_both_classes(spark, labels):
    df = extend(
        make_feature_df(spark, make_edge_case_features(len(labels))),
        label=str(sum(labels)),
    )
    curve_df = learning_curve.auc_by_round(df, Model("m", make_random_trees(2, 1)))
    assert sorted(curve_df.collect()) == [(0, None), (1, None)]


def test_class_too_small_to_split_stays_in_training_set(spark):
    df = make_df(
        spark, "example_id bigint, label int", [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0)]
    )
    split_counts = Counter(
        (row.label, row.split) for row in examples.with_stratified_split(df).collect()
    )
    assert split_counts == {(1, "train"): 2, (0, "train"): 2, (0, "test"): 1}


def test_class_proportions_round_half_to_even(spark):
    balance_df = examples.compute_class_balance(
        spark.range(2000).selectExpr("int(id < 25) AS label")
    ).orderBy("label")
    assert balance_df.collect() == [
        (0, 1975, 0.988, 1580, 1.0),
        (1, 25, 0.012, 20, 79.0),
    ]


def test_rule_labels(spark, tmp_path):
    cases = [
        (300.01, 5, " premium", 0.75),
        (300.0, 6, "FREE", 0.0),
        (math.nan, None, None, 0.0),
        (math.inf, 9, "", 0.35),
    ]
    rows = [
        dict(
            zip(
                (
                    "example_id",
                    "transaction_value",
                    "tenure_months",
                    "subscription_type",
                ),
                (n, *cases[n % 4]),
            )
        )
        for n in range(2500)
    ]
    labelled = training.rule_labels(
        spark, write_tables(tmp_path, training_export=rows)
    ).collect()
    assert all(row.base_risk == cases[row.example_id % 4][3] for row in labelled)
    assert all(
        row.rule_label == (row.base_risk + 0.25 * row.noise > 0.55) for row in labelled
    )
    assert np.sort([row.noise for row in labelled]) == pytest.approx(
        np.arange(2500) / 2500, abs=2.5 / 50
    )


def test_rejected_examples_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        {"example_id": 1, "label": 1, "channel_type": " online "},
        {"example_id": 2, "label": -1, "income_bracket": ""},
    ]
    valid_df = training.prepare_training_table(
        spark, write_tables(tmp_path / "data", training_export=rows), out=str(tmp_path)
    )
    assert valid_df.select("example_id", "channel_code").collect() == [(1, 0.0)]
    nominal_columns = [
        field.name
        for field in valid_df.schema
        if field.metadata.get("ml_attr") == {"type": "nominal"}
    ]
    assert nominal_columns == list(CATEGORICAL_FEATURES)
    assert read_result(spark, f"{tmp_path}/rejected_examples").select(
        "reason"
    ).collect() == [("income_bracket,label",)]


def test_location_encoding_from_training_is_applied_in_every_job(spark, tmp_path):
    # Synthetic locations; the first is always labelled as fraud.
    location_names = ['Élvivale "${north}"', "Vorivale", "7", None]
    rows = [
        {"location": name, "customer_id": str(n)}
        for n, name in enumerate(location_names)
    ]
    data = write_tables(
        tmp_path / "data",
        training_export=[
            rows[n % 4] | {"example_id": n, "label": int(n % 4 == 0)}
            for n in range(400)
        ],
        inference_log=[
            row | {"inference_id": n, "captured_at": timestamp_at()}
            for n, row in enumerate(rows)
        ],
        demographic_changes=[
            row | {"change_seq": n, "change_ts": timestamp_at()}
            for n, row in enumerate(rows)
        ],
        transactions=[(n, timestamp_at(), str(n)) for n in range(4)],
        model_deployments=[(1, timestamp_at(), "places", 0.5)],
    )
    out = str(tmp_path)
    model_args = {"models": f"{tmp_path}/models", "model_version": "places"}
    scored_df = training.train_fraud_model(
        spark, data, out=out, model_version="places", trees=5, code_locations=True
    )
    assert compute_holdout_auc(collect_rows(scored_df)) == 1
    assert (
        max(
            row.auc
            for row in training.auc_by_boosting_round(
                spark, data, **model_args
            ).collect()
        )
        == 1
    )
    assert (
        model_quality.compare_model_versions(spark, data, models=model_args["models"])
        .first()
        .flagged
        == 1
    )

    for flagged_df in (
        scoring_jobs.batch_fraud_scoring(spark, data, **model_args).filter(
            "fraud_flag"
        ),
        scoring_jobs.score_by_deployment(spark, data, out=out).filter("fraud_flag"),
        explanations.approx_feature_attributions(spark, data, **model_args).filter(
            "phi_location > 0"
        ),
    ):
        assert [row[0] for row in flagged_df.collect()] == [0]


def test_high_cardinality_location_codes_are_stable_from_retraining_to_scoring(
    spark, tmp_path, monkeypatch
):
    # Synthetic locations; every third one is always labelled as fraud.
    cardinality = 1100
    inferences = [
        {
            "inference_id": n,
            "captured_at": timestamp_at(days=n // (2 * cardinality)),
            "location": f"place {n % cardinality}",
        }
        for n in range(3 * cardinality)
    ]
    labels = [
        (n, int(n % cardinality % 3 == 0), timestamp_at(days=2))
        for n in range(3 * cardinality)
    ]
    unknown_location_rows = [
        {"inference_id": -n, "captured_at": timestamp_at(), "location": name}
        for n, name in ((1, "nowhere"), (2, None))
    ]
    data = write_tables(
        tmp_path / "data",
        inference_log=inferences + unknown_location_rows,
        ground_truth=labels,
    )
    train_args = {
        "train_from": timestamp_at(),
        "test_from": timestamp_at(days=1),
        "trees": 4,
        "code_locations": True,
    }
    scored_df = training.retrain_on_recent_labels(
        spark, data, out=str(tmp_path), model_version="many", **train_args
    )
    assert compute_holdout_auc(collect_rows(scored_df)) == 1

    model_args = {"models": f"{tmp_path}/models", "model_version": "many"}
    encoded_df = training.apply_location_dictionary(spark, data, **model_args)
    assert {row.location_code for row in encoded_df.collect()} == {
        *range(cardinality),
        None,
    }
    monkeypatch.setattr(locations, "MAX_BROADCAST_BYTES", 0)
    scores = {
        row.inference_id: row
        for row in scoring_jobs.rescore_inference_log(
            spark, data, **model_args
        ).collect()
    }
    assert all(scores[n].new_flag == label for n, label, _ in labels)
    assert scores[-1].new_probability == scores[-2].new_probability


def test_area_codes_beyond_32_bits_are_distinct_categories(spark):
    features = np.full((90, 9), np.nan)
    features[:, 2] = np.resize([2.0**40, 2.0**41, np.nan], len(features))
    df = extend(
        make_feature_df(spark, features), example_id="id", label="int(id % 3 = 0)"
    )
    nodes_df = boosting.fit_trees(
        df, "wide", boosting.BoostingConfig(trees=1, column_sampling=1, min_leaf_rows=1)
    )
    assert all(
        row.fraud_flag == row.label
        for row in scoring.score(df, Model("wide", collect_rows(nodes_df))).collect()
    )


def test_scoring_with_provided_location_dictionary(spark, tiny, tmp_path):
    location_names = ["Made-up Vale", "made-up vale", "7", "", None]
    tables = {
        "coded_model_nodes": read_table_rows(tiny, "coded_model_nodes"),
        "transactions": [
            (n, timestamp_at(), str(n)) for n in range(len(location_names) + 1)
        ],
        "demographic_changes": [
            (n, timestamp_at(), timestamp_at(), str(n), None, None, name)
            for n, name in enumerate(location_names)
        ],
    }
    location_dictionary = [("v7", "Made-up Vale", 7), ("v7", "", 3), ("v6", "7", 1)]
    data = write_tables(
        tmp_path / "data", **tables, model_locations=location_dictionary
    )
    scored = (
        scoring_jobs.score_with_location_dictionary(spark, data)
        .orderBy("event_id")
        .collect()
    )
    assert [row.location_state for row in scored] == [
        "known",
        "unseen",
        "unseen",
        "known",
        "missing",
        "missing",
    ]
    assert [row.location_code for row in scored] == [7, None, None, 3, None, None]
    assert (
        len({row.fraud_probability for row in scored if row.location_code is None}) == 1
    )
    with pytest.raises(ModelError, match="with a location dictionary"):
        scoring_jobs.score_with_location_dictionary(
            spark, write_tables(tmp_path / "bare", **tables)
        )


def test_auc_by_round_is_exact_across_partitions_and_margin_ranges(spark, monkeypatch):
    monkeypatch.setattr(learning_curve, "MARGINS_PER_RANGE", 40)
    df = extend(
        make_feature_df(spark, make_edge_case_features(600)), label="int(id % 3 = 0)"
    )
    nodes = make_random_trees(4, 4)
    expected = {}
    for round_no in range(4):
        scored = scoring.score(
            df, Model("m", [node for node in nodes if node["tree_no"] <= round_no])
        ).collect()
        expected[round_no] = brute_force.auc(
            [row.label for row in scored], [row.fraud_probability for row in scored]
        )
    curve_df = learning_curve.auc_by_round(df.repartition(3), Model("m", nodes))
    assert dict(curve_df.collect()) == pytest.approx(expected, abs=1e-12)


def test_auc_by_round_does_not_shuffle_a_row_per_example_and_tree(spark):
    df = extend(
        make_feature_df(spark, make_edge_case_features(3000)), label="int(id % 3 = 0)"
    )
    with shuffles(spark) as shuffle_sizes:
        learning_curve.auc_by_round(df, Model("m", make_random_trees(20, 3))).collect()
    assert 0 < sum(shuffle_sizes) < 3000
