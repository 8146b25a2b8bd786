from datetime import date, timedelta

import numpy as np
import pytest

from fraudlens.models.ensemble import Model
from fraudlens.operators import attribution
from fraudlens.operators.retraining import compute_retrain_decisions
from fraudlens.plans import drift_sql, explanations
from fraudlens.schemas import FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_feature_df,
    make_df,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)
from tests.trees import make_edge_case_features, make_random_trees


class ExplanationSample:
    """A sample of captures and training rows, including edge cases, small enough for brute-force Shapley values."""

    def __init__(self, tiny, output_dir):
        log_rows = read_table_rows(tiny, "inference_log")
        training_rows = read_table_rows(tiny, "training_export")
        null_row = dict.fromkeys(log_rows[0]) | {
            "inference_id": -1,
            "captured_at": log_rows[0]["captured_at"],
        }
        malformed_row = null_row | {
            "inference_id": -2,
            "age": "n/a",
            "channel_type": " online",
            "transaction_value": 1e300,
        }
        self.captures = sorted(
            {
                row["inference_id"]: row
                for row in [*log_rows[::20], null_row, malformed_row]
            }.items()
        )
        self.captures = [row for _, row in self.captures]
        self.nodes = [
            node
            for node in read_table_rows(tiny, "model_nodes")
            if node["model_version"] == "v4"
        ]
        self.live = brute_force.encode(self.captures)
        self.training = brute_force.encode(training_rows[:12])
        self.typical = brute_force.compute_baseline_row(self.training)
        self.data = write_tables(
            output_dir,
            inference_log=self.captures + self.captures[:5],
            training_export=training_rows[:12],
            model_nodes=self.nodes,
            model_deployments=read_table_rows(tiny, "model_deployments"),
        )

    def weekly_means(self):
        abs_attributions = np.abs(
            brute_force.compute_shapley_values(self.nodes, self.live, self.typical)
        )
        weeks = np.array([brute_force.get_week_start(row) for row in self.captures])
        baseline_means = np.abs(
            brute_force.compute_shapley_values(self.nodes, self.training, self.typical)
        ).mean(axis=0)
        return {
            week: abs_attributions[weeks == week].mean(axis=0) for week in set(weeks)
        }, baseline_means


@pytest.fixture(scope="module")
def sample(spark, tiny, tmp_path_factory):
    return ExplanationSample(tiny, tmp_path_factory.mktemp("explanations"))


def assert_matches_shapley_values(result_df, nodes, features, background):
    values = np.array(
        result_df.orderBy(result_df.columns[0])
        .select(*attribution.EXPLANATION_COLUMNS)
        .collect()
    )
    assert values[:, 0] == pytest.approx(brute_force.margins(nodes, features), abs=1e-9)
    assert values[:, 1] == pytest.approx(
        brute_force.margins(nodes, background).mean(), abs=1e-9
    )
    assert values[:, 2:] == pytest.approx(
        brute_force.compute_shapley_values(nodes, features, background), abs=1e-9
    )


def leaders(means):
    return [name for _, name in sorted(zip(-means.round(9), FEATURES))[:3]]


def test_explains_deep_trees_with_repeated_split_features(spark):
    nodes = make_random_trees(3, 6)
    features = make_edge_case_features(20)
    background = make_edge_case_features(7)
    model = Model("m", nodes)
    background_weights = attribution.population_background(
        model, make_feature_df(spark, background)
    )
    assert_matches_shapley_values(
        attribution.explain(
            make_feature_df(spark, features), model, background_weights
        ),
        nodes,
        features,
        background,
    )


def test_attributions_with_reference_row_background(spark, sample):
    assert_matches_shapley_values(
        explanations.feature_attributions(spark, sample.data),
        sample.nodes,
        sample.live,
        sample.typical,
    )


def test_attributions_with_population_background(spark, sample):
    assert_matches_shapley_values(
        explanations.approx_feature_attributions(spark, sample.data),
        sample.nodes,
        sample.live,
        sample.training,
    )


def test_reference_row_matches_brute_force(spark, small_blocks):
    features = make_edge_case_features(400)
    features[:, 0] = np.nan
    actual = attribution.compute_reference_row(make_feature_df(spark, features))
    np.testing.assert_array_equal(actual, brute_force.compute_baseline_row(features)[0])


def test_attribution_drift(spark, sample):
    means_by_week, baseline_means = sample.weekly_means()
    expected = [
        {
            "week_start": week,
            "feature": name,
            "live_mean": live_mean,
            "baseline_mean": baseline_mean,
            "alarm": abs(live_mean - baseline_mean) > 0.1,
        }
        for week, means in means_by_week.items()
        for name, live_mean, baseline_mean in zip(
            FEATURES, means.tolist(), baseline_means.tolist()
        )
    ]
    assert {row["alarm"] for row in expected} == {True, False}
    assert_same_rows(
        collect_rows(explanations.attribution_drift_monitor(spark, sample.data)),
        expected,
    )


def test_top_feature_change(spark, sample):
    means_by_week, baseline_means = sample.weekly_means()
    baseline_top = leaders(baseline_means)
    expected = [
        (
            week,
            ",".join(live_top),
            ",".join(baseline_top),
            live_top != baseline_top,
            ",".join(name for name in live_top if name not in baseline_top),
        )
        for week, live_top in zip(means_by_week, map(leaders, means_by_week.values()))
    ]
    assert sorted(
        explanations.top_feature_change(spark, sample.data).collect()
    ) == sorted(expected)


def test_top_feature_change_is_sustained_from_third_consecutive_week(spark):
    weeks = [date(2025, 1, 6) + timedelta(weeks=offset) for offset in range(7)]
    top_by_week = {
        0: ("a", True),
        1: ("b", True),
        3: ("a", True),
        4: ("b", True),
        5: ("b", True),
        6: ("c", False),
    }
    top_features_df = make_df(
        spark,
        "week_start date, live_top string, changed boolean",
        [(weeks[n], *top_by_week[n]) for n in top_by_week],
    )
    expected = [
        (weeks[n], *top_by_week.get(n, (None, False)), streak, streak == 3)
        for n, streak in enumerate([1, 2, 0, 1, 2, 3, 0])
    ]
    assert (
        sorted(attribution.top_feature_change_streaks(top_features_df, 2).collect())
        == expected
    )


def test_sustained_change_report_covers_all_logged_weeks(spark, sample):
    means_by_week, _ = sample.weekly_means()
    streaks = (
        explanations.sustained_top_feature_change(spark, sample.data)
        .filter("live_top IS NOT NULL")
        .collect()
    )
    assert {row.week_start: row.live_top for row in streaks} == {
        week: ",".join(leaders(means_by_week[week])) for week in means_by_week
    }


def test_retrain_signals(spark, sample):
    means_by_week, baseline_means = sample.weekly_means()
    psi_rows = run_sql(sample.data, drift_sql.WEEKLY_STABILITY).to_pylist()
    expected = []
    for week, means in sorted(means_by_week.items()):
        flags = [
            row["fraud_flag"]
            for row in sample.captures
            if brute_force.get_week_start(row) == week and row["fraud_flag"] is not None
        ]
        drift_alert_count = sum(
            row["week_start"] == week and row["status"] == "alert" for row in psi_rows
        )
        expected.append(
            (
                week,
                bool(flags) and not 0.005 <= np.mean(flags) <= 0.05,
                leaders(means) != leaders(baseline_means),
                drift_alert_count >= 2,
            )
        )
    assert (
        sorted(
            row[:4] for row in explanations.retrain_signal(spark, sample.data).collect()
        )
        == expected
    )


def test_retrain_decisions(spark):
    first_week = date(2025, 5, 5)
    weeks = [first_week + timedelta(weeks=offset) for offset in (0, 1, 2, 3, 5, 6)]
    flag_rates_df = make_df(
        spark,
        "week_start date, status string",
        zip(weeks, ["high", "low", "high", "ok", "high", "no_data"]),
    )
    top_features_df = make_df(
        spark, "week_start date, changed boolean", [(week, True) for week in weeks]
    )
    psi_df = make_df(
        spark,
        "week_start date, status string",
        [(week, "alert") for week in [*weeks, weeks[3]]],
    )
    # The first deployment is exactly 90 days old when the first week ends; a later rollback redeploys its model.
    deployments = [
        (1, timestamp_at(days=11 - 90), "old", 0.5),
        (2, timestamp_at(days=15), "old", 0.5),
        (3, timestamp_at(days=46), "new", 0.5),
    ]
    decisions_df = compute_retrain_decisions(
        flag_rates_df,
        top_features_df,
        psi_df,
        make_df(spark, "model_deployments", deployments),
    ).orderBy("week_start")
    expected = [
        (1, "keep"),
        (2, "calendar"),
        (3, "drift"),
        (4, "drift"),
        (1, "calendar"),
        (0, "keep"),
    ]
    assert decisions_df.select("run_weeks", "decision").collect() == expected
