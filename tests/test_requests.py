"""Tests for request validation, encoding and serialisation. All bodies, including malformed ones, are synthetic."""

import json
import math
from datetime import UTC, datetime
from decimal import Decimal

import numpy as np
import pytest

from fraudlens.functions.clock import to_micros
from fraudlens.operators import capture
from fraudlens.operators.scoring import encode
from fraudlens.operators.validation import (
    RESPONSE_ERRORS,
    validate_json_bodies,
    validate_fields,
)
from fraudlens.plans import customers, requests, scoring
from fraudlens.schemas import FEATURES, REQUEST_FIELDS
from fraudlens.sources.reports import get_current_path, read_result
from tests.support import (
    timestamp_at,
    make_df,
    collect_rows,
    read_table_rows,
    write_tables,
)


def collect_validation_results(spark, bodies):
    return dict(
        zip(
            bodies,
            collect_rows(
                validate_json_bodies(
                    make_df(spark, "body string", [(body,) for body in bodies])
                )
            ),
        )
    )


def body(**fields):
    return json.dumps({"customer_id": "c", **fields})


def test_body_must_be_a_single_json_object(spark):
    valid = body()
    malformed = [
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + " x",
        valid + valid,
    ]
    malformed += [
        f"{valid},{valid}",
        f"{valid}]}}",
        valid + ',{"closed":true}]}',
        valid.replace('"', "'"),
        valid[:-1] + ",}",
    ]
    malformed += [
        '{"age": NaN}',
        '{"age": 01}',
        '{"x": [tru], "customer_id": "c"}',
        '{"customer_id": "a\tb"}',
        '{"a": "\\',
    ]
    assert {
        text: row["errors"]
        for text, row in collect_validation_results(spark, malformed).items()
    } == dict.fromkeys(malformed, "body")


def test_reports_invalid_fields(spark):
    cases = {
        body(): "",
        "\n "
        + body(age=0, tenure_months=0, transaction_value=0, channel_type="IN-STORE")
        + "\n": "",
        body(age=120, gender=None, Age="old", device={"age": -1}, closed=True): "",
        body(customer_id=""): "",
        "{}": "customer_id",
        body(customer_id=7): "customer_id",
        body(age=121, tenure_months=-1): "age,tenure_months",
        body(age=37.5, tenure_months=2**63): "age,tenure_months",
        body(age=True, gender=1, location=["42"]): "age,gender,location",
        body(
            subscription_type="free", income_bracket="MED "
        ): "subscription_type,income_bracket",
        body(
            channel_type="KIOSK", transaction_value=-0.01
        ): "transaction_value,channel_type",
        body(
            event_created_at_ts="1720000000", transaction_value="NaN"
        ): "event_created_at_ts,transaction_value",
        '{"customer_id": "c", "age": "old", "age": 30}': "",
        '{"customer_id": "c", "customer_id": null}': "customer_id",
        '{"age": {"k": {"n": 1, "n": 2}}, "customer_id": "c"}': "age",
        '{"customer_id": "c", "age": 1e999, "transaction_value": -1e999}': "age,transaction_value",
    }
    assert {
        text: row["errors"]
        for text, row in collect_validation_results(spark, cases).items()
    } == cases


def test_coerces_fields_to_schema_types(spark):
    special_chars = ' "quoted" \\ \\" \\u0022 \n 霧 '
    first_body = body(
        age=" 44 ",
        tenure_months=2**63 - 1,
        location=special_chars,
        transaction_value=" 1e2 ",
        gender="",
    )
    second_body = '{"customer\\u005fid": "c", "age": 4.6e1, "event_created_at_ts": "2024-07-03 12:00:00+02:00"}'
    parsed = [
        {k: v for k, v in row["request"].items() if v is not None}
        for row in collect_validation_results(spark, [first_body, second_body]).values()
    ]
    assert parsed[0] == json.loads(first_body) | {"age": 44, "transaction_value": 100.0}
    assert parsed[1] == {
        "customer_id": "c",
        "age": 46,
        "event_created_at_ts": 1720000800.0,
    }


def test_validates_rows_with_string_demographics(spark):
    rows = [
        {"customer_id": "c", "age": "29.0", "transaction_value": math.inf},
        {"age": "n/a", "tenure_months": "-1", "transaction_value": math.nan},
    ]
    errors = [
        row["errors"]
        for row in collect_rows(validate_fields(make_df(spark, "inference_log", rows)))
    ]
    assert errors == ["", "customer_id,age,tenure_months,transaction_value"]


def test_reports_invalid_response_fields(spark):
    rows = [
        (True, 0.0, ""),
        (False, 1.0, "v"),
        (None, math.nan, None),
        (True, 1.01, "v"),
        (True, None, "v"),
    ]
    responses_df = make_df(
        spark,
        "fraud_flag boolean, fraud_probability double, model_version string",
        rows,
    )
    expected = [
        "",
        "",
        "fraud_flag,fraud_probability,model_version",
        "fraud_probability",
        "fraud_probability",
    ]
    assert [
        row[0] for row in responses_df.selectExpr(RESPONSE_ERRORS).collect()
    ] == expected


@pytest.mark.parametrize(
    ("field", "feature", "cases"),
    [
        (
            "gender",
            "gender_code",
            {"male": 1, " MALE\xa0": 1, "\tFemale\n": 2, "other": 0, "": 0},
        ),
        (
            "subscription_type",
            "subscription_type_code",
            {"FREE": 0, " free": 0, "STANDARD": 1, "PREMIUM": 2, "X": None},
        ),
        (
            "income_bracket",
            "income_bracket_code",
            {"LOW": 0, "MED": 1, "high": 2, "": None},
        ),
        (
            "channel_type",
            "channel_code",
            {"ONLINE": 0, "IN-STORE": 1, "IN_STORE": None},
        ),
        (
            "location",
            "location",
            {
                "42": 42,
                "1_46": 146,
                "92.0": None,
                "Vorivale": None,
                "16777217": 16777216,
            },
        ),
        ("age", "age", {"0": 0, "29.0": 29, "130": 130, "33.5": None}),
        (
            "transaction_value",
            "transaction_value",
            {0.0: 0, 0.1: float(np.float32(0.1)), 1e300: math.inf, math.nan: None},
        ),
        (
            "event_created_at_ts",
            "event_created_at_ts",
            {datetime.fromtimestamp(1720000050, UTC): 1720000000},
        ),
    ],
)
def test_feature_encoding(spark, field, feature, cases):
    cases = cases | {None: None}
    encoded = collect_rows(
        encode(make_df(spark, "inference_log", [{field: raw} for raw in cases]))
    )
    assert [row["features"] for row in encoded] == [
        dict.fromkeys(FEATURES) | {feature: code} for code in cases.values()
    ]


def test_strict_encoding_fails_on_an_unknown_category(spark):
    assert collect_rows(
        encode(
            make_df(spark, "inference_log", [{"income_bracket": "low"}]), strict=True
        )
    )
    with pytest.raises(Exception, match="Unknown income_bracket: VAST"):
        collect_rows(
            encode(
                make_df(spark, "inference_log", [{"income_bracket": "VAST"}]),
                strict=True,
            )
        )


def test_payloads_round_trip_to_enriched_rows(spark, tmp_path):
    transactions = [
        (
            1,
            timestamp_at(hours=1),
            "c",
            timestamp_at(hours=1, microseconds=1),
            0.1 + 0.2,
            "ONLINE",
        ),
        (
            1,
            timestamp_at(hours=1),
            "c",
            timestamp_at(hours=1, microseconds=1),
            0.1 + 0.2,
            "ONLINE",
        ),
        (2, timestamp_at(hours=2), None, None, math.nan, None),
        (
            3,
            timestamp_at(hours=2),
            "c",
            datetime(9000, 1, 1, 0, 0, 0, 1, UTC),
            -math.inf,
            "",
        ),
        (
            4,
            timestamp_at(hours=2),
            "",
            datetime(1970, 1, 1, tzinfo=UTC),
            1e300,
            "line\nbreak",
        ),
    ]
    changes = [
        (
            1,
            timestamp_at(),
            timestamp_at(),
            "c",
            " 44 ",
            "mâle",
            'The "Old" Zan\\Gate',
            None,
            "n/a",
            "LOW",
        )
    ]
    data_dir = write_tables(
        tmp_path, transactions=transactions, demographic_changes=changes
    )
    payloads = {
        row["event_id"]: row["payload"]
        for row in collect_rows(scoring.build_payloads(spark, data_dir))
    }
    assert len(payloads) == 4
    for row in collect_rows(customers.enrich_as_of(spark, data_dir)):
        event_time = row["event_created_at_ts"]
        amount = row["transaction_value"]
        row["event_created_at_ts"] = (
            event_time and Decimal(to_micros(event_time)) / 10**6
        )
        row["transaction_value"] = (
            Decimal(repr(amount)) if math.isfinite(amount) else None
        )
        assert "\n" not in payloads[row["event_id"]]
        parsed = json.loads(payloads[row["event_id"]], parse_float=Decimal)
        assert list(parsed.items()) == [(field, row[field]) for field in REQUEST_FIELDS]


def test_request_scoring_writes_are_idempotent(spark, tiny, tmp_path):
    rows = [
        (1, timestamp_at(hours=5), body()),
        (2, timestamp_at(hours=6), body(age=-1)),
        (3, timestamp_at(hours=6), None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        scoring_requests=rows,
        model_nodes=read_table_rows(tiny, "model_nodes"),
    )
    for _ in range(2):
        responses = {
            row["request_id"]: row
            for row in collect_rows(
                requests.score_request_bodies(spark, data_dir, out=str(tmp_path))
            )
        }

    assert [responses[request_id]["status"] for request_id in (1, 2, 3)] == [
        200,
        422,
        422,
    ]
    rejected = (
        read_result(spark, f"{tmp_path}/rejected_requests")
        .select("body", "errors")
        .collect()
    )
    assert set(rejected) == {(body(age=-1), "age"), (None, "body")}
    captured = (
        spark.read.parquet(f"{tmp_path}/capture")
        .select("request_id", "hour", "status")
        .collect()
    )
    assert sorted(captured) == [(1, 5, 200), (2, 6, 422), (3, 6, 422)]
    audit_line = "customer_id=c fraud_probability={fraud_probability:.4f} fraud_flag={fraud_flag}".format(
        **responses[1]
    )
    assert spark.read.text(
        get_current_path(spark, f"{tmp_path}/audit_lines")
    ).collect() == [(audit_line,)]


def test_custom_predictor_scores_only_valid_requests(spark, tmp_path):
    def predict_from_age(features):
        return [0.5 if age != age else age / 128 for age in features[:, 0].tolist()]

    data_dir = write_tables(
        tmp_path,
        scoring_requests=[
            (n, timestamp_at(), body(age=age)) for n, age in enumerate([32, None, 500])
        ],
    )
    responses_df = requests.score_request_bodies(
        spark, data_dir, predictor=predict_from_age, model_version="mine"
    ).orderBy("request_id")
    assert [row[-2:] for row in responses_df.collect()] == [
        (0.25, "mine"),
        (0.5, "mine"),
        (None, None),
    ]


def test_quarantined_transactions_keep_their_raw_values(spark, tmp_path):
    transactions = [
        (1, timestamp_at(hours=1), "bad", timestamp_at(hours=1), 5.0, "ONLINE"),
        (2, timestamp_at(hours=1), "new", None, None, None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        transactions=transactions,
        demographic_changes=[(1, timestamp_at(), timestamp_at(), "bad", "n/a")],
    )
    scoring.validate_transactions(spark, data_dir, out=str(tmp_path))
    output_path = get_current_path(spark, f"{tmp_path}/checked_transactions")
    assert spark.read.parquet(f"{output_path}/outcome=quarantined").select(
        "raw.age", "errors"
    ).collect() == [("n/a", "age")]
    assert spark.read.parquet(f"{output_path}/outcome=valid").select(
        "event_id"
    ).collect() == [(2,)]


def test_capture_samples_are_nested_and_deterministic(spark):
    ids_df = spark.range(10_000)

    def sample_ids(df, percent):
        return {row.id for row in capture.sample(df, "id", percent).collect()}

    sample_20_pct = sample_ids(ids_df, 20)
    assert abs(len(sample_20_pct) - 2000) <= 200
    assert sample_20_pct == sample_ids(ids_df.repartition(3), 20)
    assert (
        set()
        == sample_ids(ids_df, 0)
        < sample_20_pct
        < sample_ids(ids_df, 21)
        < sample_ids(ids_df, 100)
        == set(range(10_000))
    )
    with pytest.raises(ValueError):
        capture.sample(ids_df, "id", 101)
